"""Test approximate aggregations against exact values computed with pandas."""

import pandas as pd
import pytest

from callstrata.plans.queries import approx_subscriber_reach
from callstrata.reports.estimates import heavy_hitter_subscribers
from callstrata.reports.queries import (
    approx_delivery_delay,
    approx_duration_quantiles,
    approx_heavy_subscribers,
)
from tests.support import run_sql


@pytest.fixture(scope="module", params=["sample", "awkward"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def calls(data_dir):
    return run_sql(data_dir, "silver_calls").to_pandas()


def assert_percentiles(row, values, percentiles, max_rank_error):
    """Assert that each estimate occurs in ``values`` and its rank is within ``max_rank_error`` percentage points."""
    for percentile in percentiles:
        estimate = row[f"p{percentile}"]
        assert (values == estimate).any()
        assert 100 * (values < estimate).mean() <= percentile + max_rank_error
        assert 100 * (values <= estimate).mean() >= percentile - max_rank_error


def test_subscriber_reach_is_within_five_percent(spark, data_dir, calls):
    subscriber_calls = calls.dropna(subset="subscriber_id").merge(
        run_sql(data_dir, "silver_towers").to_pandas(), on="tower_id"
    )
    subscriber_calls = subscriber_calls.assign(
        tower=subscriber_calls.tower_id,
        day=subscriber_calls.start_time.dt.strftime("%Y-%m-%d"),
        network="all",
    )
    groups = {
        (level, None if pd.isna(label) else label): group
        for level in ("tower", "city", "day", "network")
        for label, group in subscriber_calls.groupby(level, dropna=False)
    }
    for row in approx_subscriber_reach(spark, data_dir).collect():
        group = groups.pop((row.level, row.label))
        assert row.calls == len(group)
        assert row.subscribers == pytest.approx(group.subscriber_id.nunique(), rel=0.05)
        assert row.dropped_subscribers == pytest.approx(
            group[group.is_dropped == 1].subscriber_id.nunique(), rel=0.05
        )
    assert not groups


def test_duration_percentile_rank_error_is_within_one_point(spark, data_dir, calls):
    groups = dict(
        list(
            calls.fillna({"is_dropped": -1})
            .groupby(["tower_id", "is_dropped"])
            .duration_int
        )
    )
    for row in approx_duration_quantiles(spark, data_dir).collect():
        durations = groups.pop(
            (row.tower_id, -1 if row.is_dropped is None else row.is_dropped)
        )
        assert row.calls == len(durations)
        assert_percentiles(row, durations, (50, 90, 99), 1)
    assert not groups


def test_delay_percentile_rank_error_is_within_a_tenth_of_a_point(
    spark, data_dir, calls
):
    delays = (calls._ingested_at.dt.floor("s") - calls.end_ts).dt.total_seconds()
    groups = dict(list(delays.groupby(calls.start_time.dt.date)))
    for row in approx_delivery_delay(spark, data_dir).collect():
        daily_delays = groups.pop(row.call_date)
        assert (row.calls, row.early_calls, row.max_delay) == (
            len(daily_delays),
            (daily_delays < 0).sum(),
            daily_delays.max(),
        )
        assert_percentiles(row, daily_delays, (50, 95, 99), 0.1)
    assert not groups


def test_heavy_hitters_include_frequent_and_exclude_infrequent_subscribers(
    spark, data_dir
):
    exact_counts = (
        run_sql(data_dir, "feed_records").to_pandas().subscriber_id.value_counts()
    )
    total_records = exact_counts.sum()
    heavy_hitters = (
        approx_heavy_subscribers(spark, data_dir).toPandas().set_index("subscriber_id")
    )
    required_ids, allowed_ids = (
        set(exact_counts[exact_counts >= min_share * total_records].index)
        for min_share in (0.002, 0.001)
    )
    assert required_ids <= set(heavy_hitters.index) <= allowed_ids
    assert (
        heavy_hitters.estimated_records - exact_counts[heavy_hitters.index]
    ).abs().max() <= 0.001 * total_records
    assert (heavy_hitters.total_records == total_records).all()


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    subscriber_expr = "CASE WHEN id % 500 = 0 THEN 'heavy' WHEN id % 1001 = 1 THEN 'light' ELSE string(id) END"
    (heavy_hitter,) = heavy_hitter_subscribers(
        spark.range(500_000).selectExpr(f"{subscriber_expr} AS subscriber_id")
    ).collect()
    assert heavy_hitter == ("heavy", pytest.approx(1000, abs=500), 500_000)


def test_empty_input_produces_no_heavy_hitters(spark, no_calls):
    assert approx_heavy_subscribers(spark, no_calls).collect() == []
