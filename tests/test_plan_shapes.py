"""Tests for the physical plan properties that the jobs need in order to scale."""

import re

import pytest

from callstrata.layers.gold import gold_tower_hour, hourly_traffic
from callstrata.layers.network import Network
from callstrata.layers.silver import deduplicate_and_validate_calls
from callstrata.operators.dedupe import dedupe_first
from callstrata.plans.call_index import known_ids
from callstrata.plans.merge import merge_delivery
from callstrata.plans.warehouse import validate_staged_files
from callstrata.reports import dashboard, load, reliability, subscribers
from callstrata.schemas import GOLD
from callstrata.sources.scratch import materialise
from tests.support import make_bronze_calls, call, tower, make_silver_towers


@pytest.fixture(scope="module")
def network(spark, awkward):
    return Network(spark, awkward)


@pytest.fixture(scope="module")
def calls(network):
    return materialise(network.calls)


@pytest.fixture
def plan_of(capsys, settings):
    """Return a function that captures a DataFrame's physical plan as text."""
    settings(
        {
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.maxPlanStringLength": "1000000",
        }
    )

    def explain(df):
        df.explain()
        return re.sub(r"#\d+L?", "", capsys.readouterr().out)

    return explain


def test_gold_scans_five_columns_once_and_aggregates_deltas_before_sorting(
    plan_of, calls, network
):
    plan = plan_of(gold_tower_hour(calls, network.towers))
    (scanned_columns,) = [
        columns
        for columns in re.findall(r"FileScan parquet \[(.*?)\]", plan)
        if "start_time" in columns
    ]
    assert scanned_columns == "tower_id,start_time,end_ts,duration_int,is_dropped"
    assert re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan) == [
        "tower_id, call_date, hour_of_day",
        "tower_id, call_date, hour_of_day, at",
    ]


@pytest.mark.parametrize("rows", [100, 10**12])
def test_dedupe_applies_partial_group_limit_before_single_shuffle(spark, plan_of, rows):
    # Evaluating these IDs raises an error, so any job triggered while building the plan would fail.
    fail_on_eval_df = spark.range(rows).selectExpr(
        "assert_true(id < 0)::long AS call_id", "id"
    )
    plan = plan_of(dedupe_first(fail_on_eval_df, ["call_id"], ["id"]))
    assert plan.count("Exchange") == 1
    assert re.search(
        r"Exchange hashpartitioning\(call_id.*\n.*WindowGroupLimit .*Partial", plan
    )
    assert "Broadcast" not in plan


def test_merge_does_not_shuffle_or_sort_call_index(
    namespace, network, plan_of, settings, as_if_large
):
    merge_delivery(namespace, network.bronze_calls, network.towers)
    merge_delivery(namespace, network.delivery, network.towers)
    settings({"spark.sql.shuffle.partitions": "50"})
    plan = plan_of(known_ids(namespace, materialise(network.delivery)))
    plan_above_scan, index_scan = re.search(
        r"(?s)(.*?)(FileScan [^\n]*call_index[^\n]*)", plan
    ).groups()
    assert "Bucketed: true" in index_scan and not re.search(
        "Exchange|Sort", plan_above_scan
    )
    assert plan.count("Exchange") == 1


def test_gold_reports_join_tower_dimension_once_after_aggregation(
    plan_of, network, as_if_large
):
    plan = plan_of(reliability.rate_by_concurrency(network.gold))
    assert plan.count("raw_towers.parquet") == 1 and plan.index("Join") < plan.index(
        "Generate"
    )


def test_dashboard_scans_gold_once(plan_of, network):
    assert (
        plan_of(dashboard.summarise(materialise(network.gold))).count("FileScan") == 1
    )


def test_staged_files_are_parsed_once_for_rows_and_report(plan_of, network):
    lines_df, report_df, _ = validate_staged_files(
        network.feed("staged_lines"), GOLD, once_per_name=True
    )
    assert not re.search(
        "from_csv|staged_lines", plan_of(lines_df) + plan_of(report_df)
    )


def test_skew_join_splits_hot_tower_when_broadcast_is_disabled(
    spark, sample, plan_of, settings, as_if_large
):
    # Scale the AQE skewed partition thresholds down to the sample size.
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        }
    )
    traffic_df = hourly_traffic(Network(spark, sample).calls)
    traffic_df.collect()
    assert re.search(
        r"SortMergeJoin\(skew=true\) \[coalesce\(tower_id", plan_of(traffic_df)
    )


def test_skew_join_splits_hot_tower_for_unique_and_duplicate_call_ids(
    spark, tmp_path, plan_of, settings, as_if_large
):
    records = [
        call(f"c{i % 3000}", "hot" if i % 2 else f"T{i % 200}") for i in range(4500)
    ]
    make_bronze_calls(spark, records).repartition(6).write.parquet(
        str(tmp_path / "bronze")
    )
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        }
    )
    validated_df = deduplicate_and_validate_calls(
        spark.read.parquet(str(tmp_path / "bronze")),
        make_silver_towers(spark, [tower("hot")]),
    )
    assert len(validated_df.collect()) == 3000
    assert (
        plan_of(validated_df).count("SortMergeJoin(skew=true) [coalesce(tower_id") == 2
    )


def test_dashboard_filters_are_pushed_down_to_scan(plan_of, network):
    plan = plan_of(
        dashboard.rate_by_hour(
            dashboard.filter_scope(materialise(network.gold), ["A", "B"], ["T"])
        )
    )
    assert re.search(r"PushedFilters: \[.*In\(city.*EqualTo\(tower_id,T\)", plan)
    assert "[tower_id,city,hour_of_day,calls,dropped_calls]" in plan


def test_reports_avoid_python_udfs_cartesian_joins_and_single_partitions(
    plan_of, calls, network
):
    reports = [
        reliability.worst_hour(network.gold),
        load.concurrency_timeline(calls),
        load.network_peak_by_day(calls),
        load.busiest_sixty_minutes(calls),
        load.congestion_episodes(calls, network.towers),
        subscribers.redials_after_drop(calls),
        subscribers.broken_sessions(subscribers.call_sessions(calls), calls),
    ]
    for report_df in reports:
        assert not re.search(
            "Python|Pandas|Cartesian|NestedLoop|SinglePartition", plan_of(report_df)
        )
