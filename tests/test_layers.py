"""Tests for the silver and gold layers on a small dataset with hand-computed expected results."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import col

from callstrata.layers.checks import CountMismatchError, check_row_counts
from callstrata.layers.gold import gold_tower_hour
from callstrata.layers.silver import (
    filter_valid_calls,
    explode_reject_reasons,
    deduplicate_and_validate_calls,
    validation_rules,
)
from callstrata.reports import dashboard, reliability
from callstrata.sources.scratch import materialise
from tests.support import (
    LANDED_AT,
    make_bronze_calls,
    call,
    collect_sorted_rows,
    make_silver_calls,
    tower,
    make_silver_towers,
)

TOWERS = [tower("TA"), tower("TB", "South", "0", "2020-02-30"), tower("TC", None, "x")]
CALLS = [
    call(
        call_id,
        tower_id,
        start if start == "not-a-time" else f"2025-01-01 {start}",
        seconds,
        cause,
    )
    for call_id, tower_id, start, seconds, cause in [
        ("c01", "TA", "09:00:00", "600", "NORMAL"),
        ("c01", "TA", "09:00:00", "600", "NORMAL"),
        ("c02", "TA", "09:10:00", "600", " dropped "),
        ("c03", "TA", "09:15:00", "60", "BUSY"),
        ("c04", "TA", "09:59:00", "7200", "NORMAL"),
        ("c05", "TA", "10:00:00", "60", "DROPPED"),
        ("c06", "TB", "09:00:00", "0", "NORMAL"),
        ("c07", "TB", "12:00:00", "60", "NORMAL"),
        ("c08", "TB", "12:01:00", "60", "NORMAL"),
        ("c09", "TC", "23:59:30", "60", None),
        ("c10", "TA", "09:00:00", "NA", "NORMAL"),
        ("c11", "TA", "09:00:00", "-1", "NORMAL"),
        ("c12", "TA", "09:00:00", "7201", "NORMAL"),
        ("c13", "TZ", "09:00:00", "12.5", "NORMAL"),
        ("c14", "TA", "not-a-time", "60", "NORMAL"),
    ]
]


@pytest.fixture(scope="module")
def towers(spark):
    return make_silver_towers(spark, TOWERS)


@pytest.fixture(scope="module")
def screened(spark, towers):
    return materialise(
        deduplicate_and_validate_calls(make_bronze_calls(spark, CALLS), towers)
    )


@pytest.fixture(scope="module")
def gold(screened, towers):
    return materialise(gold_tower_hour(filter_valid_calls(screened), towers))


def test_unparseable_tower_attributes_become_null(towers):
    commissioned_on = date(2020, 1, 1)
    assert collect_sorted_rows(
        towers, "tower_id", "capacity_channels", "commissioned_on"
    ) == [
        ("TA", 2, commissioned_on),
        ("TB", 0, None),
        ("TC", None, commissioned_on),
    ]


def test_emits_one_reject_per_failed_rule_and_none_for_unparseable_start(screened):
    assert collect_sorted_rows(filter_valid_calls(screened), "call_id") == [
        (f"c0{i}",) for i in range(1, 10)
    ]
    assert collect_sorted_rows(explode_reject_reasons(screened)) == [
        ("c10", "duration_not_numeric"),
        ("c11", "duration_out_of_range"),
        ("c12", "duration_out_of_range"),
        ("c13", "duration_not_numeric"),
        ("c13", "unknown_tower"),
    ]


def test_validation_rules_can_be_configured_and_extended(spark, towers):
    rules = {
        **validation_rules(longest=7201),
        "start_unreadable": col("start_time").isNull(),
    }
    rejects = dict(
        explode_reject_reasons(
            deduplicate_and_validate_calls(
                make_bronze_calls(spark, CALLS), towers, rules
            )
        ).collect()
    )
    assert rejects["c14"] == "start_unreadable" and "c12" not in rejects


def test_later_valid_duplicate_does_not_replace_invalid_call(spark, towers):
    duplicates = [
        call("c1", seconds="NA"),
        call("c1", landed=LANDED_AT + timedelta(microseconds=1)),
    ]
    assert make_silver_calls(spark, duplicates, towers).count() == 0


@pytest.mark.parametrize("step", [1, -1])
def test_deduplication_breaks_hash_ties_by_column_values(spark, towers, step):
    duplicates = [
        call("c1", cause="DROPPED", direction=None),
        call("c1", cause=None, direction="DROPPED", file="z.csv"),
    ]
    assert collect_sorted_rows(
        make_silver_calls(spark, duplicates[::step], towers),
        "is_dropped",
        "_source_file",
    ) == [(None, "z.csv")]


def test_duplicate_tower_does_not_cause_join_fan_out(spark):
    calls_df = make_silver_calls(
        spark,
        [call("c1", start="2026-03-08 01:59:30")],
        make_silver_towers(spark, [tower("TA"), tower("TA")]),
    )
    assert collect_sorted_rows(calls_df, "end_ts") == [
        (datetime(2026, 3, 8, 2, 0, 30),)
    ]


def test_gold_counts_each_call_in_its_start_hour_only(gold):
    metric_columns = [
        "calls",
        "dropped_calls",
        "drop_rate",
        "peak_concurrent",
        "utilisation",
        "avg_duration_seconds",
    ]
    assert collect_sorted_rows(gold, "tower_id", "hour_of_day", *metric_columns) == [
        ("TA", 9, 4, 1, 0.25, 2, 1.0, 2115.0),
        ("TA", 10, 1, 1, 1.0, 1, 0.5, 60.0),
        ("TB", 9, 1, 0, 0.0, 0, None, 0.0),
        ("TB", 12, 2, 0, 0.0, 1, None, 60.0),
        ("TC", 23, 1, None, None, 1, None, 60.0),
    ]


def test_gold_reports_return_expected_metrics(gold):
    assert reliability.worst_hour(gold).collect() == [
        ("TA", 10, 1, 1, 100.0, 40.0),
        ("TB", 9, 1, 0, 0.0, 0.0),
        ("TC", 23, 1, None, None, None),
    ]
    assert reliability.overall_totals(gold).first() == (5, 9, 2, 2 / 9, 22.22)
    assert dashboard.scope_kpis(dashboard.filter_scope(gold)).first() == (
        8,
        2,
        25.0,
        2,
        75.0,
    )


def test_row_count_mismatch_is_reported_and_raises_in_strict_mode(gold, towers):
    layers = {"towers": towers, "gold": gold}
    expected_counts = {"towers": 3, "gold": 6}
    assert collect_sorted_rows(check_row_counts(layers, expected_counts)) == [
        ("gold", 5, 6, False),
        ("towers", 3, 3, True),
    ]
    with pytest.raises(CountMismatchError, match="gold: found 5, expected 6"):
        check_row_counts(layers, expected_counts, strict=True)
