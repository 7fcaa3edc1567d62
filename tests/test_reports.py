"""Tests for report thresholds, tie-breaking, sort order and empty input."""

from datetime import datetime

import pytest

from callstrata.reports import dashboard, load, quality, reliability, subscribers
from callstrata.schemas import GOLD
from tests.support import (
    call,
    make_df,
    make_tower_hour,
    collect_sorted_rows,
    make_silver_calls,
    tower,
    make_silver_towers,
)


def test_watchlist_requires_drop_rate_above_five_percent_on_more_than_ten_days(spark):
    rows = [
        *(make_tower_hour("exactly 5%", 20, 1, day) for day in range(11)),
        *(make_tower_hour("ten days", 20, 2, day) for day in range(10)),
        *(make_tower_hour("scattered", 20, 2, 3 * day) for day in range(11)),
        *(make_tower_hour("worst", 20, 2, day) for day in range(12)),
    ]
    assert reliability.watchlist(make_df(spark, rows, GOLD)).collect() == [
        ("worst", 12),
        ("scattered", 11),
    ]


def test_drop_rates_are_ratios_of_sums_sorted_by_group_key(spark):
    gold_df = make_df(
        spark,
        [
            make_tower_hour("T", 1, 1, 0, 23, peak=7),
            make_tower_hour("T", 99, 0, 1, 23, peak=7),
            make_tower_hour("T", 4, 1, 2, 5),
        ],
        GOLD,
    )
    assert dashboard.rate_by_hour(gold_df).collect() == [
        (5, 4, 1, 25.0),
        (23, 100, 1, 1.0),
    ]
    assert reliability.rate_by_concurrency(gold_df).collect() == [
        (1, 4, 1, 25.0),
        (7, 100, 1, 1.0),
    ]


def test_top_towers_ranks_by_unrounded_rate_and_breaks_ties_by_id(spark):
    rows = [
        make_tower_hour("Z", 99_999, 10_000),
        *(make_tower_hour(f"T{i:02}", 10, 1) for i in range(13, 0, -1)),
    ]
    top_towers_df = dashboard.top_towers(make_df(spark, rows, GOLD)).select(
        "position", "tower_id", "drop_rate_pct"
    )
    assert top_towers_df.collect() == [
        (1, "Z", 10.0),
        *((i + 1, f"T{i:02}", 10.0) for i in range(1, 12)),
    ]


@pytest.mark.parametrize(
    ("cities", "towers", "shown"),
    [
        (None, None, "ABC"),
        ([], None, ""),
        (["North", "North"], [], "AB"),
        (["North"], ["B", "C"], "B"),
    ],
)
def test_filter_scope_applies_city_and_tower_filters(spark, cities, towers, shown):
    city_by_tower = {"A": "North", "B": "North", "C": "north", "D": None}
    gold_df = make_df(
        spark,
        [
            make_tower_hour(tower_id, 1, 0, city=city)
            for tower_id, city in city_by_tower.items()
        ],
        GOLD,
    )
    assert collect_sorted_rows(
        dashboard.filter_scope(gold_df, cities, towers), "tower_id"
    ) == [(tower_id,) for tower_id in shown]


def test_filter_options_are_sorted_by_code_point(spark):
    city_by_tower = {
        "T9": "Ähm",
        "t1": "North",
        "T10": "east",
        "T2": "North",
        "T5": "Bay",
        "T0": None,
    }
    gold_df = make_df(
        spark,
        [
            make_tower_hour(tower_id, 1, 0, city=city)
            for tower_id, city in city_by_tower.items()
        ],
        GOLD,
    ).repartition(3)
    assert [row.city for row in dashboard.list_cities(gold_df).collect()] == [
        "Bay",
        "North",
        "east",
        "Ähm",
    ]
    assert [row.tower_id for row in dashboard.list_towers(gold_df).collect()] == [
        "T10",
        "T2",
        "T5",
        "T9",
        "t1",
    ]
    assert [
        row.tower_id for row in dashboard.list_filter_options(gold_df).collect()
    ] == ["T5", "T2", "t1", "T10", "T9"]


def test_empty_scope_returns_only_zero_valued_kpis(spark):
    labels = ["avg_utilisation_pct", "drop_rate_pct", "towers"]
    panels_df = dashboard.build_panels(dashboard.summarise(make_df(spark, [], GOLD)))
    assert collect_sorted_rows(panels_df) == [
        ("kpi", label, 0, 0, 0.0) for label in labels
    ]


def test_field_profile_includes_empty_and_all_null_columns(spark):
    assert collect_sorted_rows(
        quality.field_profile(make_df(spark, [], "a string"))
    ) == [("a", 0, 0, 0, None, None, None)]
    assert collect_sorted_rows(
        quality.field_profile(
            make_df(spark, [(None, "📡 "), (None, "b")], "a string, b string")
        )
    ) == [
        ("a", 2, 0, 0, None, None, None),
        ("b", 0, 2, 1, 2, "b", 1),
    ]


def test_congestion_episode_spans_midnight_and_back_to_back_calls(spark):
    towers_df = make_silver_towers(spark, [tower("TA", capacity="1")])
    rows = [
        call("long", start="2025-01-01 22:00:00", seconds="7200"),
        call("relief", start="2025-01-02 00:00:00", seconds="30", cause="DROPPED"),
        call("blip", start="2025-01-02 00:00:10", seconds="0"),
        call("later", start="2025-01-02 00:00:31", seconds="9"),
    ]
    assert collect_sorted_rows(
        load.congestion_episodes(make_silver_calls(spark, rows, towers_df), towers_df)
    ) == [
        ("TA", datetime(2025, 1, 1, 22), datetime(2025, 1, 2, 0, 0, 30), 7230, 1, 3, 1),
        (
            "TA",
            datetime(2025, 1, 2, 0, 0, 31),
            datetime(2025, 1, 2, 0, 0, 40),
            9,
            1,
            1,
            0,
        ),
    ]


def test_redial_window_is_inclusive_and_excludes_self_matches(spark):
    rows = [
        call("alone", seconds="0", cause="DROPPED", subscriber="S1"),
        call("instant", seconds="0", cause="DROPPED", subscriber="S2"),
        call("same second", subscriber="S2"),
        call("in time", cause="DROPPED", subscriber="S3"),
        call("at 120", start="2025-01-01 09:03:00", subscriber="S3"),
        call("too late", cause="DROPPED", subscriber="S4"),
        call("at 121", start="2025-01-01 09:03:01", subscriber="S4"),
    ]
    calls_df = make_silver_calls(spark, rows, make_silver_towers(spark, [tower("TA")]))
    assert subscribers.redials_after_drop(calls_df).collect() == [
        ("TA", 4, 2, 50.0, 60.0)
    ]
