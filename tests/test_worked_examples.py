"""Small hand-calculated test cases that verify the business rules independently of the SQL statements."""

from datetime import date, datetime

import pytest

from callstrata.layers import register
from callstrata.reports import capacity, load, mobility, quality, trends
from callstrata.schemas import GOLD, RAW_CALLS, TOWER_CHANGES
from tests.support import (
    call,
    make_df,
    make_tower_hour,
    collect_sorted_rows,
    make_silver_calls,
    tower,
    make_silver_towers,
)

FIRST, SECOND = date(2025, 1, 1), date(2025, 1, 2)


def make_timestamp(day, *time):
    return datetime(2025, 1, day, *time)


@pytest.fixture(scope="module")
def towers(spark):
    return make_silver_towers(spark, map(tower, ["TA", "TB", "TC", "TD"]))


@pytest.fixture(scope="module")
def around_midnight(spark, towers):
    """Calls from 23:10 to 01:00, 23:50 to 00:10, 00:05 to 00:06 and 00:10 to 00:20."""
    rows = [
        call("a", start="2025-01-01 23:10:00", seconds="6600"),
        call("b", start="2025-01-01 23:50:00", seconds="1200", cause="DROPPED"),
        call("c", start="2025-01-02 00:05:00", seconds="60"),
        call("d", start="2025-01-02 00:10:00", seconds="600", cause="DROPPED"),
    ]
    return make_silver_calls(spark, rows, towers)


@pytest.fixture(scope="module")
def changes(spark):
    """Changes to TA: 2 to 4 channels at 23:30 (superseding a change to 8), a no-op update, and a new city on Jan 3."""
    rows = [
        (2, *tower("TA", capacity="4"), make_timestamp(1, 23, 30)),
        (1, *tower("TA", capacity="8"), make_timestamp(1, 23, 30)),
        (3, *tower("TA", capacity="4"), make_timestamp(2, 12)),
        (4, *tower("TA", "South", capacity="4"), make_timestamp(3, 0)),
    ]
    return register.typed_changes(make_df(spark, rows, TOWER_CHANGES))


def test_carryover_calls_increase_next_hour_peak(around_midnight):
    assert collect_sorted_rows(load.carryover_peak(around_midnight)) == [
        ("TA", FIRST, 23, 0, 2, 2),
        ("TA", SECOND, 0, 2, 3, 1),
    ]


def test_carried_traffic_splits_call_duration_across_hours(around_midnight, towers):
    traffic_df = load.carried_traffic(around_midnight, towers)
    assert collect_sorted_rows(
        traffic_df, "call_date", "busy_seconds", "occupancy"
    ) == [(FIRST, 3600, 0.5), (SECOND, 4860, 0.675)]


def test_network_peak_is_computed_per_day(around_midnight):
    assert collect_sorted_rows(load.network_peak_by_day(around_midnight)) == [
        (FIRST, 2, make_timestamp(1, 23, 50)),
        (SECOND, 3, make_timestamp(2, 0, 5)),
    ]


def test_busiest_sixty_minutes_excludes_window_end_and_breaks_ties_by_earliest_start(
    around_midnight,
):
    assert collect_sorted_rows(load.busiest_sixty_minutes(around_midnight)) == [
        ("TA", make_timestamp(1, 23, 10), 3, 1)
    ]


def test_silent_periods_require_at_least_six_hours_and_can_span_midnight(spark):
    active_hours = [
        (0, 5, 2),
        (0, 11, 2),
        (0, 17, 2),
        (0, 21, 2),
        (1, 6, 2),
        (1, 12, 2),
        (1, 17, 2),
        (1, 23, 6),
    ]
    gold_df = make_df(
        spark,
        [
            make_tower_hour("TA", call_count, 0, day, hour_of_day)
            for day, hour_of_day, call_count in active_hours
        ],
        GOLD,
    )
    assert collect_sorted_rows(
        trends.silent_periods(
            gold_df, make_silver_towers(spark, [tower("TA"), tower("TB")])
        )
    ) == [
        ("TA", make_timestamp(1, 22), make_timestamp(2, 6), 8, 6 / 2 + 2 / 2),
        ("TB", make_timestamp(1, 0), make_timestamp(3, 0), 48, 0.0),
    ]


def test_watchlist_streak_ends_at_exactly_five_percent_drop_rate_or_day_without_calls(
    spark,
):
    drops_by_day = {0: 2, 1: 2, 2: 3, 3: 1, 4: 2, 5: 2, 7: 2, 8: 2, 9: 2}
    gold_df = make_df(
        spark,
        [
            make_tower_hour("TA", 20, drop_count, day)
            for day, drop_count in drops_by_day.items()
        ],
        GOLD,
    )
    assert collect_sorted_rows(
        trends.watchlist_streaks(gold_df), "first_day", "days", "drops", "ongoing"
    ) == [
        (FIRST, 3, 7, False),
        (date(2025, 1, 8), 3, 6, True),
    ]
    assert collect_sorted_rows(trends.rolling_drop_rate(gold_df))[-1] == (
        "TA",
        date(2025, 1, 10),
        120,
        11,
        11 / 120,
        7 / 60,
    )


def test_infrequent_tower_move_does_not_merge_zones(spark, towers):
    route = ["TA", "TB"] * 6 + ["TC", "TD"] * 2
    rows = [
        call(str(i), tower_id, f"2025-01-01 09:{i:02}:00", cause="DROPPED" * (i == 11))
        for i, tower_id in enumerate(route)
    ]
    calls_df = make_silver_calls(spark, rows, towers)
    assert collect_sorted_rows(mobility.tower_moves(calls_df)) == [
        ("TA", "TB", 6, 1, 0),
        ("TB", "TA", 5, 1, 0),
        ("TB", "TC", 1, 1, 1),
        ("TC", "TD", 2, 1, 0),
        ("TD", "TC", 1, 1, 0),
    ]
    assert collect_sorted_rows(
        mobility.tower_zones(calls_df, towers),
        "tower_id",
        "zone_id",
        "zone_calls",
        "zone_drops",
    ) == [
        ("TA", "TA", 12, 1),
        ("TB", "TA", 12, 1),
        ("TC", "TC", 4, 0),
        ("TD", "TC", 4, 0),
    ]


def test_tower_history_keeps_last_change_per_timestamp_and_skips_no_op_changes(
    towers, changes
):
    history_df = register.build_tower_history(towers, changes).filter("tower_id = 'TA'")
    assert collect_sorted_rows(
        history_df, "version", "city", "capacity_channels", "valid_from", "valid_to"
    ) == [
        (1, "North", 2, None, make_timestamp(1, 23, 30)),
        (2, "North", 4, make_timestamp(1, 23, 30), make_timestamp(3, 0)),
        (3, "South", 4, make_timestamp(3, 0), None),
    ]


def test_capacity_change_takes_effect_from_next_full_hour(spark, changes):
    gold_df = make_df(
        spark,
        [
            make_tower_hour("TA", 2, 0, 0, 23, peak=2),
            make_tower_hour("TA", 2, 0, 1, 0, peak=2),
        ],
        GOLD,
    )
    utilisation_df = register.utilisation_as_of(gold_df, changes)
    assert collect_sorted_rows(
        utilisation_df, "call_date", "capacity_as_of", "utilisation_as_of"
    ) == [(FIRST, 2, 1.0), (SECOND, 4, 0.5)]


def test_capacity_change_effect_is_compared_with_other_towers(
    spark, around_midnight, towers, changes
):
    control_rows = [
        call("x", "TB", "2025-01-01 23:29:59", cause="DROPPED"),
        call("y", "TB", "2025-01-01 23:30:00"),
    ]
    calls_df = around_midnight.union(make_silver_calls(spark, control_rows, towers))
    assert collect_sorted_rows(
        capacity.capacity_change_effect(
            calls_df, register.build_tower_history(towers, changes)
        )
    ) == [("TA", make_timestamp(1, 23, 30), 2, 4, 1, 0, 3, 2, 2 / 3, -1.0)]


def test_sequence_gaps_ignore_case_leading_zeros_and_unparseable_ids(spark):
    file_by_call_id = {
        "K-1-04095": "a",
        "k-1-4096": "b",
        "k-1-4099": "d",
        "K-1-4099": "c",
        "k-1-9000": "e",
        "k2-4097": "x",
    }
    unparseable_ids = [None, "-5", "k-1-4097 ", "k-1-" + "9" * 19]
    raw_calls_df = make_df(
        spark,
        [
            *(
                call(call_id, file=file_name)
                for call_id, file_name in file_by_call_id.items()
            ),
            *map(call, unparseable_ids),
        ],
        RAW_CALLS,
    )
    assert collect_sorted_rows(quality.sequence_gaps(raw_calls_df)) == [
        ("k-1", 4097, 4098, 2, "b", "c"),
        ("k-1", 4100, 8999, 4900, "c", "e"),
    ]
