"""Test the column expression helpers."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import lit

from callstrata.functions import clock
from callstrata.functions.erlang import required_channels
from callstrata.functions.parsing import parse
from callstrata.functions.rates import exceeds_drop_rate, rounded_percent
from callstrata.schemas import DATE, DOUBLE, INT, TIMESTAMP_NTZ
from tests.support import make_df

DST_GAP_TIMESTAMP = datetime(2026, 3, 8, 2, 30)


@pytest.mark.parametrize(
    ("kind", "readable", "unreadable"),
    [
        (
            INT,
            {"7": 7, " +007\t": 7, "-0": 0, "2147483647": 2**31 - 1},
            ["", "4.5", "1e2", "１", "2147483648", "- 1", "1\xa0"],
        ),
        (
            DOUBLE,
            {"1.": 1.0, "-.5": -0.5, "2E-1": 0.2},
            ["NaN", "inf", "1d", "1e999", ".", "0x1p3"],
        ),
        (
            DATE,
            {" 2024-02-29 ": date(2024, 2, 29)},
            ["2023-02-29", "2024", "2024-2-9", "0000-01-01", "29/02/2024"],
        ),
        (
            TIMESTAMP_NTZ,
            {
                "2026-03-08 02:30:00": DST_GAP_TIMESTAMP,
                "\n2026-03-08T02:30:00 ": DST_GAP_TIMESTAMP,
            },
            [
                "2026-03-08",
                "2026-03-08 24:00:00",
                "2026-03-08 02:30:60",
                "2026-03-08 02:30:00 UTC",
                "now",
            ],
        ),
    ],
)
def test_parse_is_strict_and_never_raises(spark, kind, readable, unreadable):
    expected = {**readable, **dict.fromkeys([*unreadable, None])}
    texts_df = make_df(spark, [(text,) for text in expected], "text string")
    assert dict(texts_df.select("text", parse("text", kind)).collect()) == expected


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_wall_clock_arithmetic_ignores_session_time_zone(spark, settings, zone):
    settings({"spark.sql.session.timeZone": zone})
    timestamps = [
        DST_GAP_TIMESTAMP,
        datetime(2026, 11, 1, 1, 30),
        datetime(1969, 12, 31, 23, 59, 59),
        datetime(9999, 12, 31, 12),
    ]
    epoch_seconds = clock.to_seconds("moment")
    hour_start_seconds = clock.hour_start(
        clock.date_of(epoch_seconds), clock.hour_of(epoch_seconds)
    )
    result_df = make_df(
        spark, [(ts,) for ts in timestamps], "moment timestamp_ntz"
    ).select(
        epoch_seconds,
        clock.from_seconds(epoch_seconds),
        clock.from_seconds(hour_start_seconds),
    )
    assert result_df.collect() == [
        (
            (ts - datetime(1970, 1, 1)).total_seconds(),
            ts,
            ts.replace(minute=0, second=0),
        )
        for ts in timestamps
    ]


def test_percent_rounds_half_up_from_exact_ratio_and_threshold_is_exclusive(spark):
    counts_df = make_df(
        spark,
        [(23, 4000), (1, 800), (1, 20), (2, 39), (None, 5), (0, 0)],
        "drops long, calls long",
    )
    assert counts_df.select(rounded_percent(), exceeds_drop_rate()).collect() == [
        (0.58, False),
        (0.13, False),
        (5.0, False),
        (5.13, True),
        (None, False),
        (None, False),
    ]


@pytest.mark.parametrize("limit", [0.02, 0.001, 0.3])
def test_required_channels_matches_full_erlang_b_recurrence(spark, limit):
    erlangs = [1 / 3600, 0.02, 1.0, 10.0, 2030.5, 45_000.0, 900_000.0]
    loads_df = make_df(spark, [(load,) for load in erlangs], "erlangs double")
    for load, actual in loads_df.select(
        "erlangs", required_channels("erlangs", limit)
    ).collect():
        channels, inverse_blocking = 0, 1.0
        while 1 / inverse_blocking > limit:
            channels += 1
            inverse_blocking = 1 + inverse_blocking * channels / load
        assert actual == (channels, pytest.approx(1 / inverse_blocking, rel=1e-10))


def test_zero_traffic_requires_no_channels(spark):
    assert spark.range(1).select(required_channels(lit(0.0), 0.02)).first()[0] == (
        0,
        0.0,
    )
