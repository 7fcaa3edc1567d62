"""Tests for streaming jobs with out-of-order batches, failures and restarts."""

import os
from datetime import datetime, timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from callstrata.layers.bronze import bronze_from_feed
from callstrata.layers.network import Network
from callstrata.plans.refresh import refresh_gold
from callstrata.plans.tables import GOLD_TOWER_HOUR, SILVER_CALLS, SILVER_REJECTS
from callstrata.schemas import RAW_CALLS
from callstrata.sources.tables import ensure_namespace
from callstrata.streaming import live
from callstrata.streaming.inbox import (
    read_csv_call_stream,
    read_feed_stream,
    replay_call_files,
    read_replayed_call_stream,
)
from callstrata.streaming.jobs import BRONZE_STREAM, start_bronze, start_silver
from tests.awkward import generate_edge_case_feeds
from tests.support import (
    LANDED_AT,
    make_arrow_table,
    assert_matches_sql,
    call,
    list_data_files,
    collect_sorted_rows,
    run_sql,
    tower,
    make_silver_towers,
)


def deliver(namespace, inbox, calls, towers, followers):
    """Write a new file to the inbox and run the silver stream until all available input is processed."""
    inbox.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(calls, RAW_CALLS), inbox / f"{len(os.listdir(inbox))}.parquet"
    )
    start_silver(
        namespace,
        read_feed_stream(namespace.spark, str(inbox), RAW_CALLS),
        towers,
        followers,
    ).awaitTermination()


@pytest.fixture(scope="module")
def streamed(spark, awkward, tmp_path_factory):
    """Build all live tables from three out-of-order batches, injecting a failure midway through the second."""
    namespace = ensure_namespace(
        spark, "streamed", str(tmp_path_factory.mktemp("streamed"))
    )
    calls = generate_edge_case_feeds()["raw_calls"]
    towers_df = Network(spark, awkward).towers
    deliver_batch = partial(deliver, namespace, tmp_path_factory.mktemp("inbox"))
    downstream_updaters = [
        live.keep_closed_hours,
        live.keep_watchlist,
        live.keep_drop_alerts,
        live.keep_broken_sessions,
        partial(refresh_gold, towers=towers_df),
    ]

    def fail(_):
        raise ConnectionError("made-up failure")

    deliver_batch(calls[:3000], towers_df, downstream_updaters)
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        deliver_batch(calls[3000:-60], towers_df, [downstream_updaters[0], fail])
    deliver_batch(calls[-60:], towers_df, downstream_updaters)
    return namespace


@pytest.mark.parametrize(
    ("statement", "table"),
    {
        "silver_calls": SILVER_CALLS,
        "silver_rejects": SILVER_REJECTS,
        "gold_tower_hour": GOLD_TOWER_HOUR,
        "closed_hours": live.CLOSED_HOURS,
        "late_calls": live.LATE_CALLS,
        "dated_watchlist": live.WATCHLIST,
        "drop_alerts": live.DROP_ALERTS,
        "broken_sessions": live.BROKEN_SESSIONS,
    }.items(),
)
def test_batching_and_failures_do_not_change_the_result(
    streamed, awkward, statement, table
):
    columns = run_sql(awkward, statement).column_names
    assert (
        assert_matches_sql(streamed.read(table).select(*columns), awkward, statement)
        > 0
    )


def test_late_calls_remove_watchlist_entry_retract_alerts_and_merge_sessions(
    spark, namespace, tmp_path
):
    downstream_updaters = [
        live.keep_watchlist,
        live.keep_drop_alerts,
        live.keep_broken_sessions,
    ]
    deliver_batch = partial(
        deliver,
        namespace,
        tmp_path / "inbox",
        towers=make_silver_towers(spark, [tower("TA")]),
        followers=downstream_updaters,
    )
    morning_starts = [f"2025-01-{day:02} 09:00:00" for day in range(3, 12)]
    daily_dropped_calls = [
        call(start, start=start, cause="DROPPED", subscriber=None)
        for start in morning_starts
    ]
    overnight_starts = [
        "2025-01-01 23:50:00",
        "2025-01-02 00:11:00",
        "2025-01-02 00:12:00",
    ]
    deliver_batch(
        daily_dropped_calls
        + [call(start, start=start, cause="DROPPED") for start in overnight_starts]
    )
    tables = (live.WATCHLIST, live.DROP_ALERTS, live.BROKEN_SESSIONS)
    assert [namespace.read(table).count() for table in tables] == [1, 3, 2]

    late_arrival_time = LANDED_AT + timedelta(days=40)
    deliver_batch(
        [
            call(
                f"late {i}",
                start="2025-01-02 00:01:00",
                seconds="0",
                landed=late_arrival_time,
            )
            for i in range(57)
        ]
    )
    assert (
        namespace.read(live.WATCHLIST).count()
        == namespace.read(live.DROP_ALERTS).count()
        == 0
    )
    assert collect_sorted_rows(
        namespace.read(live.BROKEN_SESSIONS).drop("end_date")
    ) == [("S1", datetime(2025, 1, 1, 23, 50), datetime(2025, 1, 2, 0, 13), 60, 3, 1)]


def test_csv_files_are_ingested_exactly_once_even_when_late(spark, namespace, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()

    def ingest_and_collect():
        start_bronze(
            namespace, bronze_from_feed(read_csv_call_stream(spark, str(inbox)))
        ).awaitTermination()
        return collect_sorted_rows(
            namespace.read(BRONZE_STREAM), "call_id", "subscriber_id"
        )

    (inbox / "new.csv").write_text('call_id\nc1," a,b"\n\nc1," a,b"\n')
    assert ingest_and_collect() == ingest_and_collect() == [("c1", " a,b")] * 2
    (inbox / "old.csv").write_text("call_id\nc0\n")
    os.utime(inbox / "old.csv", (1e9, 1e9))
    assert ingest_and_collect() == [("c0", None), ("c1", " a,b"), ("c1", " a,b")]


def test_replay_writes_one_csv_per_source_file_and_each_is_ingested_once(
    spark, namespace, awkward, tmp_path
):
    inbox = str(tmp_path / "inbox")
    list(replay_call_files(Network(spark, awkward).feed("call_lines"), inbox))
    files = sorted(
        (path.parent.parent.name, path.suffix) for path in list_data_files(inbox)
    )
    assert files == [
        (f"file={name}", ".csv") for name in ("a.csv", "b.csv", "early.csv")
    ]
    for _ in range(2):
        start_bronze(
            namespace,
            bronze_from_feed(read_replayed_call_stream(spark, inbox, max_files=1)),
        ).awaitTermination()
    assert_matches_sql(namespace.read(BRONZE_STREAM), awkward, "bronze_call_files")
