"""Run each streaming job over a recorded feed, using a temporary inbox and tables.

The feed is replayed in ingestion order. The job stops after processing the backlog, then restarts from its
checkpoint to process the later arrivals.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from callstrata import schemas
from callstrata.layers.bronze import bronze_from_feed
from callstrata.layers.network import Network
from callstrata.plans.refresh import refresh_gold
from callstrata.plans.silver_store import read_committed
from callstrata.plans.tables import GOLD_TOWER_HOUR
from callstrata.sources.feeds import read_feed
from callstrata.sources.scratch import create_scratch_folder
from callstrata.sources.tables import Namespace, Table, create_scratch_namespace
from callstrata.streaming import live
from callstrata.streaming.inbox import (
    read_feed_stream,
    replay,
    replay_call_files,
    read_replayed_call_stream,
)
from callstrata.streaming.jobs import (
    BRONZE_STREAM,
    DownstreamUpdater,
    start_bronze,
    start_silver,
)


def stream_bronze_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest call CSV files into bronze as they arrive, each line exactly once."""
    namespace = create_scratch_namespace(spark)
    inbox = create_scratch_folder(spark, "inbox")
    for _ in replay_call_files(read_feed(spark, data_dir, "call_lines"), inbox):
        start_bronze(
            namespace, bronze_from_feed(read_replayed_call_stream(spark, inbox))
        ).awaitTermination()
    return namespace.read(BRONZE_STREAM)


def stream_silver_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate, validate and quarantine call records as they arrive."""
    return read_committed(_run_streaming_pipeline(Network(spark, data_dir), [])).select(
        *schemas.SILVER_CALLS.names
    )


def stream_gold_tower_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the gold tower-hour table, including peaks, from the call stream."""
    network = Network(spark, data_dir)
    return _run_streaming_pipeline(
        network, [partial(refresh_gold, towers=network.towers)]
    ).read(GOLD_TOWER_HOUR)


def stream_closed_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tower-hour's counts as of three hours after its end, and the number of late-arriving calls."""
    return _build_live_table(
        Network(spark, data_dir), live.keep_closed_hours, live.CLOSED_HOURS
    )


def stream_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the watchlist, including each tower's qualification date, from the call stream."""
    return _build_live_table(
        Network(spark, data_dir), live.keep_watchlist, live.WATCHLIST
    )


def stream_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on towers whose drop rate exceeds 5% over a one-hour sliding window."""
    return _build_live_table(
        Network(spark, data_dir), live.keep_drop_alerts, live.DROP_ALERTS
    )


def stream_broken_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise each subscriber's calls as they arrive and return the sessions interrupted by a dropped call."""
    return _build_live_table(
        Network(spark, data_dir), live.keep_broken_sessions, live.BROKEN_SESSIONS
    )


def _run_streaming_pipeline(
    network: Network, followers: Sequence[DownstreamUpdater]
) -> Namespace:
    spark = network.spark
    namespace = create_scratch_namespace(spark)
    inbox = create_scratch_folder(spark, "inbox")
    for _ in replay(network.feed("raw_calls"), inbox):
        call_stream = read_feed_stream(spark, inbox, schemas.RAW_CALLS)
        start_silver(
            namespace, call_stream, network.towers, followers
        ).awaitTermination()
    return namespace


def _build_live_table(
    network: Network, updater: DownstreamUpdater, table: Table
) -> DataFrame:
    return (
        _run_streaming_pipeline(network, [updater])
        .read(table)
        .drop(*table.partition_by)
    )
