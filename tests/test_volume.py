"""Tests for job shuffle and write volumes, measured from the Spark event log."""

import json
from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timedelta
from functools import partial
from random import Random
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, to_date, xxhash64

from callstrata.layers import queries as layers
from callstrata.layers.gold import (
    bucket_by_start_hour,
    gold_of_stored_calls,
    gold_tower_hour,
    hourly_traffic_with_peak,
)
from callstrata.layers.network import Network
from callstrata.models import queries as models
from callstrata.operators.intervals import peak_concurrency
from callstrata.operators.sieve import prefilter_duplicates
from callstrata.plans import queries as plans
from callstrata.plans.call_index import known_ids
from callstrata.plans.merge import merge_delivery
from callstrata.plans.refresh import refresh_gold
from callstrata.plans.silver_store import add_batch, read_committed
from callstrata.plans.stages import ingest
from callstrata.plans.tables import BRONZE_CALLS, GOLD_TOWER_HOUR
from callstrata.reports import queries as reports
from callstrata.reports.subscribers import redials_after_drop
from callstrata.schemas import CALL_TEXT, LONG, TOWER_HOUR, schema
from callstrata.sources.csv_files import export_csv, write_raw_csv
from callstrata.sources.scratch import materialise
from callstrata.sources.tables import Table
from callstrata.standins import queries as standins
from callstrata.streaming import live
from callstrata.streaming.inbox import replay
from tests.awkward import write_feeds
from tests.support import (
    make_bronze_calls,
    call,
    list_data_files,
    collect_sorted_rows,
    make_silver_calls,
    tower,
)

NUM_CALLS = 8000
HASH_BYTES = 32


@pytest.fixture(scope="module")
def feeds(tmp_path_factory):
    """Write two days of synthetic calls across 200 towers, with 1% of the calls duplicated."""
    randrange, calls = Random(7).randrange, []
    for i in range(NUM_CALLS):
        start = datetime(2025, 1, 1) + timedelta(seconds=i * 21 + randrange(21))
        cause = "NORMAL" if randrange(30) else "DROPPED"
        landed_at = start.replace(minute=59, second=59)
        fields = (
            f"T{randrange(200)}",
            str(start),
            str(randrange(600)),
            cause,
            f"S{randrange(1000)}",
        )
        calls.append(call(f"c{i}", *fields, landed=landed_at))
    towers = [tower(f"T{i}") for i in range(200)]
    return write_feeds(
        tmp_path_factory.mktemp("feeds"),
        raw_calls=calls + calls[::100],
        raw_towers=towers,
    )


@pytest.fixture(scope="module")
def network(spark, feeds):
    return Network(spark, feeds)


@pytest.fixture
def measured(spark, tmp_path_factory):
    """Provide a context manager that yields task metric totals and maxima for its block, populated on exit."""
    spark_context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    event_log_conf = (
        spark_context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )

    @contextmanager
    def capture_metrics():
        log_dir = tmp_path_factory.mktemp("events")
        metrics = Counter()
        log_uri = jvm.java.net.URI(log_dir.as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "job", jvm.scala.Option.empty(), log_uri, event_log_conf
        )
        spark_context.listenerBus().waitUntilEmpty()
        listener.start()
        spark_context.addSparkListener(listener)
        try:
            yield metrics
            spark_context.listenerBus().waitUntilEmpty()
        finally:
            spark_context.removeSparkListener(listener)
            listener.stop()
        for event in map(json.loads, (log_dir / "job").read_text().splitlines()):
            if task_metrics := event.get("Task Metrics"):
                metrics.update(
                    shuffled_bytes=task_metrics["Shuffle Write Metrics"][
                        "Shuffle Bytes Written"
                    ],
                    shuffled_rows=task_metrics["Shuffle Write Metrics"][
                        "Shuffle Records Written"
                    ],
                    written_bytes=task_metrics["Output Metrics"]["Bytes Written"],
                    working_memory=task_metrics["Peak Execution Memory"],
                    tasks=1,
                )
                metrics |= Counter(
                    most_rows_sent=task_metrics["Shuffle Write Metrics"][
                        "Shuffle Records Written"
                    ],
                    most_rows_fetched=task_metrics["Shuffle Read Metrics"][
                        "Total Records Read"
                    ],
                )
        assert metrics["tasks"]

    return capture_metrics


def test_initial_load_does_not_shuffle_full_records(namespace, network, measured):
    with measured() as metrics:
        assert (
            merge_delivery(namespace, network.bronze_calls, network.towers).valid
            == NUM_CALLS
        )
    assert metrics["shuffled_bytes"] < HASH_BYTES * NUM_CALLS
    # Bronze and silver combined are smaller than their uncompressed hex hashes alone.
    assert metrics["written_bytes"] < 4 * HASH_BYTES * NUM_CALLS


def test_table_write_uses_small_splits_without_sorting(
    spark, namespace, measured, settings, monkeypatch
):
    df = materialise(
        spark.range(NUM_CALLS, numPartitions=1).withColumn("part", col("id") % 3)
    )
    settings({"spark.sql.files.maxPartitionBytes": "128MB"})
    monkeypatch.setattr("callstrata.session.SPLIT_SIZE", "8k")
    with measured() as metrics:
        assert (
            namespace.prepare(
                Table("parts", schema(id=LONG, part=LONG), ("part",)), df
            ).size
            == NUM_CALLS
        )
    assert metrics["tasks"] > 1 and metrics["working_memory"] == 0
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "128MB"


@pytest.fixture
def shuffles_after_late_calls(spark, namespace, network, measured, as_if_large):
    """Return a function that measures a downstream update's shuffled rows per table row, given one late call per date."""

    def measure_shuffle_ratio(update_downstream, table):
        merge_delivery(namespace, network.bronze_calls, network.towers)
        update_downstream(namespace)
        late_calls = [
            call(f"late {day}", "T1", f"2025-01-0{day} 09:00:00", cause="DROPPED")
            for day in (1, 2)
        ]
        merge_delivery(namespace, make_bronze_calls(spark, late_calls), network.towers)
        with measured() as metrics:
            update_downstream(namespace)
        row_count, call_count = (
            namespace.read(table).agg(count("*"), F.sum("calls")).first()
        )
        assert call_count > NUM_CALLS
        return metrics["shuffled_rows"] / row_count

    return measure_shuffle_ratio


def test_late_calls_join_only_sessions_they_may_reopen(shuffles_after_late_calls):
    assert shuffles_after_late_calls(live.keep_broken_sessions, live.SESSIONS) < 1.5


def test_gold_peak_concurrency_matches_timestamp_sweep_with_smaller_shuffle(
    network, measured
):
    calls_df = materialise(network.calls)
    columns = [*TOWER_HOUR, "peak_concurrent", "calls", "dropped_calls"]
    sum_exprs = {
        "calls": lit(1),
        "dropped_calls": col("is_dropped"),
        "seconds": col("duration_int"),
    }
    with measured() as baseline_metrics:
        expected_df = materialise(
            peak_concurrency(
                bucket_by_start_hour(calls_df),
                TOWER_HOUR,
                "start_time",
                "end_ts",
                sum_exprs,
            )
        )
    with measured() as metrics:
        actual_df = materialise(hourly_traffic_with_peak(calls_df))
    assert collect_sorted_rows(actual_df, *columns) == collect_sorted_rows(
        expected_df, *columns
    )
    assert metrics["shuffled_bytes"] < 0.95 * baseline_metrics["shuffled_bytes"]


def test_replay_writes_same_rows_in_fewer_bytes_than_plain_copy(
    spark, network, measured, tmp_path
):
    feed_df = network.feed("raw_calls")
    inbox = str(tmp_path / "inbox")
    with measured() as baseline_metrics:
        materialise(feed_df)
    with measured() as metrics:
        list(replay(feed_df, inbox))
    assert collect_sorted_rows(spark.read.parquet(inbox)) == collect_sorted_rows(
        feed_df
    )
    assert metrics["written_bytes"] < 0.8 * baseline_metrics["written_bytes"]


def test_late_calls_join_only_affected_alert_windows(shuffles_after_late_calls):
    assert shuffles_after_late_calls(live.keep_drop_alerts, live.QUARTER_HOURS) < 2.5


def test_late_calls_reaggregate_only_affected_hours(shuffles_after_late_calls):
    assert shuffles_after_late_calls(live.keep_closed_hours, live.CLOSED_HOURS) < 1.5


def test_refresh_joins_only_calls_and_gold_rows_of_affected_hours(
    network, shuffles_after_late_calls
):
    assert (
        shuffles_after_late_calls(
            partial(refresh_gold, towers=network.towers), GOLD_TOWER_HOUR
        )
        < 1.5
    )


def test_late_calls_reaggregate_only_affected_tower_days(shuffles_after_late_calls):
    assert shuffles_after_late_calls(live.keep_watchlist, live.TOWER_DAYS) < 1.5


def test_list_towers_does_not_shuffle_full_records(spark, feeds, measured):
    with measured() as metrics:
        assert reports.list_towers(spark, feeds).collect()
    assert metrics["shuffled_bytes"] < HASH_BYTES * NUM_CALLS


def test_merge_compresses_call_index_with_zstd(spark, namespace, network):
    for call_id in ("first", "second"):
        merge_delivery(
            namespace, make_bronze_calls(spark, [call(call_id, "T1")]), network.towers
        )
    assert all(
        ".zstd." in path.name
        for path in list_data_files(f"{namespace.location}/call_index")
    )


def test_quarantine_does_not_shuffle_valid_records(spark, feeds, measured):
    with measured() as metrics:
        assert layers.quarantined_calls(spark, feeds).collect() == []
    assert metrics["shuffled_bytes"] < HASH_BYTES * NUM_CALLS


def test_rebuild_adds_little_shuffle_beyond_concurrency_sweep(spark, feeds, measured):
    with measured() as metrics:
        assert plans.daily_rebuild(spark, feeds).collect()
    assert metrics["shuffled_bytes"] < 140 * NUM_CALLS


def test_redial_report_shuffles_only_calls_near_a_drop(network, measured, as_if_large):
    calls_df = materialise(network.calls)
    with measured() as metrics:
        assert redials_after_drop(calls_df).collect()
    assert metrics["shuffled_rows"] < NUM_CALLS / 2


def test_single_file_export_shuffles_fraction_of_output_size(
    network, measured, tmp_path
):
    gold_df = materialise(
        network.gold.repartition(1).sortWithinPartitions(xxhash64(*TOWER_HOUR))
    )
    with measured() as metrics:
        assert export_csv(gold_df, str(tmp_path / "export"), files=1) == gold_df.count()
    assert metrics["shuffled_bytes"] < 0.3 * metrics["written_bytes"]


def test_silver_build_does_not_shuffle_full_records(spark, feeds, measured):
    with measured() as metrics:
        assert plans.silver_calls(spark, feeds).collect()
    assert metrics["shuffled_bytes"] < HASH_BYTES * NUM_CALLS


def test_warehouse_sync_ranks_only_rows_with_duplicate_keys(spark, feeds, measured):
    with measured() as metrics:
        assert plans.warehouse_sync(spark, feeds).collect()
    assert metrics["shuffled_bytes"] < 180 * NUM_CALLS


def test_fault_injection_shuffles_records_once(spark, feeds, measured):
    with measured() as metrics:
        assert standins.inject_call_faults(spark, feeds).collect()
    assert metrics["shuffled_bytes"] < 80 * NUM_CALLS


def test_risk_model_shuffles_load_values_instead_of_full_records(
    spark, feeds, measured
):
    with measured() as metrics:
        assert models.drop_risk_model(spark, feeds).collect()
    assert metrics["shuffled_bytes"] < 150 * NUM_CALLS


def test_add_batch_repartitions_by_date_without_raw_text_or_hex_hashes(
    namespace, network, measured
):
    screened_df = materialise(network.screened)
    with measured() as baseline_metrics:
        materialise(screened_df.repartition(to_date("start_time")))
    with measured() as metrics:
        add_batch(namespace, screened_df)
    assert collect_sorted_rows(
        read_committed(namespace), *network.calls.columns
    ) == collect_sorted_rows(network.calls)
    assert metrics["shuffled_bytes"] < 0.8 * baseline_metrics["shuffled_bytes"]


def test_merge_compresses_intermediate_batch_with_zstd(spark, namespace, network):
    with patch("callstrata.plans.merge.known_ids", wraps=known_ids) as known_ids_spy:
        for call_id in ("first", "second"):
            assert (
                merge_delivery(
                    namespace,
                    make_bronze_calls(spark, [call(call_id, "T1")]),
                    network.towers,
                ).valid
                == 1
            )
    files = known_ids_spy.call_args.args[1].inputFiles()
    assert files and all(".zstd." in path for path in files)


def test_prefilter_counts_ids_once_from_small_splits_regardless_of_session_config(
    spark, measured, settings, monkeypatch
):
    ids_df = spark.range(NUM_CALLS, numPartitions=1).select(
        (col("id") % (NUM_CALLS - 5)).alias("id")
    )
    materialised_df = materialise(ids_df, {"maxRecordsPerFile": str(NUM_CALLS // 8)})
    settings({"spark.sql.files.maxPartitionBytes": "128MB"})
    monkeypatch.setattr("callstrata.session.SPLIT_SIZE", "8k")
    with measured() as metrics:
        duplicates_df, unique_df = prefilter_duplicates(materialised_df, ["id"])
        assert (duplicates_df.count(), unique_df.count()) == (10, NUM_CALLS - 10)
    assert (
        metrics["most_rows_sent"] <= NUM_CALLS / 8
        and metrics["shuffled_rows"] < 1.1 * NUM_CALLS
    )


def test_quarantine_counts_only_ids_with_invalid_records(spark, tmp_path, measured):
    # Synthetic records with non-numeric durations or an unknown tower.
    late_arrival_time = datetime(2025, 1, 3)
    invalid_calls = [
        call("c1", seconds="NA", landed=late_arrival_time),
        call("bad", seconds="NA"),
        call(None, "unlisted"),
    ]
    corrected_calls = [
        call("bad", landed=late_arrival_time),
        call(None, landed=late_arrival_time),
    ]
    calls = [call(f"c{i}") for i in range(NUM_CALLS)] + invalid_calls + corrected_calls
    feeds = write_feeds(tmp_path, raw_calls=calls, raw_towers=[tower("TA")])
    with measured() as metrics:
        actual_rows = collect_sorted_rows(
            layers.quarantined_calls(spark, feeds), "call_id", "reasons"
        )
    assert actual_rows == [(None, "unknown_tower"), ("bad", "duration_not_numeric")]
    assert metrics["shuffled_rows"] < NUM_CALLS / 10


def test_rebuild_shuffles_each_call_once_for_concurrency_sweep(
    spark, feeds, network, measured
):
    with measured() as metrics:
        actual_rows = collect_sorted_rows(plans.daily_rebuild(spark, feeds))
    assert actual_rows == collect_sorted_rows(network.gold)
    # The IDs, calls, tower-hour call counts and gold rows are each shuffled once.
    assert metrics["shuffled_rows"] < 4 * NUM_CALLS


def test_skewed_hour_of_stored_calls_is_not_shuffled_to_one_task(
    spark, network, measured, monkeypatch
):
    monkeypatch.setattr("callstrata.layers.gold.BUSY_HOUR_CALLS", 100)
    skewed_calls = [
        call(f"b{i}", "T1", f"2025-01-01 09:{i % 60:02}:00", "90")
        for i in range(NUM_CALLS)
    ]
    background_calls = [
        call(f"q{i}", f"T{i % 5}", f"2025-01-01 {i % 24:02}:59:30") for i in range(200)
    ]
    calls_df = materialise(
        make_silver_calls(spark, skewed_calls + background_calls, network.towers)
    )
    with measured() as metrics:
        actual_rows = collect_sorted_rows(
            gold_of_stored_calls(calls_df, network.towers)
        )
    assert actual_rows == collect_sorted_rows(gold_tower_hour(calls_df, network.towers))
    assert metrics["most_rows_fetched"] < NUM_CALLS / 10


def test_gzipped_calls_are_written_to_small_files_and_fully_ingested(
    namespace, network, tmp_path, monkeypatch
):
    monkeypatch.setattr("callstrata.sources.csv_files.RECORDS_PER_GZIP", NUM_CALLS // 4)
    calls_df = network.feed("raw_calls").select(*CALL_TEXT.names)
    plain_dir = tmp_path / "plain"
    gzip_dir = tmp_path / "packed"
    assert write_raw_csv(calls_df, str(gzip_dir), gzip=True) == write_raw_csv(
        calls_df, str(plain_dir)
    )
    assert collect_sorted_rows(
        ingest(namespace, BRONZE_CALLS, str(gzip_dir)).rows, *calls_df.columns
    ) == collect_sorted_rows(calls_df)
    plain_sizes, gzip_sizes = (
        [path.stat().st_size for path in list_data_files(directory)]
        for directory in (plain_dir, gzip_dir)
    )
    assert len(gzip_sizes) > 4 and sum(gzip_sizes) < 0.3 * sum(plain_sizes)


def test_silver_build_does_not_coalesce_ids_into_large_partitions(
    spark, feeds, measured, settings, monkeypatch
):
    # Reproduce at small scale how AQE coalesces partitions on a large table.
    coalesce_prefix = "spark.sql.adaptive.coalescePartitions"
    settings(
        {
            f"{coalesce_prefix}.parallelismFirst": "false",
            f"{coalesce_prefix}.minPartitionSize": "1k",
        }
    )
    monkeypatch.setattr("callstrata.session.SPLIT_SIZE", "16k")
    with measured() as metrics:
        assert plans.silver_calls(spark, feeds).count() == NUM_CALLS
    assert metrics["most_rows_fetched"] < NUM_CALLS / 2


def test_fault_injection_writes_fewer_bytes_than_raw_csv(
    spark, feeds, measured, tmp_path
):
    with measured() as metrics:
        raw_calls_df = standins.inject_call_faults(spark, feeds)
    with measured() as baseline_metrics:
        assert (
            write_raw_csv(raw_calls_df.drop("ordinal"), str(tmp_path / "plain"))
            > NUM_CALLS
        )
    assert metrics["written_bytes"] < 0.55 * baseline_metrics["written_bytes"]
