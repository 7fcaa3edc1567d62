"""Tests for incremental merges and refreshes: idempotency, out-of-order data and failure recovery."""

from datetime import datetime, timedelta

import pytest

from callstrata.layers.checks import CountMismatchError
from callstrata.layers.gold import gold_tower_hour
from callstrata.layers.network import Network
from callstrata.layers.register import typed_changes
from callstrata.layers.silver import (
    filter_valid_calls,
    explode_reject_reasons,
    deduplicate_and_validate_calls,
)
from callstrata.plans import silver_store
from callstrata.plans.increment import daily_increment
from callstrata.plans.merge import merge_delivery, recover_rejected_calls
from callstrata.plans.refresh import refresh_gold
from callstrata.plans.register import apply_tower_changes, init_current_towers
from callstrata.plans.silver_store import read_committed
from callstrata.plans.stages import build_silver_calls, build_silver_towers
from callstrata.plans.tables import (
    CURRENT_TOWERS,
    GOLD_TOWER_HOUR,
    SILVER_CALLS,
    SILVER_REJECTS,
)
from callstrata.schemas import GOLD, TOWER_CHANGES
from callstrata.sources.csv_files import read_export
from callstrata.sources.feeds import feed_path
from callstrata.sources.scratch import materialise
from callstrata.sources.tables import Namespace
from tests.support import (
    LANDED_AT,
    assert_same_rows,
    make_bronze_calls,
    call,
    list_data_files,
    make_df,
    collect_sorted_rows,
    run_sql,
    stopping,
    tower,
    make_silver_towers,
)

EARLIER = LANDED_AT - timedelta(hours=1)
LATER = LANDED_AT + timedelta(days=30)
EXISTING_CALLS = [
    call("kept"),
    call("untouched", start="2024-12-30 09:00:00"),
    call("only of its day", start="2024-12-31 09:00:00"),
    call("invalid", seconds="NA"),
    call("bad start", start="soon"),
    call(None, seconds="-1"),
]
INCREMENTAL_BATCH = [
    call("late", start="2025-01-01 09:00:30", landed=LATER),
    call("kept", cause="DROPPED", landed=LATER),
    call("invalid", landed=LATER),
    call("bad start", landed=LATER),
    call("only of its day", tower="TZ", landed=EARLIER),
    call(None, start="2025-01-03 09:00:00", landed=EARLIER),
]


@pytest.fixture(scope="module")
def towers(spark):
    return make_silver_towers(spark, [tower("TA")])


@pytest.fixture(scope="module")
def rebuilt(spark, towers):
    return materialise(
        deduplicate_and_validate_calls(
            make_bronze_calls(spark, EXISTING_CALLS + INCREMENTAL_BATCH), towers
        )
    )


@pytest.fixture
def stored(spark, namespace, towers):
    build_silver_calls(namespace, make_bronze_calls(spark, EXISTING_CALLS), towers)
    refresh_gold(namespace, towers)
    return namespace


def assert_equals_rebuild(namespace, rebuilt_df, towers):
    """Assert that the silver and gold tables, read through the catalog, match a full rebuild."""
    calls_df = filter_valid_calls(rebuilt_df)
    gold_df = gold_tower_hour(calls_df, towers)
    expected_tables = {
        SILVER_CALLS: calls_df,
        SILVER_REJECTS: explode_reject_reasons(rebuilt_df),
        GOLD_TOWER_HOUR: gold_df,
    }
    for table, expected_df in expected_tables.items():
        assert collect_sorted_rows(
            namespace.spark.table(f"{namespace.name}.{table.name}"),
            *expected_df.columns,
        ) == collect_sorted_rows(expected_df)


def test_merge_is_idempotent_matches_rebuild_and_skips_unaffected_partitions(
    spark, stored, rebuilt, towers
):
    def list_unaffected_files():
        return {
            path
            for path in list_data_files(stored.location)
            if "2024-12-30" in str(path)
        }

    files_before = list_unaffected_files()
    merge_counts = []
    for _ in range(2):
        counts = merge_delivery(
            stored, make_bronze_calls(spark, INCREMENTAL_BATCH), towers
        )
        merge_counts.append((counts.valid, counts.quarantined, counts.withdrawn))
        refresh_gold(stored, towers)
    assert merge_counts == [(2, 1, 2), (0, 0, 0)]
    assert len(files_before) == 2 and list_unaffected_files() == files_before
    assert_equals_rebuild(stored, rebuilt, towers)


def test_retries_after_failures_do_not_lose_or_duplicate_rows(
    spark, stored, rebuilt, towers
):
    batch_df = make_bronze_calls(spark, INCREMENTAL_BATCH)
    # A batch that is written but never committed or retried must not affect the final tables.
    with stopping(silver_store, "_save_state"):
        merge_delivery(
            stored,
            make_bronze_calls(
                spark, [call("kept", start="2025-02-01 09:00:00", landed=EARLIER)]
            ),
            towers,
        )
    merge_delivery(stored, make_bronze_calls(spark, INCREMENTAL_BATCH[:1]), towers)
    with stopping(Namespace, "update", after=1):
        merge_delivery(stored, batch_df, towers)
    merge_delivery(stored, batch_df, towers)
    with stopping(Namespace, "register"):
        refresh_gold(stored, towers)
    refresh_gold(stored, towers)
    assert_equals_rebuild(stored, rebuilt, towers)


def test_incomplete_rebuild_blocks_merges_and_gold_is_rebuilt_after_retry(
    spark, stored, rebuilt, towers
):
    with stopping(Namespace, "overwrite"):
        build_silver_calls(stored, make_bronze_calls(spark, EXISTING_CALLS), towers)
    with pytest.raises(RuntimeError, match="has not finished"):
        merge_delivery(stored, make_bronze_calls(spark, INCREMENTAL_BATCH), towers)
    build_silver_calls(
        stored, make_bronze_calls(spark, EXISTING_CALLS + INCREMENTAL_BATCH), towers
    )
    refresh_gold(stored, towers)
    assert_equals_rebuild(stored, rebuilt, towers)


def test_refresh_keeps_failing_while_changed_date_has_count_mismatch(
    spark, stored, towers
):
    version = stored.recover(GOLD_TOWER_HOUR)
    stored.update(
        GOLD_TOWER_HOUR,
        lambda gold_df: gold_df.filter("call_date < '2025'"),
        version=version,
    )
    merge_delivery(
        stored,
        make_bronze_calls(spark, [call("next", start="2025-01-01 10:00:00")]),
        towers,
    )
    for _ in range(2):
        with pytest.raises(CountMismatchError, match="found 1, expected 2"):
            refresh_gold(stored, towers)


def test_read_committed_excludes_partially_published_batch(
    spark, stored, rebuilt, towers
):
    rows_before = collect_sorted_rows(read_committed(stored))
    with stopping(Namespace, "publish", after=2):
        merge_delivery(stored, make_bronze_calls(spark, INCREMENTAL_BATCH), towers)
    assert (
        collect_sorted_rows(read_committed(stored))
        == rows_before
        != collect_sorted_rows(stored.read(SILVER_CALLS))
    )
    refresh_gold(stored, towers)
    assert_equals_rebuild(stored, rebuilt, towers)


def test_repeated_merges_compact_files_and_still_deduplicate(
    spark, namespace, towers, settings, monkeypatch
):
    monkeypatch.setattr("callstrata.sources.files.SPARE_FILES", 2)
    settings({"spark.sql.shuffle.partitions": "2"})
    for i in range(7):
        batch = [
            call(f"new {i}"),
            call(f"bad {i}", seconds="NA"),
            call("new 0", landed=LATER),
        ]
        assert (
            merge_delivery(namespace, make_bronze_calls(spark, batch), towers).valid
            == 1
        )
    for table, max_dirs, max_files in (
        ("screened_calls", 2, 4),
        ("silver_rejects", 1, 2),
        ("call_index", 2, 6),
    ):
        files = list_data_files(f"{namespace.location}/{table}")
        assert (
            len({path.parent for path in files}) <= max_dirs and len(files) <= max_files
        )
    assert (
        spark.table(f"{namespace.name}.silver_calls").count()
        == namespace.read(SILVER_REJECTS).count()
        == 7
    )


def test_daily_increment_is_order_independent_idempotent_and_resumable(
    spark, namespace, awkward, tmp_path
):
    network = Network(spark, awkward)
    export_path = str(tmp_path / "export")
    delivery_path = feed_path(awkward, "call_lines")
    changes_df = network.feed("tower_changes")
    build_silver_towers(namespace, network.feed("raw_towers"))
    merge_delivery(namespace, network.bronze_calls, network.towers)
    daily_increment(namespace, delivery_path, None, export_path)
    with stopping(Namespace, "update", after=1):
        daily_increment(namespace, None, changes_df, export_path)
    exported_count = daily_increment(namespace, delivery_path, changes_df, export_path)[
        "exported"
    ]
    expected = run_sql(awkward, "daily_increment").drop_columns("row_change")
    assert_same_rows(
        collect_sorted_rows(namespace.read(GOLD_TOWER_HOUR)),
        [row.values() for row in expected.to_pylist()],
    )
    assert (
        read_export(spark, export_path, GOLD).count()
        == exported_count
        == expected.num_rows
    )


def test_recovering_rejected_calls_is_idempotent_and_keeps_other_reject_reasons(
    spark, namespace, towers
):
    unknown_tower_calls = [
        call("good", "TN"),
        call("too long", "TN", seconds="9999"),
        call("no start", "TN", start=None),
        call("lost", "TZ"),
    ]
    build_silver_calls(namespace, make_bronze_calls(spark, unknown_tower_calls), towers)
    updated_towers_df = make_silver_towers(spark, [tower("TA"), tower("TN")])
    assert [
        recover_rejected_calls(namespace, updated_towers_df).valid for _ in range(2)
    ] == [1, 0]
    assert collect_sorted_rows(
        namespace.read(SILVER_CALLS), "call_id", "_ingested_at"
    ) == [("good", LANDED_AT)]
    assert collect_sorted_rows(namespace.read(SILVER_REJECTS), "call_id", "reason") == [
        ("lost", "unknown_tower"),
        ("too long", "duration_out_of_range"),
    ]


def test_late_arriving_stale_tower_change_is_ignored(spark, namespace, towers):
    newer_change = (1, *tower("TA", capacity=None), datetime(2025, 1, 2))
    older_change = (2, *tower("TA", capacity="8"), datetime(2025, 1, 1))
    new_tower_change = (3, *tower("TB", capacity="6"), datetime(2025, 1, 1))
    init_current_towers(namespace, towers)
    for changes in ([newer_change], [older_change, new_tower_change, new_tower_change]):
        apply_tower_changes(
            namespace, typed_changes(make_df(spark, changes, TOWER_CHANGES))
        )
    current_towers = collect_sorted_rows(
        namespace.read(CURRENT_TOWERS),
        "tower_id",
        "capacity_channels",
        "last_change_id",
    )
    assert current_towers == [("TA", None, 1), ("TB", 6, 3)]
