"""Tests for table storage, commit journals and scratch tables."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from callstrata.schemas import DATE, INT, schema
from callstrata.sources.files import exists
from callstrata.sources.scratch import keeps_only_result, materialise, short_lived_steps
from callstrata.sources.tables import Namespace, Table, direct_writes, ensure_namespace
from tests.support import list_data_files, make_df, collect_sorted_rows, stopping

MONDAY, TUESDAY, WEDNESDAY = (date(2025, 1, day) for day in (6, 7, 8))
COUNTS = Table("counts", schema(day=DATE, value=INT), ("day",))
ROWS = [(None, 0), (MONDAY, 1), (TUESDAY, 2), (WEDNESDAY, 3)]


def double_tuesday(rows):
    return rows.filter(col("day") == TUESDAY).withColumn("value", 2 * col("value"))


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_overwrite_replaces_all_partitions_and_updates_catalog(
    spark, settings, tmp_path, file_format
):
    settings({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    namespace = ensure_namespace(
        spark, f"stored_as_{file_format}", str(tmp_path / "it's here"), file_format
    )
    assert namespace.read(COUNTS).count() == 0
    assert namespace.overwrite(COUNTS, make_df(spark, ROWS, COUNTS.schema)) == 4
    namespace.overwrite(COUNTS, make_df(spark, ROWS[1:2], COUNTS.schema))
    assert collect_sorted_rows(namespace.read(COUNTS)) == ROWS[1:2]
    assert (
        collect_sorted_rows(spark.table(f"{namespace.name}.counts"), "day", "value")
        == ROWS[1:2]
    )


def test_update_rewrites_or_empties_only_selected_partitions(spark, namespace):
    namespace.overwrite(COUNTS, make_df(spark, ROWS, COUNTS.schema))
    wednesday_files = list_data_files(f"{namespace.path(COUNTS)}/day={WEDNESDAY}")
    namespace.update(
        COUNTS, double_tuesday, ~col("day").eqNullSafe(WEDNESDAY), version=7
    )
    assert collect_sorted_rows(
        spark.table(f"{namespace.name}.counts"), "day", "value"
    ) == [(TUESDAY, 4), (WEDNESDAY, 3)]
    assert (
        list_data_files(f"{namespace.path(COUNTS)}/day={WEDNESDAY}") == wednesday_files
    )
    assert namespace.recover(COUNTS) == 7


def test_update_interrupted_during_publish_is_applied_exactly_once(spark, namespace):
    namespace.overwrite(COUNTS, make_df(spark, ROWS, COUNTS.schema), version=1)
    with stopping(Namespace, "register"):
        namespace.update(COUNTS, double_tuesday, col("day") == TUESDAY, version=2)
    # Simulate the failure also leaving the partition's files truncated.
    for path in list_data_files(f"{namespace.path(COUNTS)}/day={TUESDAY}"):
        path.write_bytes(b"")
    reopened_namespace = ensure_namespace(
        spark, f"{namespace.name}_reopened", namespace.location
    )
    assert reopened_namespace.recover(COUNTS) == reopened_namespace.recover(COUNTS) == 2
    assert collect_sorted_rows(reopened_namespace.read(COUNTS)) == [
        (None, 0),
        (MONDAY, 1),
        (TUESDAY, 4),
        (WEDNESDAY, 3),
    ]


def test_small_append_does_not_rewrite_table_written_by_many_tasks(spark, namespace):
    df = spark.range(20, numPartitions=20).select(
        lit(MONDAY).alias("day"), col("id").cast("int").alias("value")
    )
    namespace.overwrite(COUNTS, df)
    original_files = list_data_files(namespace.path(COUNTS))
    namespace.append(COUNTS, make_df(spark, [(MONDAY, 20)], COUNTS.schema))
    assert len(original_files) == 20 and original_files < list_data_files(
        namespace.path(COUNTS)
    )
    assert collect_sorted_rows(namespace.read(COUNTS)) == [
        (MONDAY, value) for value in range(21)
    ]


def test_overlapping_direct_writes_restore_config_only_after_last_exit(spark):
    key = "spark.sql.maxConcurrentOutputFileWriters"
    original_value = spark.conf.get(key)
    first_context = direct_writes(spark)
    first_context.__enter__()
    with direct_writes(spark):
        first_context.__exit__(None, None, None)
        assert spark.conf.get(key) != original_value
    assert spark.conf.get(key) == original_value


def test_scratch_tables_use_checkpoint_dir_or_fall_back_to_warehouse_dir(spark):
    files = materialise(spark.range(3)).inputFiles()
    base_dir = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.sql.warehouse.dir"
    )
    assert files and all(
        f"/{Path(base_dir).name}/callstrata-" in path for path in files
    )


def test_scratch_cleanup_deletes_only_tables_created_in_scope(spark):
    before_df = materialise(spark.range(3))
    with short_lived_steps():
        scoped_df = materialise(before_df)
        assert scoped_df.count() == 3
    after_df = materialise(before_df)
    assert [
        exists(spark, df.inputFiles()[0]) for df in (before_df, scoped_df, after_df)
    ] == [True, False, True]


def test_keeps_only_result_deletes_intermediate_tables(spark):
    intermediate_dfs = []

    @keeps_only_result
    def run_job():
        intermediate_dfs.append(materialise(spark.range(3)))
        return intermediate_dfs[0]

    assert run_job().count() == 3 and not exists(
        spark, intermediate_dfs[0].inputFiles()[0]
    )
