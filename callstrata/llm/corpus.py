"""Shared helpers for reading corpus tables, deduplicating and filtering by id, and assigning folds."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    crc32,
    desc_nulls_last,
    from_json,
    inline,
    lit,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from callstrata.operators.joins import semi_join_null_safe, anti_join_null_safe
from callstrata.operators.ranking import top_per_group
from callstrata.sources.scratch import materialise


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the Parquet file or directory ``<table>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def deduplicate_by_key(df: DataFrame, key: str, content_col: str) -> DataFrame:
    """Return one row per ``key``, preserving all columns.

    Rows with a null key are dropped. Among duplicates, the row with the greatest ``content_col`` is kept, with a
    row hash as the tie-breaker. If there are no duplicates, only the keys are shuffled.
    """
    df = df.filter(col(key).isNotNull())
    duplicate_keys = (
        df.groupBy(key).agg(count("*").alias("_rows")).filter(col("_rows") > 1)
    )
    if duplicate_keys.isEmpty():
        return df
    duplicate_keys = materialise(duplicate_keys)
    packed = df.select(
        key, col(content_col).alias("_content"), struct("*").alias("_row")
    )
    order_by = [desc_nulls_last("_content"), xxhash64(col("_row").cast("string"))]
    deduplicated = top_per_group(
        semi_join_null_safe(packed, duplicate_keys, [key]), [key], order_by
    )
    return (
        anti_join_null_safe(packed, duplicate_keys, [key])
        .union(deduplicated)
        .select("_row.*")
    )


def exclude_ids(df: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Anti-join ``df`` with ``ids`` on ``key``, preserving column order and allowing arbitrary column names."""
    packed = df.select(key, struct("*").alias("_row"))
    return packed.join(ids.select(key), key, "left_anti").select("_row.*")


def assign_fold(key: str, num_folds: int) -> Column:
    """Return a row's training/evaluation fold: the CRC-32 of its key as a string, modulo ``num_folds``."""
    return crc32(col(key).cast("string").cast("binary")) % num_folds


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Embed a few rows, such as model parameters, as a query plan literal. Reading it starts no Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    records_json = json.dumps(
        [dict(zip(schema.names, row, strict=True)) for row in rows]
    )
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(records_json), ArrayType(schema)))
    )
