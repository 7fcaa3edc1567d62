"""Bronze layer: all raw records as strings, with their source file, ingestion time and row hash."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    current_timestamp,
    from_csv,
    lower,
    sha2,
    trim,
    unhex,
)
from pyspark.sql.types import StructType

from callstrata.functions import named
from callstrata.functions.clock import to_local_time
from callstrata.schemas import CALL_TEXT, TIMESTAMP, RUN_LINEAGE
from callstrata.sources.csv_files import CSV_OPTIONS, read_raw_csv
from callstrata.sources.headers import read_accepted

HASH_SEPARATOR = "||"


def cast_columns_to_string(df: DataFrame) -> DataFrame:
    """Cast every column to string, preserving column names and order."""
    return df.withColumns({name: named(name).cast("string") for name in df.columns})


def add_lineage(df: DataFrame, ingested_at: Column | None = None) -> DataFrame:
    """Add each row's source file path and ingestion time, which defaults to the current timestamp."""
    ingested_at = current_timestamp() if ingested_at is None else ingested_at
    return df.withColumns(
        {"_source_file": col("_metadata.file_path"), "_ingested_at": ingested_at}
    )


def add_row_hash(df: DataFrame, hash_cols: Sequence[str]) -> DataFrame:
    """Add ``_row_hash``, the hex SHA-256 of the non-null ``hash_cols`` values joined by ``||``.

    Nulls are skipped, so different records can share a hash. It is never used as a key.
    """
    hash_input = concat_ws(HASH_SEPARATOR, *[named(name) for name in hash_cols])
    return df.withColumn("_row_hash", sha2(hash_input, 256))


def pack_row_hash(df: DataFrame) -> DataFrame:
    """Convert ``_row_hash`` to binary, halving its size and preserving sort order. A shuffle cannot compress it."""
    return df.withColumn("_row_hash", unhex("_row_hash"))


def unpack_row_hash(df: DataFrame) -> DataFrame:
    """Convert a binary ``_row_hash`` back to a lowercase hex string."""
    return df.withColumn("_row_hash", lower(F.hex("_row_hash")))


def to_bronze(
    df: DataFrame,
    hash_cols: Sequence[str] | None = None,
    ingested_at: Column | None = None,
) -> DataFrame:
    """Convert a DataFrame read from files to bronze rows, hashing ``hash_cols`` (all columns by default)."""
    return add_row_hash(
        add_lineage(cast_columns_to_string(df), ingested_at), hash_cols or df.columns
    )


def read_bronze_by_header(
    spark: SparkSession,
    path: str,
    schema: StructType,
    inspected_files: DataFrame,
    ingested_at: Column | None = None,
) -> DataFrame:
    """Read the accepted files in ``inspected_files`` as bronze rows, mapping columns by header name.

    Extra columns follow the ``schema`` columns in alphabetical order and are null for files that lack them. The hash
    covers only the schema columns, so it does not depend on a file's layout.
    """
    layout_dfs = [*read_accepted(spark, path, inspected_files)] or [
        read_raw_csv(spark, path, schema).limit(0)
    ]
    extra_cols = sorted(
        {name for df in layout_dfs for name in df.columns} - set(schema.names)
    )
    bronze_dfs = [to_bronze(df, schema.names, ingested_at) for df in layout_dfs]
    df = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), bronze_dfs)
    return df.select(*map(named, [*schema.names, *extra_cols, *RUN_LINEAGE.names]))


def localise_ingested_at(df: DataFrame, time_zone: str) -> DataFrame:
    """Convert ``_ingested_at`` to local time in ``time_zone``, unless it is already a local timestamp."""
    is_instant = df.schema["_ingested_at"].dataType == TIMESTAMP
    return (
        df.withColumn("_ingested_at", to_local_time("_ingested_at", time_zone))
        if is_instant
        else df
    )


def bronze_from_feed(raw_calls: DataFrame) -> DataFrame:
    """Convert call records to bronze rows, using their ``source_file`` and ``ingested_at`` columns as lineage."""
    lineage = col("source_file").alias("_source_file"), col("ingested_at").alias(
        "_ingested_at"
    )
    return add_row_hash(raw_calls.select(*CALL_TEXT.names, *lineage), CALL_TEXT.names)


def filter_data_lines(call_lines: DataFrame) -> DataFrame:
    """Filter out blank lines and the header (first line) of each file."""
    return call_lines.filter((col("line_no") != 1) & (trim("line") != ""))


def bronze_from_lines(call_lines: DataFrame) -> DataFrame:
    """Parse raw CSV lines from call files into bronze rows, one per data line.

    Fields are mapped by position: missing fields are null, and any after the eighth are ignored.
    """
    fields = from_csv("line", CALL_TEXT.toDDL(), CSV_OPTIONS)
    parsed = filter_data_lines(call_lines).select(
        fields.alias("fields"), "source_file", "ingested_at"
    )
    return bronze_from_feed(parsed.select("fields.*", "source_file", "ingested_at"))
