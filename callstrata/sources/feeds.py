"""Read input feeds, stored as Parquet files or directories named ``<feed>.parquet`` under one data directory."""

from pyspark.sql import DataFrame, SparkSession

from callstrata import schemas

FEED_SCHEMAS = {
    "raw_calls": schemas.RAW_CALLS,
    "raw_towers": schemas.TOWER_TEXT,
    "tower_changes": schemas.TOWER_CHANGES,
    "call_lines": schemas.CALL_LINES,
    "staged_lines": schemas.STAGED_LINES,
}


def feed_path(data_dir: str, feed: str) -> str:
    """Return the path of a feed under ``data_dir``."""
    return f"{data_dir}/{feed}.parquet"


def read_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Read a feed with its declared schema."""
    return spark.read.schema(FEED_SCHEMAS[feed]).parquet(feed_path(data_dir, feed))
