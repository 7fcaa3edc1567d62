"""SparkSession creation and configuration helpers."""

import re
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager

from pyspark.sql import SparkSession

# A call record takes about a dozen bytes in a file or shuffle, but hundreds in a sort or aggregation. Tasks therefore
# spill at the default partition sizes of 128 MB for file scans and 64 MB for shuffles.
SPLIT_SIZE = "32m"
_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
_ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"

SETTINGS = {
    "spark.ui.enabled": "false",
    # Joins use no strategy hints: adaptive query execution (AQE) broadcasts a side if its runtime
    # size is small enough, and otherwise splits skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Call records compress well and are costly to parse, so even a file of a few megabytes is worth splitting.
    "spark.sql.files.openCostInBytes": "1m",
    _MAX_PARTITION_BYTES_KEY: SPLIT_SIZE,
    # Incremental jobs run many short, structurally identical queries. These settings reduce
    # planning overhead and let generated code be compiled once and reused.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to ``spark-submit``.

    The default settings do not affect results, so the jobs also work with any other session.
    """
    builder = SparkSession.builder.appName("callstrata").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value.

    When contexts are nested or overlap across threads, only the one that changed the value restores it.
    """
    previous_value = spark.conf.get(key)
    if previous_value == value:
        yield
        return
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the file split and advisory shuffle partition sizes at ``SPLIT_SIZE``, keeping lower values."""
    with ExitStack() as stack:
        for key in (_MAX_PARTITION_BYTES_KEY, _ADVISORY_PARTITION_SIZE_KEY):
            stack.enter_context(
                session_setting(
                    spark, key, min(spark.conf.get(key), SPLIT_SIZE, key=_parse_bytes)
                )
            )
        yield


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _parse_bytes(size: str) -> int:
    number, unit = re.match(r"(\d+)([kmgtp]?)", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")
