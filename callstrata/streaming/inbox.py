"""Streaming file sources that read from an inbox directory.

A micro-batch reads all pending files unless ``max_files`` is set. Each batch is checked against all known call IDs,
so a backlog is cheapest to process as one large batch.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_replace,
    translate,
    url_decode,
    url_encode,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from callstrata.functions.clock import (
    DEFAULT_ZONE,
    from_seconds,
    to_local_time,
    to_seconds,
)
from callstrata.schemas import CALL_TEXT, TEXT, TIMESTAMP_NTZ, schema
from callstrata.sources.csv_files import CSV_OPTIONS, line_writer
from callstrata.sources.tables import FILE_OPTIONS

# Simulate a stream's first start: a large backlog followed by the most recent arrivals.
BACKLOG_PAUSE_POINTS = (0.95,)

# By default, Spark ignores files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"


def read_feed_stream(
    spark: SparkSession, inbox: str, schema: StructType, max_files: int | None = None
) -> DataFrame:
    """Read incoming Parquet files as a stream."""
    return _build_stream_reader(spark, schema, max_files).parquet(inbox)


def read_csv_call_stream(
    spark: SparkSession,
    inbox: str,
    max_files: int | None = None,
    zone: str = DEFAULT_ZONE,
    check_headers: bool = False,
) -> DataFrame:
    """Stream incoming call CSV files with the call feed schema, mapping fields by position.

    ``ingested_at`` is the file's modification time in the network's time zone, ``zone``. With ``check_headers``,
    the stream fails if a file's header does not match the eight field names.
    """
    reader = _build_stream_reader(spark, CALL_TEXT, max_files).options(**CSV_OPTIONS)
    raw_df = reader.csv(inbox, header=True, enforceSchema=not check_headers)
    ingested_at = to_local_time("_metadata.file_modification_time", zone)
    return raw_df.withColumns(
        {"source_file": col("_metadata.file_path"), "ingested_at": ingested_at}
    )


def read_replayed_call_stream(
    spark: SparkSession, inbox: str, max_files: int | None = None
) -> DataFrame:
    """Stream ``replay_call_files`` output with the call feed schema, restoring file names and ingestion times."""
    replay_schema = schema(CALL_TEXT, file=TEXT, landed=TEXT)
    raw_df = (
        _build_stream_reader(spark, replay_schema, max_files)
        .options(**CSV_OPTIONS)
        .csv(inbox, header=True)
    )
    source_file = coalesce(url_decode("file"), lit(""))
    ingested_at = col("landed").cast(TIMESTAMP_NTZ)
    return raw_df.select(
        *CALL_TEXT.names,
        source_file.alias("source_file"),
        ingested_at.alias("ingested_at")
    )


def replay(
    feed: DataFrame, inbox: str, pause_points: Sequence[float] = BACKLOG_PAUSE_POINTS
) -> Iterator[None]:
    """Replay a recorded feed into an inbox as Parquet files, unchanged and in ``ingested_at`` order.

    Yields at each of the ``pause_points``, given as fractions of the feed's time range, and at the end.
    """
    for batch_df in _split_by_ingestion_time(feed, pause_points):
        batch_df.write.mode("append").options(**FILE_OPTIONS).parquet(inbox)
        yield


def replay_call_files(
    call_lines: DataFrame,
    inbox: str,
    pause_points: Sequence[float] = BACKLOG_PAUSE_POINTS,
) -> Iterator[None]:
    """Like ``replay``, but rebuild CSV files from recorded lines, partitioned by source file and ingestion time."""
    file_keys = ["source_file", "ingested_at"]
    line = translate("line", "\r\n", "  ")
    # Quote lines made up of tabs or control characters, which the CSV reader would otherwise treat as blank.
    line = regexp_replace(line, r"\A(?=.*[^ ])[\x00-\x20]+\z", '"$0"').alias("line")
    for batch_df in _split_by_ingestion_time(call_lines, pause_points):
        headers = (
            batch_df.select(*file_keys)
            .distinct()
            .withColumn("line", lit(",".join(CALL_TEXT.names)))
        )
        lines = (
            batch_df.filter(col("line_no") != 1)
            .unionByName(headers, allowMissingColumns=True)
            .select(
                url_encode("source_file").alias("file"),
                col("ingested_at").cast(TEXT).alias("landed"),
                "line_no",
                line,
            )
        )
        sorted_df = (
            lines.repartition("file", "landed")
            .sortWithinPartitions("file", "landed", "line_no")
            .drop("line_no")
        )
        line_writer(sorted_df).mode("append").partitionBy("file", "landed").save(inbox)
        yield


def _split_by_ingestion_time(
    feed: DataFrame, pause_points: Sequence[float]
) -> Iterator[DataFrame]:
    min_ts, max_ts = feed.agg(
        to_seconds(F.min("ingested_at")), to_seconds(F.max("ingested_at"))
    ).first()
    if min_ts is None:
        return
    bounds = [
        min_ts - 1,
        *(
            min_ts + 1 + round(fraction * (max_ts - min_ts))
            for fraction in pause_points
        ),
        max_ts + 1,
    ]
    ingested_at = col("ingested_at")
    for start, end in pairwise(from_seconds(lit(bound)) for bound in bounds):
        yield feed.filter((ingested_at >= start) & (ingested_at < end))


def _build_stream_reader(
    spark: SparkSession, schema: StructType, max_files: int | None
) -> DataStreamReader:
    reader = spark.readStream.schema(schema).option("maxFileAge", _MAX_FILE_AGE)
    return reader.option("maxFilesPerTrigger", max_files) if max_files else reader
