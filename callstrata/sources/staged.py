"""Parse and validate staged files for a typed load, line by line so that large files are processed in parallel.

A file is identified by ``upload_id`` and ``file_name``. Its first line is a header and is skipped:
fields are mapped to columns by position.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    from_csv,
    lit,
    monotonically_increasing_id,
    struct,
    unix_millis,
    when,
)
from pyspark.sql.types import StructType

from callstrata.functions.parsing import parse
from callstrata.operators.joins import semi_join_null_safe
from callstrata.schemas import STAGED_LINES, TEXT
from callstrata.sources.csv_files import CSV_OPTIONS
from callstrata.sources.files import literal_pattern
from callstrata.sources.scratch import materialise

FILE_KEY = ["upload_id", "file_name"]

# File extensions accepted for loading, and field values treated as null.
LOADABLE_EXTENSIONS = (".csv", ".csv.gz")
NULL_VALUES = ("NULL", "")


def is_loadable() -> Column:
    """Check whether ``file_name`` has a loadable extension (case-sensitive)."""
    return reduce(
        or_, [col("file_name").endswith(extension) for extension in LOADABLE_EXTENSIONS]
    )


def read_staged_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read plain or gzipped text files as numbered lines, using each file's modification time as its ``upload_id``.

    Paths are treated as literals, not globs. Lines are numbered within each file split and then offset by the line
    count of the preceding splits.
    """
    lines = materialise(
        spark.read.text(list(map(literal_pattern, paths))).select(
            unix_millis("_metadata.file_modification_time").alias("upload_id"),
            col("_metadata.file_name").alias("file_name"),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("place"),
            col("value").alias("line"),
        )
    )
    splits = lines.groupBy(*FILE_KEY, "split").agg(
        count("*").alias("lines"), F.max("place").alias("last_place")
    )
    last_line_no = F.sum("lines").over(Window.partitionBy(*FILE_KEY).orderBy("split"))
    offsets = splits.select(
        *FILE_KEY, "split", (last_line_no - col("last_place")).alias("shift")
    )
    numbered_lines = lines.join(offsets, [*FILE_KEY, "split"]).withColumn(
        "line_no", col("place") + col("shift")
    )
    return numbered_lines.select(*STAGED_LINES.names)


def parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Replace each ``line`` with a typed ``record`` struct and an ``is_bad`` flag. Only loadable files are parsed.

    A line is bad if its field count does not match ``schema``, or if a non-null field cannot be parsed as its
    declared type, ignoring leading and trailing spaces.
    """
    ddl_schema = ", ".join(f"`{name}` STRING" for name in [*schema.names, "_misshapen"])
    fields = from_csv(
        "line", ddl_schema, {**CSV_OPTIONS, "columnNameOfCorruptRecord": "_misshapen"}
    )
    typed_columns = []
    error_conditions = [col("line") == "", col("fields._misshapen").isNotNull()]
    for field in schema:
        raw_value = col("fields")[field.name]
        text = when(~raw_value.isin(*NULL_VALUES), raw_value)
        typed_columns.append(parse(text, field.dataType, padding=" ").alias(field.name))
        if field.dataType != TEXT:
            error_conditions.append(
                text.isNotNull() & col("record")[field.name].isNull()
            )
    loadable_lines = lines.withColumn("line", when(is_loadable(), col("line")))
    parsed_lines = loadable_lines.withColumn("fields", fields).withColumn(
        "record", struct(*typed_columns)
    )
    return parsed_lines.withColumn("is_bad", reduce(or_, error_conditions)).drop(
        "line", "fields"
    )


def build_load_report(
    parsed_lines: DataFrame, deduplicate_by_name: bool = True
) -> DataFrame:
    """Return one row per file with its line counts, first bad line number and load ``status``.

    The first matching status applies: ``ignored`` if the extension is not loadable, ``skipped`` if an earlier upload
    with the same name is valid (only with ``deduplicate_by_name``), ``aborted`` if any data line is bad, otherwise
    ``loaded``.
    """
    is_data_line = col("line_no") != 1
    is_bad_line = is_data_line & col("is_bad")
    file_stats = parsed_lines.groupBy(*FILE_KEY).agg(
        count_if(is_data_line).alias("data_lines"),
        when(is_loadable(), count_if(is_bad_line)).alias("bad_lines"),
        when(is_loadable(), F.min(when(is_bad_line, col("line_no")))).alias(
            "first_bad_line"
        ),
    )
    valid_upload_id = when(col("bad_lines") == 0, col("upload_id"))
    already_loaded = F.min(valid_upload_id).over(Window.partitionBy("file_name")) < col(
        "upload_id"
    )
    status = (
        when(~is_loadable(), "ignored")
        .when(already_loaded if deduplicate_by_name else lit(False), "skipped")
        .when(col("bad_lines") > 0, "aborted")
        .otherwise("loaded")
    )
    return file_stats.select(
        *FILE_KEY, status.alias("status"), "data_lines", "bad_lines", "first_bad_line"
    )


def filter_loaded_lines(parsed_lines: DataFrame, report: DataFrame) -> DataFrame:
    """Return the parsed data lines of the files that ``report`` marks as loaded."""
    return semi_join_null_safe(
        parsed_lines.filter(col("line_no") != 1),
        report.filter(col("status") == "loaded"),
        FILE_KEY,
    )
