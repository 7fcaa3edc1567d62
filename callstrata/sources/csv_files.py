"""Read and write CSV directories.

All use the same dialect: header row, comma delimiter, quotes escaped by doubling, nulls as empty fields and
whitespace preserved.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import col, count, lit, replace, struct, to_csv
from pyspark.sql.types import StructField, StructType

from callstrata.schemas import TEXT
from callstrata.sources.files import check_safe_to_overwrite

CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    # This defaults to the NUL character, which would cause a NUL next to a quote to be dropped.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_WRITE_OPTIONS = {**CSV_OPTIONS, "emptyValue": ""}

# Gzip files are not splittable, so limit each one to what a single task should read.
RECORDS_PER_GZIP = 250_000


def write_raw_csv(
    df: DataFrame, path: str, mode: str = "overwrite", gzip: bool = False
) -> int:
    """Write ``df`` to a CSV directory, overwriting by default, and return the row count.

    Line breaks within values are replaced with spaces. This keeps one record per line, so files of any
    size are splittable. With ``gzip``, the output is written as many small ``.csv.gz`` files instead.
    """
    sanitised_df = df.select(*map(_replace_line_breaks, df.schema))
    gzip_options = (
        {"compression": "gzip", "maxRecordsPerFile": RECORDS_PER_GZIP} if gzip else {}
    )
    return _write_and_count(
        sanitised_df,
        path,
        mode,
        lambda observed_df: observed_df.write.format("csv").options(
            **_WRITE_OPTIONS, **gzip_options
        ),
    )


def export_csv(df: DataFrame, path: str, files: int | None = None) -> int:
    """Overwrite a CSV directory with ``df`` and return the row count.

    ``files`` sets the number of output files (default: one per task). When it is set, rows are serialised before
    repartitioning, so serialisation runs at full parallelism and the few writer tasks only copy text. Lines are
    sorted within partitions because adjacent lines with a common prefix compress much better in the shuffle.
    """
    if not files:
        return write_raw_csv(df, path)
    csv_line = to_csv(
        struct(*map(_replace_line_breaks, df.schema)), _WRITE_OPTIONS
    ).alias("line")
    lines = df.select(csv_line).sortWithinPartitions("line").toDF(",".join(df.columns))
    return _write_and_count(lines.repartition(files), path, "overwrite", line_writer)


def line_writer(lines: DataFrame) -> DataFrameWriter:
    """Return a writer that outputs one column of serialised CSV lines verbatim, with the column name as the header.

    The separator and quote both contain a carriage return, which never occurs in a line, so nothing gets quoted.
    """
    whitespace_options = {
        name: value
        for name, value in CSV_OPTIONS.items()
        if name.endswith("WhiteSpace")
    }
    return lines.write.format("csv").options(
        **whitespace_options, sep="\r,", quote="\r", comment="\r", emptyValue=""
    )


def read_raw_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a CSV directory with all columns as strings. Without ``schema``, column names come from the header."""
    return spark.read.options(**CSV_OPTIONS).csv(path, schema=schema, header=True)


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of ``export_csv`` with the given schema, failing on malformed records."""
    return spark.read.options(**CSV_OPTIONS).csv(
        path, schema=schema, header=True, mode="FAILFAST"
    )


def list_files(spark: SparkSession, *directories: str) -> DataFrame:
    """List the ``path``, ``file_name``, ``modificationTime`` and ``length`` of each data file without opening it."""
    files = spark.read.format("binaryFile").load(list(directories))
    return files.select("path", "_metadata.file_name", "modificationTime", "length")


def _write_and_count(
    df: DataFrame,
    path: str,
    mode: str,
    build_writer: Callable[[DataFrame], DataFrameWriter],
) -> int:
    if mode == "overwrite":
        check_safe_to_overwrite(df.sparkSession, path)
    observation = Observation()
    build_writer(df.observe(observation, count("*").alias("rows"))).save(
        path, mode=mode, header=True
    )
    return observation.get["rows"]


def _replace_line_breaks(field: StructField) -> Column:
    value = col(field.name)
    if field.dataType == TEXT:
        for line_break in "\r\n":
            value = replace(value, lit(line_break), lit(" "))
    return value.alias(field.name)
