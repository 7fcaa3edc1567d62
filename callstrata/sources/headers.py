"""Validate CSV headers and read each file using its own header, so column order can vary between files."""

from collections.abc import Collection, Iterator, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_position,
    coalesce,
    col,
    concat,
    count,
    desc,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    transform,
    when,
)

from callstrata.functions.parsing import ascii_lower
from callstrata.schemas import TEXT, schema
from callstrata.sources.csv_files import read_raw_csv

# Each distinct header layout adds a scan to the query plan.
MAX_LAYOUTS = 200


def inspect_headers(
    spark: SparkSession,
    directory: str,
    required_columns: Sequence[str],
    reserved_columns: Collection[str] = (),
) -> DataFrame:
    """Return one row per file with its ``path``, ``data_lines`` count, header ``names`` and ``accepted`` flag.

    Header names are compared ignoring ASCII case. A file is rejected if any required columns are ``missing`` or any
    names are ``repeated``. A name in ``reserved_columns`` is reported as repeated.
    """
    lines = spark.read.text(directory).filter(col("value").rlike(r"[^\x00-\x20]"))
    is_first_split = col("_metadata.file_block_start") == 0
    # Only lines that contain a required column name are header candidates; a file's other lines form one null group.
    has_column_name = reduce(
        or_, [lower("value").contains(column) for column in required_columns]
    )
    grouped_lines = lines.select(
        col("_metadata.file_path").alias("path"),
        when(is_first_split & has_column_name, col("value")).alias("line"),
        when(is_first_split, monotonically_increasing_id()).alias("place"),
    ).groupBy("path", "line")
    files = grouped_lines.agg(
        F.min("place").alias("place"), count("*").alias("lines")
    ).groupBy("path")
    files = files.agg(
        min_by("line", "place").alias("header"),
        (F.sum("lines") - 1).alias("data_lines"),
    )

    all_names = concat("names", lit(list(reserved_columns)).cast("array<string>"))
    error_columns = {
        "missing": array_except(lit(list(required_columns)), "names"),
        "repeated": array_distinct(
            F.filter(
                all_names, lambda name, idx: array_position(all_names, name) <= idx
            )
        ),
    }
    headers = (
        files.withColumn("names", _parse_header_names(coalesce("header", lit(""))))
        .drop("header")
        .withColumns(error_columns)
    )
    return headers.withColumn("accepted", size("missing") + size("repeated") == 0)


def read_accepted(
    spark: SparkSession, directory: str, headers: DataFrame
) -> Iterator[DataFrame]:
    """Read the files accepted by ``inspect_headers``, yielding one DataFrame of string columns per header layout.

    Paths of files that do not use the most common layout are collected to the driver. This is acceptable because
    any scan of the directory lists them anyway.
    """
    layouts = headers.groupBy(
        when(col("accepted"), col("names")).alias("names")
    ).count()
    layouts = layouts.orderBy(col("names").isNull(), desc("count"), "names").take(
        MAX_LAYOUTS + 1
    )
    if len(layouts) > MAX_LAYOUTS:
        raise ValueError(
            f"the files in {directory} have more than {MAX_LAYOUTS} different headers"
        )
    accepted_layouts = [layout.names for layout in layouts if layout.names]
    other_files = (
        headers.filter(col("names") != lit(accepted_layouts[0]))
        .select("path", "names")
        .collect()
        if layouts[1:]
        else []
    )
    path = col("_metadata.file_path")
    for column_names in accepted_layouts:
        layout_paths = [file.path for file in other_files if file.names == column_names]
        df = read_raw_csv(spark, directory, schema(**dict.fromkeys(column_names, TEXT)))
        yield df.filter(
            path.isin(layout_paths)
            if layout_paths
            else ~path.isin([file.path for file in other_files])
        )


def _parse_header_names(header: Column) -> Column:
    """Parse a header line into unquoted, lowercase column names. Empty names become ``_c<index>``."""

    def normalise_name(field: Column, idx: Column) -> Column:
        unquoted = replace(regexp_replace(field, '^"(.*)"$', "$1"), lit('""'), lit('"'))
        return when(unquoted == "", concat(lit("_c"), idx)).otherwise(
            ascii_lower(unquoted)
        )

    return transform(
        regexp_extract_all(concat(header, lit(",")), lit('((?:"[^"]*+")++|[^,]*),')),
        normalise_name,
    )
