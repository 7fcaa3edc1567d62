"""Operators that explode rows into dense time grids or into one row per unit of a count.

The input is much smaller than the output, so it is repartitioned across all tasks before being exploded.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, least, lit, sequence

from callstrata.functions.clock import HOURS_PER_DAY
from callstrata.session import get_shuffle_partitions

ROWS_PER_CHUNK = 10_000


def date_span(
    df: DataFrame, date_col: str = "call_date"
) -> tuple[date | None, date | None]:
    """Return the minimum and maximum date, or ``(None, None)`` for an empty DataFrame."""
    return tuple(df.agg(F.min(date_col), F.max(date_col)).first())


def expand_dates(
    df: DataFrame, first_day: date | None, last_day: date | None
) -> DataFrame:
    """Repeat each row for every ``call_date`` in the inclusive range. Return no rows if either bound is ``None``."""
    dates = sequence(lit(first_day).cast("date"), lit(last_day).cast("date"))
    return _repartition_by_all_columns(df).withColumn("call_date", explode(dates))


def expand_time_grid(
    df: DataFrame, first_day: date | None, last_day: date | None
) -> DataFrame:
    """Repeat each row for every ``call_date`` in the range and every ``hour_of_day``."""
    hours = sequence(lit(0), lit(HOURS_PER_DAY - 1))
    return expand_dates(df, first_day, last_day).withColumn(
        "hour_of_day", explode(hours)
    )


def expand_counts(
    df: DataFrame, count_col: str, index_col: str, rows_per_chunk: int = ROWS_PER_CHUNK
) -> DataFrame:
    """Repeat each row ``count_col`` times, with a 1-based index in ``index_col``. Large counts are chunked first."""
    chunk_starts = sequence(lit(1).cast("long"), col(count_col), lit(rows_per_chunk))
    chunks = df.filter(col(count_col) > 0).withColumn("_first", explode(chunk_starts))
    indices = sequence(
        "_first", least(col("_first") + rows_per_chunk - 1, col(count_col))
    )
    return (
        _repartition_by_all_columns(chunks)
        .withColumn(index_col, explode(indices))
        .drop("_first")
    )


def _repartition_by_all_columns(df: DataFrame) -> DataFrame:
    return df.repartition(get_shuffle_partitions(df.sparkSession), *df.columns)
