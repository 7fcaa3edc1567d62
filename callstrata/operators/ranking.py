"""Top-N selection and report sorting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc_nulls_last, row_number

from callstrata.functions import ColumnLike


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnLike],
    n: int = 1,
    rank_col: str | None = None,
) -> DataFrame:
    """Return the top ``n`` rows per group, with a 1-based row number in ``rank_col`` if given.

    Spark also applies the limit before the shuffle, so each task shuffles at most ``n`` rows per hot key.
    """
    ranked = df.withColumn(
        "_rank", row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    top_n = ranked.filter(col("_rank") <= n)
    return (
        top_n.withColumnRenamed("_rank", rank_col) if rank_col else top_n.drop("_rank")
    )


def top_rows(df: DataFrame, order_by: Sequence[ColumnLike], n: int) -> DataFrame:
    """Return the global top ``n`` rows with a 1-based ``position``. Only those rows move to a single partition."""
    position = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(position.alias("position"), "*")


def order_report(
    report: DataFrame, metric_col: str, tiebreak_cols: Sequence[str]
) -> DataFrame:
    """Sort a report worst first: by ``metric_col`` descending with nulls last, then by ``tiebreak_cols``."""
    return report.orderBy(desc_nulls_last(metric_col), *tiebreak_cols)
