"""Deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from callstrata.functions import ColumnLike
from callstrata.operators.ranking import top_per_group


def dedupe_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnLike]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row according to ``order_by``. Null keys are treated as equal.

    Takes one scan and one shuffle regardless of input size. Each task shuffles only one row per hot key.
    """
    return top_per_group(df, keys, order_by)
