"""Scalable, skew-tolerant equi-joins.

Spark chooses the join strategy. It broadcasts a side that is smaller than ``spark.sql.autoBroadcastJoinThreshold``.
Otherwise it shuffles both sides, and adaptive query execution (AQE) splits skewed partitions.

All joins here are null-safe, even when no key is null. After a plain join, a downstream aggregation would reuse the
partitioning by join key, and Spark would keep a hot key in one task to preserve it. A null-safe join has no such
reusable output partitioning.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from callstrata.operators.sieve import prefilter_matching


def join_dimension(
    facts: DataFrame, dimension: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join facts to a dimension table with one row per key. Null keys never match."""
    return join_null_safe(facts, dimension.filter(col(key).isNotNull()), [key], how)


def semi_join_null_safe(
    rows: DataFrame, others: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose keys exist in ``others``, using null-safe equality."""
    return join_null_safe(rows, others.select(*keys), keys, "left_semi")


def matching_few(rows: DataFrame, others: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run ``semi_join_null_safe`` with a prefilter to reduce shuffle when few rows match. Reads ``others`` twice."""
    return semi_join_null_safe(
        prefilter_matching(rows, others, keys).suspects, others, keys
    )


def anti_join_null_safe(
    rows: DataFrame, others: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose keys do not exist in ``others``, using null-safe equality."""
    return join_null_safe(rows, others.select(*keys), keys, "left_anti")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on identically named keys using null-safe equality, keeping the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    join_condition = reduce(
        and_,
        [col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()],
    )
    return left.join(right.withColumnsRenamed(right_keys), join_condition, how).drop(
        *right_keys.values()
    )
