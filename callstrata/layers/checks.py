"""Row count reconciliation between layers, so missing or duplicated rows fail a run before its output is read."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from callstrata.layers.gold import bucket_by_start_hour
from callstrata.schemas import TOWER_HOUR


class CountMismatchError(RuntimeError):
    """Raised when a layer's row count differs from the expected count."""


def require_count(label: str, actual: int, expected: int | None) -> None:
    """Raise ``CountMismatchError`` if ``actual`` differs from ``expected``. Pass ``None`` to skip the check."""
    if expected is not None and actual != expected:
        raise CountMismatchError(f"{label}: found {actual:,}, expected {expected:,}")


def distinct_count(df: DataFrame, *keys: str) -> int:
    """Count distinct key combinations, including those with nulls."""
    return df.select(*keys).distinct().count()


def derive_expected_counts(
    raw_towers: DataFrame,
    raw_calls: DataFrame,
    silver_calls: DataFrame,
    silver_rejects: DataFrame,
) -> dict[str, int]:
    """Derive each layer's expected row count from its input.

    Calls whose only error is an unparseable start time produce no reject record, so the actual silver count is
    lower than expected by the number of such calls.
    """
    return {
        "bronze_towers": raw_towers.count(),
        "bronze_calls": raw_calls.count(),
        "silver_calls": distinct_count(raw_calls, "call_id")
        - distinct_count(silver_rejects, "call_id"),
        "gold_tower_hour": distinct_count(
            bucket_by_start_hour(silver_calls), *TOWER_HOUR
        ),
    }


def check_row_counts(
    layers: Mapping[str, DataFrame], expected: Mapping[str, int], strict: bool = False
) -> DataFrame:
    """Return one row per layer in ``expected``, with ``row_count``, ``expected`` and ``passed`` columns.

    If ``strict`` is set, raise ``CountMismatchError`` for the first layer that fails.
    """
    counts = [
        layers[name].agg(
            lit(name).alias("layer"),
            F.count("*").alias("row_count"),
            lit(count).cast("long").alias("expected"),
        )
        for name, count in expected.items()
    ]
    report = reduce(DataFrame.unionByName, counts).withColumn(
        "passed", col("row_count") == col("expected")
    )
    if strict:
        for row in report.collect():
            require_count(row.layer, row.row_count, row.expected)
    return report
