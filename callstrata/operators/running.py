"""Point-in-time running totals that avoid a window over a key's full event history."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from callstrata.functions.clock import HOUR, floor_to_slot, to_seconds
from callstrata.functions.rates import sum_or_zero
from callstrata.operators.joins import join_null_safe, semi_join_null_safe


def cumulative_sums_before(
    events: DataFrame,
    cutoffs: DataFrame,
    keys: Sequence[str],
    measure_cols: Sequence[str],
) -> DataFrame:
    """For each distinct key and ``at`` in ``cutoffs``, sum ``measure_cols`` over that key's earlier ``events``.

    Each total combines a running sum of earlier hours with a running sum within the cutoff's hour, so only hours
    containing a cutoff are processed at timestamp granularity.
    """
    hour = floor_to_slot(to_seconds("at"), HOUR)
    events, cutoffs = events.withColumn("hour", hour), cutoffs.select(
        *keys, "at"
    ).distinct().withColumn("hour", hour)

    def sum_preceding(
        df: DataFrame, partition_cols: Sequence[str], order_col: str, output_col: str
    ) -> DataFrame:
        grouped = df.unionByName(cutoffs, allowMissingColumns=True).groupBy(
            *partition_cols, order_col
        )
        sums = grouped.agg(*[sum_or_zero(name).alias(name) for name in measure_cols])
        window = Window.partitionBy(*partition_cols).orderBy(order_col)
        preceding_sums = [
            (F.sum(name).over(window) - col(name)).alias(name) for name in measure_cols
        ]
        return sums.select(
            *partition_cols, order_col, struct(*preceding_sums).alias(output_col)
        )

    def combine_partial_sums(name: str) -> Column:
        return (col("earlier_hours")[name] + col("own_hour")[name]).alias(name)

    hour_keys = [*keys, "hour"]
    joined = join_null_safe(
        cutoffs, sum_preceding(events, keys, "hour", "earlier_hours"), hour_keys
    )
    joined = join_null_safe(
        joined,
        sum_preceding(
            semi_join_null_safe(events, cutoffs, hour_keys), hour_keys, "at", "own_hour"
        ),
        [*hour_keys, "at"],
    )
    return joined.select(*keys, "at", *map(combine_partial_sums, measure_cols))
