"""Gold layer: one row per tower and hour in which a valid call starts.

Each call is attributed only to its start hour, even if it continues into later hours, so peak concurrency can
understate the actual load. ``reports.load.carryover_peak`` measures the difference.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    least,
    lit,
    map_from_entries,
    sequence,
    struct,
    to_date,
    transform,
    try_divide,
)

from callstrata.functions.clock import HOUR, HOURS_PER_DAY, hour_start, to_seconds
from callstrata.layers.silver import add_end_time
from callstrata.operators.intervals import peak_concurrency
from callstrata.operators.sieve import prefilter_matching
from callstrata.schemas import GOLD, TOWER_HOUR

TOWER_ATTRIBUTES = ["site_name", "city", "district", "capacity_channels"]

# Skew threshold: a tower-hour with more calls is spread across tasks instead of being placed in one partition.
BUSY_HOUR_CALLS = 10_000
CALLS_PER_SWEEP = 400_000


def bucket_by_start_hour(calls: DataFrame) -> DataFrame:
    """Add ``call_date`` and ``hour_of_day``, derived from each call's start time."""
    return calls.withColumns(_start_hour_columns())


def hourly_traffic(calls: DataFrame) -> DataFrame:
    """Aggregate calls, drops, drop rate and mean duration per tower-hour, skipping the costly peak concurrency."""
    sums = [F.sum(value).alias(name) for name, value in _call_measures().items()]
    return _add_means(bucket_by_start_hour(calls).groupBy(*TOWER_HOUR).agg(*sums))


def hourly_traffic_with_peak(calls: DataFrame) -> DataFrame:
    """Compute ``hourly_traffic`` and ``peak_concurrent`` in the same sweep-line pass: one scan and no self-join."""
    bucketed = bucket_by_start_hour(calls)
    # Offsets in seconds from the start of the hour are cheaper to shuffle than timestamps. No call starts after the
    # end of its hour, so later end times can be clamped to that boundary.
    start, end = (
        least(to_seconds(name) - hour_start(), lit(HOUR))
        for name in ("start_time", "end_ts")
    )
    return _add_means(
        peak_concurrency(bucketed, TOWER_HOUR, start, end, _call_measures())
    )


def join_tower_attributes(hourly: DataFrame, towers: DataFrame) -> DataFrame:
    """Join each tower's site, city, district and capacity. The inner join drops rows for unregistered towers."""
    return hourly.join(towers.select("tower_id", *TOWER_ATTRIBUTES), "tower_id")


def add_utilisation(hourly: DataFrame) -> DataFrame:
    """Add ``utilisation`` (peak concurrency / capacity). It may exceed 1, and is null if capacity is null or 0."""
    return hourly.withColumn(
        "utilisation", try_divide("peak_concurrent", "capacity_channels")
    )


def gold_tower_hour(calls: DataFrame, towers: DataFrame) -> DataFrame:
    """Build the gold table from silver calls and silver towers."""
    return add_utilisation(
        join_tower_attributes(hourly_traffic_with_peak(calls), towers)
    ).select(*GOLD.names)


def gold_of_stored_calls(calls: DataFrame, towers: DataFrame) -> DataFrame:
    """Build ``gold_tower_hour`` from silver calls that are cheap to scan multiple times.

    The sweep-line pass shuffles each call's start and end twice unless the input is already partitioned by
    tower-hour. Calls are therefore repartitioned first, in one shuffle of narrow rows, except for the few skewed
    tower-hours that are too large for a single task.
    """
    bucketed = bucket_by_start_hour(calls)
    skewed_keys = (
        bucketed.groupBy(*TOWER_HOUR).count().filter(col("count") > BUSY_HOUR_CALLS)
    )
    skewed, non_skewed = prefilter_matching(bucketed, skewed_keys, TOWER_HOUR)
    num_partitions = max(
        calls.count() // CALLS_PER_SWEEP + 1,
        calls.sparkSession.sparkContext.defaultParallelism,
    )
    repartitioned = add_end_time(
        non_skewed.drop("end_ts").repartition(
            num_partitions, "tower_id", *_start_hour_columns().values()
        )
    )
    return gold_tower_hour(repartitioned, towers).unionByName(
        gold_tower_hour(skewed, towers)
    )


def build_hourly_profiles(hourly: DataFrame, *metrics: str) -> DataFrame:
    """Return one row per tower with each metric's total and a ``<metric>_by_hour`` array of 24 hour-of-day sums."""
    totals = [F.sum(metric).alias(metric) for metric in metrics]
    hourly_totals = hourly.groupBy("tower_id", "hour_of_day").agg(*totals)
    metrics_by_hour = map_from_entries(
        collect_list(struct("hour_of_day", struct(*metrics)))
    )
    towers = hourly_totals.groupBy("tower_id").agg(
        metrics_by_hour.alias("hours"), *totals
    )

    def build_hourly_array(metric: str) -> Column:
        hours_of_day = sequence(lit(0), lit(HOURS_PER_DAY - 1))
        return transform(
            hours_of_day, lambda hour: coalesce(col("hours")[hour][metric], lit(0))
        )

    return towers.withColumns(
        {f"{metric}_by_hour": build_hourly_array(metric) for metric in metrics}
    ).drop("hours")


def _start_hour_columns() -> dict[str, Column]:
    return {"call_date": to_date("start_time"), "hour_of_day": F.hour("start_time")}


def _call_measures() -> dict[str, Column]:
    return {
        "calls": lit(1),
        "dropped_calls": col("is_dropped"),
        "seconds": col("duration_int"),
    }


def _add_means(sums: DataFrame) -> DataFrame:
    calls = col("calls")
    means = {
        "drop_rate": col("dropped_calls") / calls,
        "avg_duration_seconds": col("seconds") / calls,
    }
    return sums.withColumns(means).drop("seconds")
