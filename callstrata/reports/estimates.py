"""Approximate metrics from mergeable sketches. Only bounded-size sketches are shuffled, never the raw values."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    to_date,
    when,
    xxhash64,
)

from callstrata.functions.clock import to_seconds
from callstrata.reports.subscribers import filter_with_subscriber_id

# 2**13 HyperLogLog registers: at most 8 kB per sketch, with a standard error of 1.1%.
SKETCH_PRECISION_BITS = 13

MERGE_GROUPS = 512


def daily_reach_sketches(calls: DataFrame) -> DataFrame:
    """Return the call count and HLL sketches of ``served`` and ``dropped`` subscribers per tower and date."""
    # Hash the id first, because the sketch ignores empty strings.
    subscriber_hash = xxhash64("subscriber_id")
    return (
        filter_with_subscriber_id(calls)
        .groupBy("tower_id", to_date("start_time").alias("call_date"))
        .agg(
            count("*").alias("calls"),
            hll_sketch_agg(subscriber_hash, SKETCH_PRECISION_BITS).alias("served"),
            hll_sketch_agg(
                when(col("is_dropped") == 1, subscriber_hash), SKETCH_PRECISION_BITS
            ).alias("dropped"),
        )
    )


def subscriber_reach(sketches: DataFrame, towers: DataFrame) -> DataFrame:
    """Estimate distinct served and dropped subscribers per tower, city, day and network from daily sketches."""
    labels = {
        "tower": col("tower_id"),
        "city": col("city"),
        "day": col("call_date").cast("string"),
        "network": lit("all"),
    }
    groups = array(
        *[
            struct(lit(level).alias("level"), label.alias("label"))
            for level, label in labels.items()
        ]
    )
    return (
        sketches.join(towers, "tower_id", "left")
        .select(inline(groups), "calls", "served", "dropped")
        .groupBy("level", "label")
        .agg(
            F.sum("calls").alias("calls"),
            hll_sketch_estimate(hll_union_agg("served")).alias("subscribers"),
            hll_sketch_estimate(hll_union_agg("dropped")).alias("dropped_subscribers"),
        )
    )


def duration_quantiles(calls: DataFrame, rank_error: float = 0.005) -> DataFrame:
    """Estimate p50, p90 and p99 call duration per tower, separately for dropped and other calls."""
    percentile_cols = _percentiles(col("duration_int"), (50, 90, 99), rank_error)
    return calls.groupBy("tower_id", "is_dropped").agg(
        count("*").alias("calls"), *percentile_cols
    )


def delivery_delay(calls: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Summarise the delay in seconds from call end to ingestion per start date. Clock skew can make it negative."""
    delay = to_seconds("_ingested_at") - to_seconds("end_ts")
    return calls.groupBy(to_date("start_time").alias("call_date")).agg(
        count("*").alias("calls"),
        count_if(delay < 0).alias("early_calls"),
        F.max(delay).alias("max_delay"),
        *_percentiles(delay, (50, 95, 99), rank_error),
    )


def heavy_hitter_subscribers(records: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find all subscribers with at least ``min_share`` of the records, and none below half of that, in one pass.

    A frequent-items sketch with ``m`` counters has an error of at most ``3.5 / m`` of the record count. It is sized
    to keep the error within a fifth of ``min_share``, and the threshold is midway between the two bounds. Partial
    sketches are merged in two stages, so the final task receives a bounded number of them.
    """
    num_counters = math.ceil(3.5 * 5 / min_share)
    top_k = math.ceil(2 / min_share)
    partial_sketches = (
        filter_with_subscriber_id(records)
        .withColumn("merge_group", spark_partition_id() % MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(subscriber_id, {num_counters})").alias(
                "sketch"
            ),
            count("*").alias("records"),
        )
    )
    # Group by a constant, because Spark cannot combine sketches over empty input.
    merged = partial_sketches.groupBy(lit("all")).agg(
        expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {top_k})"
        ).alias("top"),
        F.sum("records").alias("total_records"),
    )
    estimates = merged.select(
        inline("top").alias("subscriber_id", "estimated_records"), "total_records"
    )
    return estimates.filter(
        col("estimated_records") >= 0.75 * min_share * col("total_records")
    )


def _percentiles(
    column: Column, percentiles: tuple[int, ...], rank_error: float
) -> list[Column]:
    """Build percentile aggregates named ``p50`` etc. They share one sketch, and each returns an observed value."""
    estimates = percentile_approx(
        column, [percent / 100 for percent in percentiles], math.ceil(1 / rank_error)
    )
    return [
        estimates[index].alias(f"p{percent}")
        for index, percent in enumerate(percentiles)
    ]
