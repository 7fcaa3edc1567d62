"""Subscriber impact of dropped calls, built from silver calls. Calls without a subscriber id are excluded.

A single autodialler can account for a large share of all calls, so calls are bucketed into time slots
before being grouped by subscriber to limit data skew.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    min_by,
    struct,
    transform,
    try_divide,
    when,
)

from callstrata.functions.clock import (
    floor_to_slot,
    from_seconds,
    slots_between,
    to_seconds,
)
from callstrata.functions.rates import drop_indicator, percent, sum_or_zero
from callstrata.operators.joins import join_dimension, matching_few
from callstrata.operators.ranking import top_per_group
from callstrata.operators.sieve import prefilter_matching
from callstrata.sources.scratch import materialise

REDIAL_SECONDS = 120
SESSION_GAP_SECONDS = 600


def filter_with_subscriber_id(calls: DataFrame) -> DataFrame:
    """Return the calls with a non-null ``subscriber_id``."""
    return calls.filter(col("subscriber_id").isNotNull())


def redials_after_drop(calls: DataFrame, max_wait: int = REDIAL_SECONDS) -> DataFrame:
    """Count drops per tower where the subscriber called again within ``max_wait`` seconds, with the average wait.

    Each drop joins to at most two time slots, and each slot is one row holding its distinct start seconds.
    """
    calls = filter_with_subscriber_id(calls)
    slot_length = max_wait + 1
    drop_ts = col("ended")
    drop_keys = ["subscriber_id", "tower_id", "ended", "own_start"]
    drops = materialise(
        calls.filter(col("is_dropped") == 1)
        .withColumns(
            {"ended": to_seconds("end_ts"), "own_start": to_seconds("start_time")}
        )
        .groupBy(*drop_keys)
        .agg(count("*").alias("drops"))
        .withColumn(
            "slot", explode(slots_between(drop_ts, drop_ts + max_wait, slot_length))
        )
    )
    join_keys = ["subscriber_id", "slot"]
    starts_by_slot = (
        calls.select("subscriber_id", to_seconds("start_time").alias("second"))
        .withColumn("slot", floor_to_slot("second", slot_length))
        .transform(matching_few, drops, join_keys)
        .groupBy(*join_keys, "second")
        .agg(count("*").alias("calls"))
        .groupBy(*join_keys)
        .agg(collect_list(struct("second", "calls")).alias("starts"))
    )

    def compute_redial_wait(start: Column) -> Column:
        is_other_call = (start["second"] != col("own_start")) | (start["calls"] > 1)
        return when(
            is_other_call & start["second"].between(drop_ts, drop_ts + max_wait),
            start["second"] - drop_ts,
        )

    redial_waits = (
        drops.join(starts_by_slot, join_keys, "left")
        .groupBy(*drop_keys, "drops")
        .agg(F.min(array_min(transform("starts", compute_redial_wait))).alias("wait"))
    )
    redial_count = sum_or_zero(when(col("wait").isNotNull(), col("drops")))
    return redial_waits.groupBy("tower_id").agg(
        F.sum("drops").alias("drops"),
        redial_count.alias("redialled"),
        percent(redial_count, F.sum("drops")).alias("redial_pct"),
        try_divide(F.sum(col("wait") * col("drops")), redial_count).alias(
            "avg_wait_seconds"
        ),
    )


def worst_served_subscribers(
    calls: DataFrame, towers: DataFrame, n: int = 10
) -> DataFrame:
    """Return the top ``n`` subscribers by drop count per city, with the tower where each had the most drops."""
    tower_cities = towers.filter(col("city").isNotNull()).select("tower_id", "city")
    totals_by_tower = (
        join_dimension(
            filter_with_subscriber_id(calls), tower_cities, "tower_id", "inner"
        )
        .groupBy("city", "subscriber_id", "tower_id")
        .agg(count("*").alias("calls"), F.sum(drop_indicator()).alias("drops"))
    )
    totals_by_city = totals_by_tower.groupBy("city", "subscriber_id").agg(
        F.sum("calls").alias("calls"),
        F.sum("drops").alias("drops"),
        min_by("tower_id", struct(-col("drops"), "tower_id")).alias("worst_tower_id"),
    )
    sort_order = [desc("drops"), "calls", "subscriber_id"]
    ranked = top_per_group(
        totals_by_city.filter(col("drops") > 0), ["city"], sort_order, n, "position"
    )
    return ranked.select(
        "city", "position", "subscriber_id", "calls", "drops", "worst_tower_id"
    )


def call_sessions(calls: DataFrame, gap: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessionise calls per subscriber. A call over ``gap`` seconds after the latest prior end starts a new session.

    Calls that start in the same ``gap``-sized slot always share a session, so they are pre-aggregated by slot. This
    bounds each subscriber's window partition by the time range rather than the number of calls.
    """
    start = to_seconds("start_time")
    slots = (
        filter_with_subscriber_id(calls)
        .groupBy("subscriber_id", floor_to_slot(start, gap + 1).alias("slot"))
        .agg(
            F.min(start).alias("start"),
            F.max(start + col("duration_int")).alias("end"),
            count("*").alias("calls"),
            F.sum(drop_indicator()).alias("drops"),
        )
    )
    subscriber_window = Window.partitionBy("subscriber_id").orderBy("slot")
    latest_end = F.max("end").over(
        subscriber_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        slots.withColumn("after_pause", col("start") > latest_end + gap)
        .withColumn("session", count_if("after_pause").over(subscriber_window))
        .groupBy("subscriber_id", "session")
        .agg(
            from_seconds(F.min("start")).alias("session_start"),
            from_seconds(F.max("end")).alias("session_end"),
            F.sum("calls").alias("calls"),
            F.sum("drops").alias("drops"),
        )
        .drop("session")
    )


def broken_sessions(
    sessions: DataFrame, calls: DataFrame, gap: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Return sessions containing a dropped call, with the number of distinct ``towers`` that served each.

    A subscriber's sessions never share a slot, so an equi-join on subscriber and slot finds each session's calls.
    """
    slots = slots_between(
        to_seconds("session_start"), to_seconds("session_end"), gap + 1
    )
    session_slots = sessions.filter(col("drops") > 0).withColumn("slot", explode(slots))
    visits = calls.select(
        "subscriber_id",
        floor_to_slot(to_seconds("start_time"), gap + 1).alias("slot"),
        "tower_id",
    )
    join_keys = ["subscriber_id", "slot"]
    session_calls = prefilter_matching(visits, session_slots, join_keys).suspects.join(
        session_slots, join_keys
    )
    return session_calls.groupBy(*sessions.columns).agg(
        count_distinct("tower_id").alias("towers")
    )
