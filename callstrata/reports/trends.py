"""Per-tower time series reports. All reports read from the gold layer.

Gold has at most one row per tower and hour, so the size of a per-tower window partition is bounded by the date
range rather than by call volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    covar_pop,
    datediff,
    lag,
    lit,
    row_number,
    sqrt,
    stddev_pop,
    transform,
    try_divide,
    unix_date,
    var_pop,
    when,
)

from callstrata.functions import array_sum
from callstrata.functions.clock import (
    DAY,
    HOUR,
    HOURS_PER_DAY,
    from_seconds,
    hour_start,
)
from callstrata.layers.gold import build_hourly_profiles
from callstrata.operators.grid import date_span, expand_time_grid
from callstrata.reports.reliability import sum_calls_and_drops, rate_by_tower_day
from callstrata.schemas import TOWER_HOUR


def tower_hour_grid(gold: DataFrame, towers: DataFrame) -> DataFrame:
    """Return one row per tower and hour in the gold date range, zero-filling hours in which no call started."""
    metric_names = ["calls", "dropped_calls", "peak_concurrent"]
    grid = expand_time_grid(towers.select("tower_id"), *date_span(gold))
    has_no_calls = col("calls").isNull()
    filled_metrics = [
        when(has_no_calls, 0).otherwise(col(name)).alias(name) for name in metric_names
    ]
    return grid.join(
        gold.select(*TOWER_HOUR, *metric_names), TOWER_HOUR, "left"
    ).select(*TOWER_HOUR, *filled_metrics)


def silent_periods(gold: DataFrame, towers: DataFrame, min_hours: int = 6) -> DataFrame:
    """Find possible outages: consecutive hours without calls, with expected calls from the tower's hourly averages.

    Periods are derived from the gaps between a tower's gold rows, which avoids building the dense grid. A sentinel
    row just past the date range closes each tower's last gap and yields a single gap for a tower with no calls.
    """
    first_day, last_day = (lit(day).cast("date") for day in date_span(gold))
    period_start = hour_start(first_day, lit(0))
    period_end = hour_start(last_day, lit(HOURS_PER_DAY))
    active_hours = gold.select("tower_id", hour_start().alias("until"))
    sentinel_rows = towers.select("tower_id", period_end.alias("until"))
    gap_start = coalesce(
        lag("until").over(Window.partitionBy("tower_id").orderBy("until")) + HOUR,
        period_start,
    )
    gaps = (
        active_hours.unionByName(sentinel_rows)
        .withColumn("since", gap_start)
        .withColumn("hours", ((col("until") - col("since")) / HOUR).cast("long"))
        .filter(col("hours") >= min_hours)
    )

    def weight_by_occurrences(calls: Column, hour: Column) -> Column:
        occurrences = ceil((col("until") - hour * HOUR) / DAY) - ceil(
            (col("since") - hour * HOUR) / DAY
        )
        return calls * occurrences

    weighted_calls = array_sum(transform("calls_by_hour", weight_by_occurrences))
    return gaps.join(build_hourly_profiles(gold, "calls"), "tower_id", "left").select(
        "tower_id",
        from_seconds("since").alias("silent_from"),
        from_seconds("until").alias("silent_until"),
        "hours",
        coalesce(weighted_calls / (datediff(last_day, first_day) + 1), lit(0.0)).alias(
            "expected_calls"
        ),
    )


def rolling_drop_rate(gold: DataFrame) -> DataFrame:
    """Compute each tower's drop rate over a rolling window of seven calendar days and over the preceding seven."""
    tower_window = Window.partitionBy("tower_id").orderBy("day")
    week = tower_window.rangeBetween(-6, 0)
    prior_week = tower_window.rangeBetween(-13, -7)
    daily_totals = (
        sum_calls_and_drops(gold, "tower_id", "call_date")
        .fillna({"drops": 0})
        .withColumn("day", unix_date("call_date"))
    )
    calls, drops = F.sum("calls"), F.sum("drops")
    return daily_totals.select(
        "tower_id",
        "call_date",
        calls.over(week).alias("calls_7d"),
        drops.over(week).alias("drops_7d"),
        try_divide(drops.over(week), calls.over(week)).alias("rate_7d"),
        try_divide(drops.over(prior_week), calls.over(prior_week)).alias(
            "prior_rate_7d"
        ),
    )


def watchlist_streaks(gold: DataFrame, min_days: int = 3) -> DataFrame:
    """Find streaks of consecutive days on which a tower exceeded the drop rate threshold.

    A streak that ends on the latest date in gold is flagged as ``ongoing``.
    """
    breach_days = rate_by_tower_day(gold).filter("above_5_pct")
    # Gaps and islands: the date minus the row number is constant within a streak.
    streak_id = unix_date("call_date") - row_number().over(
        Window.partitionBy("tower_id").orderBy("call_date")
    )
    streaks = (
        breach_days.withColumn("run", streak_id)
        .groupBy("tower_id", "run")
        .agg(
            F.min("call_date").alias("first_day"),
            F.max("call_date").alias("last_day"),
            count("*").alias("days"),
            F.sum("calls").alias("calls"),
            F.sum("drops").alias("drops"),
        )
    )
    is_ongoing = col("last_day") == gold.agg(F.max("call_date")).scalar()
    return (
        streaks.filter(col("days") >= min_days)
        .drop("run")
        .withColumn("ongoing", is_ongoing)
    )


def drop_spike_hours(
    gold: DataFrame, min_drops: int = 2, min_z: float = 3.0
) -> DataFrame:
    """Find tower-hours with at least ``min_drops`` drops and a binomial z-score above ``min_z``.

    The baseline is the tower's drop rate across all its other hours.
    """
    tower_window = Window.partitionBy("tower_id")
    calls = col("calls")
    drops = col("dropped_calls")
    baseline = col("baseline_rate")
    other_hours_rate = try_divide(
        F.sum(drops).over(tower_window) - drops, F.sum(calls).over(tower_window) - calls
    )
    hourly = gold.filter(drops.isNotNull()).select(
        *TOWER_HOUR, calls, drops, other_hours_rate.alias("baseline_rate")
    )
    z_score = try_divide(
        drops - calls * baseline, sqrt(calls * baseline * (1 - baseline))
    )
    return hourly.withColumn("z_score", z_score).filter(
        (drops >= min_drops) & (col("z_score") > min_z)
    )


def load_drop_correlation(gold: DataFrame) -> DataFrame:
    """Compute each tower's regression slope and correlation of hourly drop rate against peak concurrency.

    Each statistic is null where it is undefined.
    """
    rate = col("drop_rate")
    peak = col("peak_concurrent")
    stddev_product = stddev_pop(rate) * stddev_pop(peak)
    return (
        gold.filter(rate.isNotNull())
        .groupBy("tower_id")
        .agg(
            count("*").alias("tower_hours"),
            try_divide(covar_pop(rate, peak), var_pop(peak)).alias("slope"),
            try_divide(covar_pop(rate, peak), stddev_product).alias("correlation"),
            (F.min(peak) < F.max(peak)).alias("peak_varies"),
            (F.min(rate) < F.max(rate)).alias("rate_varies"),
        )
        .select(
            "tower_id",
            "tower_hours",
            when(col("peak_varies"), col("slope")).alias("slope"),
            when(col("peak_varies") & col("rate_varies"), col("correlation")).alias(
                "correlation"
            ),
        )
    )
