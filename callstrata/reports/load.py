"""Load and capacity reports built from silver calls.

A call is active over the half-open interval [``start_time``, ``end_ts``), regardless of its end cause. Unlike gold,
these reports track calls across hour and date boundaries. All use ``operators.intervals`` to avoid self-joins.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    struct,
    when,
)

from callstrata.functions.clock import HOUR, date_of, from_seconds, hour_of, to_seconds
from callstrata.functions.erlang import required_channels
from callstrata.functions.rates import drop_indicator, percent, sum_or_zero
from callstrata.operators.intervals import Measures, load_curve, split_at_hours
from callstrata.operators.joins import join_dimension
from callstrata.schemas import TOWER_HOUR

MAX_BLOCKING = 0.02


def calls_in_progress(
    calls: DataFrame, keys: Sequence[str], levels: Measures | None = None
) -> DataFrame:
    """Return the ``load_curve`` of calls, with ``drops`` counting the dropped calls that start at each instant."""
    start = to_seconds("start_time")
    drops = when(~col("carried"), drop_indicator())
    return load_curve(
        calls, keys, start, start + col("duration_int"), levels, {"drops": drops}
    )


def concurrency_timeline(calls: DataFrame) -> DataFrame:
    """Return each tower's concurrent call count as a step function, with one row per change."""
    steps = calls_in_progress(calls, ["tower_id"]).filter(col("delta") != 0)
    return steps.select(
        "tower_id",
        from_seconds("at").alias("event_ts"),
        "delta",
        col("open").alias("in_progress"),
    )


def carryover_peak(calls: DataFrame) -> DataFrame:
    """Return each tower-hour's ``true_peak``, which includes ``carried_in`` calls, and gold's ``peak_concurrent``.

    One sweep-line pass computes all three, since gold's metric is the peak excluding carried-in calls.
    """
    curve = calls_in_progress(
        calls, ["tower_id"], {"still_carried": col("carried").cast("int")}
    )
    has_start = F.max("started") > 0
    hourly_peaks = curve.groupBy("tower_id", "hour").agg(
        F.max("still_carried").alias("carried_in"),
        F.max("open").alias("true_peak"),
        when(has_start, F.max(col("open") - col("still_carried"))).alias(
            "peak_concurrent"
        ),
    )
    active_hours = hourly_peaks.filter(
        (col("true_peak") > 0) | col("peak_concurrent").isNotNull()
    )
    return _add_date_and_hour(active_hours).select(
        *TOWER_HOUR, "carried_in", "true_peak", "peak_concurrent"
    )


def carried_traffic(calls: DataFrame, towers: DataFrame) -> DataFrame:
    """Return busy seconds, erlangs and occupancy per tower-hour. Occupancy is null unless capacity is positive."""
    capacity = col("capacity_channels")
    occupancy = when(capacity > 0, col("erlangs") / capacity).alias("occupancy")
    hourly_load = _add_date_and_hour(_hourly_erlangs(calls)).join(
        towers, "tower_id", "left"
    )
    return hourly_load.select(*TOWER_HOUR, "busy_seconds", "erlangs", occupancy)


def channel_sizing(
    calls: DataFrame, towers: DataFrame, max_blocking: float = MAX_BLOCKING
) -> DataFrame:
    """Compute the channels each tower needs to keep peak-hour blocking within ``max_blocking``, and any shortfall."""
    peak_load = (
        _hourly_erlangs(calls)
        .groupBy("tower_id")
        .agg(F.max("erlangs").alias("peak_erlangs"))
    )
    sizing = (
        towers.join(peak_load, "tower_id", "left")
        .fillna({"peak_erlangs": 0.0})
        .withColumn("trunk", required_channels("peak_erlangs", max_blocking))
    )
    required = col("trunk.channels").cast("int")
    capacity = col("capacity_channels")
    shortfall = when(capacity >= 0, greatest(required - capacity, lit(0))).alias(
        "shortfall"
    )
    return sizing.select(
        "tower_id",
        "peak_erlangs",
        required.alias("channels_needed"),
        "trunk.blocking",
        capacity,
        shortfall,
    )


def congestion_episodes(calls: DataFrame, towers: DataFrame) -> DataFrame:
    """Find contiguous intervals in which a tower was at or above capacity, and count the calls started in each.

    Intervals are first detected within each hour (gaps and islands). Only those that touch an hour boundary, at
    most two per hour, are then merged in a tower-wide window partition.
    """
    capacities = towers.filter(col("capacity_channels") > 0).select(
        "tower_id", "capacity_channels"
    )
    curve = calls_in_progress(
        join_dimension(calls, capacities, "tower_id", "inner"),
        ["tower_id", "capacity_channels"],
    )
    tower_hour_keys = ["tower_id", "capacity_channels", "hour"]
    hour_window = Window.partitionBy(*tower_hour_keys).orderBy("at")
    is_congested = col("open") >= col("capacity_channels")
    steps = curve.withColumns(
        {
            "until": coalesce(lead("at").over(hour_window), col("hour") + HOUR),
            "stretch": count_if(~is_congested).over(hour_window),
        }
    )
    metrics = [
        F.max("open").alias("open"),
        sum_or_zero("started").alias("started"),
        sum_or_zero("drops").alias("drops"),
    ]
    bounds = [F.min("at").alias("at"), F.max("until").alias("until")]
    intervals = (
        steps.filter(is_congested)
        .groupBy(*tower_hour_keys, "stretch")
        .agg(*bounds, *metrics)
    )

    is_inside_hour = (col("at") > col("hour")) & (col("until") < col("hour") + HOUR)
    merge_window = Window.partitionBy("tower_id", "inside_hour").orderBy("at")
    episodes = (
        intervals.withColumn("inside_hour", when(is_inside_hour, col("hour")))
        .withColumn("is_new", ~col("at").eqNullSafe(lag("until").over(merge_window)))
        .withColumn("episode", count_if("is_new").over(merge_window))
        .groupBy("tower_id", "inside_hour", "episode")
        .agg(*bounds, *metrics)
    )
    return episodes.select(
        "tower_id",
        from_seconds("at").alias("episode_start"),
        from_seconds("until").alias("episode_end"),
        (col("until") - col("at")).alias("seconds"),
        col("open").alias("peak_calls"),
        col("started").alias("calls_started"),
        "drops",
    )


def load_at_starts(calls: DataFrame) -> DataFrame:
    """Return ``calls``, ``drops`` and the existing load (``load_at_start``) per tower and ``start_time``.

    The load includes only calls that started strictly earlier, so calls starting in the same second are excluded.
    """
    start = to_seconds("start_time")
    is_new = ~col("carried")
    counts = {
        "drops": when(is_new, drop_indicator()),
        "lasting": (is_new & (col("duration_int") > 0)).cast("int"),
    }
    curve = load_curve(
        calls, ["tower_id"], start, start + col("duration_int"), tallies=counts
    )
    return curve.filter(col("started") > 0).select(
        "tower_id",
        from_seconds("at").alias("start_time"),
        (col("open") - col("lasting")).alias("load_at_start"),
        col("started").alias("calls"),
        "drops",
    )


def rate_by_load_at_start(calls: DataFrame, towers: DataFrame) -> DataFrame:
    """Return the drop percentage by tower capacity and concurrent load at call start."""
    return (
        join_dimension(load_at_starts(calls), towers, "tower_id")
        .groupBy("capacity_channels", "load_at_start")
        .agg(F.sum("calls").alias("calls"), F.sum("drops").alias("drops"))
        .withColumn("drop_rate_pct", percent())
    )


def network_peak_by_day(calls: DataFrame) -> DataFrame:
    """Return the network-wide peak concurrency for each date and the time it was first reached."""
    curve = calls_in_progress(calls, []).filter(col("open") > 0)
    first_peak_time = max_by("at", struct("open", -col("at")))
    return curve.groupBy(date_of("hour").alias("call_date")).agg(
        F.max("open").alias("peak_calls"),
        from_seconds(first_peak_time).alias("peak_at"),
    )


def busiest_sixty_minutes(calls: DataFrame) -> DataFrame:
    """Find each tower's 60-minute span with the most call starts, breaking ties by earliest start.

    Every span begins at a call start. Each call is mapped to a one-hour interval on a reversed time axis, so a span's
    calls are the intervals open at its start. A sweep-line pass can then count them without a sliding window.
    """
    negated_start = -to_seconds("start_time")
    curve = load_curve(
        calls,
        ["tower_id"],
        negated_start,
        negated_start + HOUR,
        {"drops": drop_indicator()},
    )
    spans = curve.filter(col("started") > 0)
    peak_spans = spans.groupBy("tower_id").agg(
        F.max(struct("open", "at", "drops")).alias("span")
    )
    return peak_spans.select(
        "tower_id",
        from_seconds(-col("span.at")).alias("span_start"),
        col("span.open").alias("calls"),
        "span.drops",
    )


def _hourly_erlangs(calls: DataFrame) -> DataFrame:
    start = to_seconds("start_time")
    segments = split_at_hours(calls, start, start + col("duration_int"))
    segment_seconds = col("piece_end") - col("piece_start")
    hourly_load = segments.groupBy("tower_id", "hour").agg(
        F.sum(segment_seconds).alias("busy_seconds")
    )
    return hourly_load.filter(col("busy_seconds") > 0).withColumn(
        "erlangs", col("busy_seconds") / HOUR
    )


def _add_date_and_hour(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"call_date": date_of("hour"), "hour_of_day": hour_of("hour")}
    )
