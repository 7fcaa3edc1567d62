"""Detect tower-days that deviate from the tower's baseline, even when the drop rate stays under 5%."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    avg,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    lit,
    log1p,
    median,
    percentile,
    sequence,
    sqrt,
    struct,
    to_date,
    var_samp,
    when,
)

from callstrata.functions import ColumnLike, to_column
from callstrata.functions.clock import is_weekend
from callstrata.functions.rates import exceeds_drop_rate
from callstrata.layers.silver import KNOWN_CAUSES
from callstrata.operators.grid import date_span
from callstrata.operators.joins import join_dimension
from callstrata.sources.scratch import materialise, materialise_with_metrics

# Gives a false positive rate of 0.1% for six independent, standard normal z-scores.
ANOMALY_THRESHOLD = 4.74

# Dates with less than this fraction of the network's call-weighted median daily volume count as out of service.
MIN_SHARE_OF_TYPICAL_DAY = 0.1

# Converts median absolute deviation (MAD) to standard deviation for normally distributed data.
_MAD_TO_SD = 1.4826


def score_tower_day_anomalies(
    calls: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Compute a daily anomaly score per tower from its first day in service, including dates with no calls.

    Uses six signals: traffic, the duration of completed calls, and the proportions of dropped, busy, unanswered and
    other-cause calls. Each is transformed to a scale with a known standard error and compared with the tower's median
    over in-service days, which keeps the baseline robust to faults and long outages. Traffic has separate weekday and
    weekend baselines. Z-scores are scaled down for overdispersed towers.

    Dates with almost no network traffic, such as those caused by an outlier timestamp, are scored where they have
    calls but do not count as in-service days.

    ``<signal>_z`` is the signed z-score, ``score`` is the L2 norm of the z-scores, and ``main_signal`` is the signal
    with the largest absolute z-score.
    """
    tower_days = _tower_days(calls)
    tower_window = Window.partitionBy("tower_id")
    length_stddev = sqrt(
        greatest(avg(_when_in_service("length_variance")).over(tower_window), lit(0.01))
    )
    # Maps each signal to (value, inverse standard error).
    signals = {
        "traffic": (2 * sqrt(col("calls") + 3 / 8), lit(1.0)),
        "length": (col("length"), sqrt("completed") / length_stddev),
        **{
            name: (_anscombe_arcsine(name), sqrt("calls"))
            for name in ("drops", "busy", "no_answer", "other_cause")
        },
    }
    baselines = {
        name: median(_when_in_service(value)).over(tower_window)
        for name, (value, _) in signals.items()
    }
    day_type_window = Window.partitionBy("tower_id", is_weekend("call_date"))
    baselines["traffic"] = coalesce(
        median(_when_in_service(signals["traffic"][0])).over(day_type_window),
        baselines["traffic"],
    )
    raw_z_scores = {
        f"{name}_z": (value - baselines[name]) * inv_se
        for name, (value, inv_se) in signals.items()
    }
    scaled_z_scores = {
        z: col(z)
        / greatest(
            _MAD_TO_SD * median(_when_in_service(F.abs(z))).over(tower_window), lit(1.0)
        )
        for z in raw_z_scores
    }
    deviations = (
        tower_days.withColumns(raw_z_scores)
        .withColumns(scaled_z_scores)
        .fillna(0.0, list(scaled_z_scores))
    )

    score = sqrt(sum(col(z) ** 2 for z in scaled_z_scores))
    largest = greatest(
        *[
            struct(F.abs(f"{name}_z").alias("size"), lit(name).alias("name"))
            for name in signals
        ]
    )
    return deviations.select(
        "tower_id",
        "call_date",
        "calls",
        "drops",
        *scaled_z_scores,
        score.alias("score"),
        when(score > 0, largest["name"]).alias("main_signal"),
        (score >= threshold).alias("unusual"),
        exceeds_drop_rate().alias("above_5_pct"),
    )


def _tower_days(calls: DataFrame) -> DataFrame:
    cause = col("end_cause_clean")
    log_duration = when(cause == "NORMAL", log1p("duration_int"))
    counts = {
        "calls": F.count("*"),
        "completed": F.count(log_duration),
        "drops": count_if(cause == "DROPPED"),
        "busy": count_if(cause == "BUSY"),
        "no_answer": count_if(cause == "NO_ANSWER"),
        "other_cause": F.count("*") - count_if(cause.isin(*KNOWN_CAUSES)),
    }
    daily_stats = materialise(
        calls.groupBy("tower_id", to_date("start_time").alias("call_date")).agg(
            *[count.alias(name) for name, count in counts.items()],
            avg(log_duration).alias("length"),
            var_samp(log_duration).alias("length_variance"),
        )
    )
    daily_totals, metrics = materialise_with_metrics(
        daily_stats.groupBy("call_date").agg(F.sum("calls").alias("calls")),
        typical=percentile("calls", 0.5, col("calls")),
    )
    service_dates = daily_totals.filter(
        col("calls") >= MIN_SHARE_OF_TYPICAL_DAY * (metrics["typical"] or 0)
    )
    last_day = lit(date_span(service_dates)[1]).cast("date")
    daily_stats = join_dimension(
        daily_stats,
        service_dates.select("call_date", lit(True).alias("in_service")),
        "call_date",
    )
    date_ranges = (
        daily_stats.filter("in_service")
        .groupBy("tower_id")
        .agg(sequence(F.min("call_date"), last_day).alias("dates"))
    )
    date_spine = date_ranges.select("tower_id", explode("dates").alias("call_date"))
    return date_spine.join(daily_stats, ["tower_id", "call_date"], "full").fillna(
        0, list(counts)
    )


def _when_in_service(value: ColumnLike) -> Column:
    """Return the value on in-service days, which define the baseline, and null otherwise."""
    return when(col("in_service"), to_column(value))


def _anscombe_arcsine(count_col: str) -> Column:
    """Apply Anscombe's arcsine transform to a proportion of calls, stabilising its variance at about ``1 / calls``."""
    return when(
        col("calls") > 0,
        2 * asin(sqrt((col(count_col) + 3 / 8) / (col("calls") + 3 / 4))),
    )
