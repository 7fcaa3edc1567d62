"""Sweep-line operators that count concurrent half-open intervals ``[start, end)`` over time.

Endpoints are pre-aggregated per timestamp before sorting. A window partition therefore has at most one row
per second, regardless of how many intervals it covers.

Two kinds of measures are supported. A *level* is a weight that applies while its interval is open. A *tally* is a
value counted once, at the start of its interval.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    inline,
    least,
    lit,
    struct,
)

from callstrata.functions import ColumnLike, to_column
from callstrata.functions.clock import HOUR, slots_between

Measures = Mapping[str, Column]


def interval_endpoints(
    intervals: DataFrame,
    keys: Sequence[str],
    start: ColumnLike,
    end: ColumnLike,
    levels: Measures,
    tallies: Measures,
) -> DataFrame:
    """Explode each interval into start and end rows, with timestamp ``at`` and a signed ``<level>_delta`` per level."""
    start_event = struct(
        to_column(start).alias("at"),
        *[weight.alias(f"{name}_delta") for name, weight in levels.items()],
        *[value.alias(name) for name, value in tallies.items()],
    )
    end_event = struct(
        to_column(end).alias("at"),
        *[(-weight).alias(f"{name}_delta") for name, weight in levels.items()],
        *[lit(None).alias(name) for name in tallies],
    )
    return intervals.select(*keys, inline(array(start_event, end_event)))


def net_endpoint_deltas(endpoints: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum endpoint measures per key and timestamp, so that simultaneous starts and ends cancel out."""
    measure_cols = [name for name in endpoints.columns if name not in (*keys, "at")]
    return endpoints.groupBy(*keys, "at").agg(
        *[F.sum(name).alias(name) for name in measure_cols]
    )


def running_concurrency(
    deltas: DataFrame, keys: Sequence[str], levels: Iterable[str]
) -> DataFrame:
    """Add each level's running total, valid from the row's timestamp until the next row in its group."""
    window = (
        Window.partitionBy(*keys)
        .orderBy("at")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return deltas.withColumns(
        {name: F.sum(f"{name}_delta").over(window) for name in levels}
    )


def sweep_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    start: ColumnLike,
    end: ColumnLike,
    levels: Measures | None = None,
    tallies: Measures | None = None,
    until: Column | None = None,
) -> DataFrame:
    """Return one row per group and endpoint before ``until``, with the ``open`` interval count and other measures."""
    levels = {"open": lit(1), **(levels or {})}
    endpoints = interval_endpoints(intervals, keys, start, end, levels, tallies or {})
    if until is not None:
        endpoints = endpoints.filter(col("at") < until)
    return running_concurrency(net_endpoint_deltas(endpoints, keys), keys, levels)


def peak_concurrency(
    intervals: DataFrame,
    keys: Sequence[str],
    start: ColumnLike,
    end: ColumnLike,
    tallies: Measures | None = None,
) -> DataFrame:
    """Return each group's maximum number of concurrent intervals as ``peak_concurrent``, and the sum of each tally."""
    sums = [F.sum(name).alias(name) for name in tallies or {}]
    curve = sweep_intervals(intervals, keys, start, end, tallies=tallies)
    return curve.groupBy(*keys).agg(F.max("open").alias("peak_concurrent"), *sums)


def split_at_hours(intervals: DataFrame, start: Column, end: Column) -> DataFrame:
    """Split intervals, given in seconds, into one segment per clock hour.

    Adds ``hour`` (its first second), ``piece_start``, ``piece_end`` and ``carried``, which is true if the interval
    started in an earlier hour. An interval ending exactly on the hour produces an empty carried-over segment there.
    """
    spans = intervals.withColumns({"_start": start, "_end": end})
    segments = spans.withColumn("hour", explode(slots_between("_start", "_end", HOUR)))
    bounds = {
        "piece_start": greatest("_start", "hour"),
        "piece_end": least("_end", col("hour") + HOUR),
        "carried": col("_start") < col("hour"),
    }
    return segments.withColumns(bounds).drop("_start", "_end")


def load_curve(
    intervals: DataFrame,
    keys: Sequence[str],
    start: Column,
    end: Column,
    levels: Measures | None = None,
    tallies: Measures | None = None,
) -> DataFrame:
    """Compute a continuous concurrency curve across hours and dates, processing each hour independently.

    Each hour includes its carried-over segments, so it does not depend on earlier hours and a key's timeline is
    distributed across many tasks. The result has a row at every endpoint and at the start of every hour an interval
    extends into. ``started`` counts the intervals that begin at the row's timestamp and ``delta`` is the change in
    ``open``. Levels and tallies may use the columns from ``split_at_hours``; a tally is counted once per segment.
    """
    segments = split_at_hours(intervals, start, end)
    carried = col("carried").cast("int")
    tallies = {"started": 1 - carried, "_carried": carried, **(tallies or {})}
    curve = sweep_intervals(
        segments,
        [*keys, "hour"],
        "piece_start",
        "piece_end",
        levels,
        tallies,
        until=col("hour") + HOUR,
    )
    curve = curve.fillna(0, ["started", "_carried"])
    return curve.withColumn("delta", col("open_delta") - col("_carried")).drop(
        "open_delta", "_carried"
    )
