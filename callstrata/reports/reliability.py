"""Drop rate reports by tower, time and load. All reports read gold.

``drops`` is null for a group in which no call has an end cause, to distinguish an unknown count from zero.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, grouping, lit, try_divide, when

from callstrata.functions import ColumnLike
from callstrata.functions.bands import hour_band, tower_tier
from callstrata.functions.rates import (
    BREACH_RATE,
    exceeds_drop_rate,
    percent,
    rounded_percent,
)
from callstrata.operators.ranking import order_report, top_per_group

WATCHLIST_DAYS = 10


def sum_calls_and_drops(gold: DataFrame, *keys: ColumnLike) -> DataFrame:
    """Sum ``calls`` and ``drops`` over tower-hours grouped by ``keys``."""
    return gold.groupBy(*keys).agg(
        F.sum("calls").alias("calls"), F.sum("dropped_calls").alias("drops")
    )


def add_group_rate(totals: DataFrame, partition_key: str, output_col: str) -> DataFrame:
    """Add each group's overall rounded drop percentage to all of its rows."""
    window = Window.partitionBy(partition_key)
    return totals.withColumn(
        output_col,
        rounded_percent(F.sum("drops").over(window), F.sum("calls").over(window)),
    )


def overall_totals(gold: DataFrame) -> DataFrame:
    """Return a single row of control totals for the whole network."""
    totals = gold.agg(
        count("*").alias("gold_rows"),
        F.sum("calls").alias("total_calls"),
        F.sum("dropped_calls").alias("total_drops"),
    )
    rates = {
        "drop_rate": try_divide("total_drops", "total_calls"),
        "overall_drop_rate": rounded_percent("total_drops", "total_calls"),
    }
    return totals.withColumns(rates)


def rate_by_tower_hour(gold: DataFrame) -> DataFrame:
    """Return each tower's drop percentage per hour of day across all dates, along with its overall percentage."""
    hourly_rates = sum_calls_and_drops(gold, "tower_id", "hour_of_day").withColumn(
        "hour_pct", rounded_percent()
    )
    return add_group_rate(hourly_rates, "tower_id", "tower_pct")


def worst_hour(gold: DataFrame) -> DataFrame:
    """Return each tower's hour of day with the highest unrounded drop rate (earliest on ties), worst tower first."""
    sort_order = [try_divide("drops", "calls").desc_nulls_last(), "hour_of_day"]
    worst_hours = top_per_group(rate_by_tower_hour(gold), ["tower_id"], sort_order)
    return order_report(
        worst_hours.withColumnRenamed("hour_pct", "worst_hour_pct"),
        "worst_hour_pct",
        ["tower_id"],
    )


def rate_by_tower_day(gold: DataFrame, max_rate: float = BREACH_RATE) -> DataFrame:
    """Return calls, drops and drop rate per tower and date, flagging rates above ``max_rate``."""
    daily = sum_calls_and_drops(gold, "tower_id", "call_date")
    return daily.withColumns(
        {
            "drop_rate": try_divide("drops", "calls"),
            "above_5_pct": exceeds_drop_rate(rate=max_rate),
        }
    )


def persistent_breachers(
    gold: DataFrame, max_rate: float = BREACH_RATE, max_days: int = WATCHLIST_DAYS
) -> DataFrame:
    """Return total calls and drops for towers above ``max_rate`` on over ``max_days`` dates, consecutive or not."""
    tower_totals = (
        rate_by_tower_day(gold, max_rate)
        .groupBy("tower_id")
        .agg(
            count_if("above_5_pct").alias("days_above_5_pct"),
            F.sum("calls").alias("calls"),
            F.sum("drops").alias("drops"),
        )
    )
    return tower_totals.filter(col("days_above_5_pct") > max_days)


def watchlist(
    gold: DataFrame, max_rate: float = BREACH_RATE, max_days: int = WATCHLIST_DAYS
) -> DataFrame:
    """Return towers that persistently exceed ``max_rate`` and their breach day counts, highest count first."""
    breach_counts = persistent_breachers(gold, max_rate, max_days).select(
        "tower_id", "days_above_5_pct"
    )
    return order_report(breach_counts, "days_above_5_pct", ["tower_id"])


def rate_by_concurrency(gold: DataFrame) -> DataFrame:
    """Return the drop percentage by peak concurrency, lowest peak first."""
    return (
        sum_calls_and_drops(gold, "peak_concurrent")
        .withColumn("drop_rate_pct", rounded_percent())
        .orderBy("peak_concurrent")
    )


def rate_by_hour_band(gold: DataFrame) -> DataFrame:
    """Return traffic and drop percentage for large and small towers in quiet, shoulder and peak hours."""
    totals = gold.groupBy(tower_tier().alias("tier"), hour_band().alias("band")).agg(
        count("*").alias("tower_hours"),
        F.sum("calls").alias("calls"),
        F.sum("dropped_calls").alias("drops"),
    )
    return totals.withColumns(
        {
            "calls_per_hour": col("calls") / col("tower_hours"),
            "drop_rate_pct": percent(),
        }
    )


def area_rollup(gold: DataFrame) -> DataFrame:
    """Aggregate metrics at district, city and network level. ``level`` distinguishes subtotals from null names.

    Each tower belongs to one district, so pre-aggregating by tower replaces a distinct count with a plain count.
    """
    tower_totals = gold.groupBy("city", "district", "tower_id").agg(
        F.sum("calls").alias("calls"),
        F.sum("dropped_calls").alias("drops"),
        F.sum("utilisation").alias("utilisation"),
        count("utilisation").alias("rated_hours"),
    )
    metrics = [
        count("tower_id").alias("towers"),
        F.sum("calls").alias("calls"),
        F.sum("drops").alias("drops"),
        percent(F.sum("utilisation"), F.sum("rated_hours")).alias(
            "avg_utilisation_pct"
        ),
    ]
    level = when(grouping("district") == 1, "city").otherwise("district").alias("level")
    subtotals = tower_totals.groupingSets(
        [["city", "district"], ["city"]], "city", "district"
    ).agg(level, *metrics)
    # Unlike a rollup, a global aggregate returns a row even when gold is empty.
    grand_total = tower_totals.agg(lit("network").alias("level"), *metrics)
    areas = subtotals.unionByName(grand_total, allowMissingColumns=True)
    drop_pct = percent().alias("drop_rate_pct")
    return areas.select(
        "level",
        "city",
        "district",
        "towers",
        "calls",
        "drops",
        drop_pct,
        "avg_utilisation_pct",
    )
