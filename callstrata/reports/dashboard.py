"""Metrics for the operations dashboard.

``filter_scope`` filters gold to the user's selection, and the panels aggregate that scope. The selection is a
plain predicate, so it is pushed down to the table scan. Null drop counts are shown as 0 on the dashboard.
"""

from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_format,
    grouping,
    lit,
    try_divide,
    when,
)

from callstrata.functions.rates import (
    exceeds_drop_rate,
    percent,
    rounded_percent,
    sum_or_zero,
)
from callstrata.operators.ordinals import global_ordinal
from callstrata.operators.ranking import top_rows
from callstrata.reports.reliability import WATCHLIST_DAYS, sum_calls_and_drops
from callstrata.schemas import TOWER_HOUR

TOP_TOWERS = 12
PREVIEW_ROWS = 500
DAY_FORMAT = "dd MMM yyyy"

FilterSelection = Collection[str] | None


def filter_scope(
    gold: DataFrame, cities: FilterSelection = None, towers: FilterSelection = None
) -> DataFrame:
    """Filter gold to the selected towers within the selected cities.

    By default all non-null cities are selected, which excludes towers without a city. An empty ``cities`` returns
    no rows, whereas an empty ``towers`` selects all towers.
    """
    city_rows = gold.filter(
        col("city").isNotNull() if cities is None else col("city").isin(list(cities))
    )
    return city_rows.filter(col("tower_id").isin(list(towers))) if towers else city_rows


def list_cities(gold: DataFrame) -> DataFrame:
    """Return the distinct non-null cities, sorted."""
    return filter_scope(gold).select("city").distinct().orderBy("city")


def list_towers(gold: DataFrame, cities: FilterSelection = None) -> DataFrame:
    """Return the distinct towers in the selected cities, sorted."""
    return filter_scope(gold, cities).select("tower_id").distinct().orderBy("tower_id")


def list_filter_options(gold: DataFrame, cities: FilterSelection = None) -> DataFrame:
    """Return the distinct (city, tower) pairs in the selected cities, sorted."""
    return (
        filter_scope(gold, cities)
        .select("city", "tower_id")
        .distinct()
        .orderBy("city", "tower_id")
    )


def data_coverage(gold: DataFrame) -> DataFrame:
    """Return the date range, tower count and row count of the whole table, regardless of scope."""
    first_day = F.min("call_date")
    last_day = F.max("call_date")
    return gold.agg(
        first_day.alias("first_day"),
        last_day.alias("last_day"),
        date_format(first_day, DAY_FORMAT).alias("first_day_text"),
        date_format(last_day, DAY_FORMAT).alias("last_day_text"),
        count_distinct("tower_id").alias("towers"),
        count("*").alias("gold_rows"),
    )


def scope_kpis(scope: DataFrame) -> DataFrame:
    """Compute the KPIs, which are all 0 for an empty scope. Utilisation is an unweighted mean over tower-hours."""
    calls = sum_or_zero("calls")
    drops = sum_or_zero("dropped_calls")
    return scope.agg(
        calls.alias("total_calls"),
        drops.alias("total_drops"),
        percent(drops, calls).alias("drop_rate_pct"),
        count_distinct("tower_id").alias("towers"),
        (100 * avg("utilisation")).alias("avg_utilisation_pct"),
    ).fillna(0.0, ["drop_rate_pct", "avg_utilisation_pct"])


def rate_by_tower(scope: DataFrame) -> DataFrame:
    """Return each tower's city, call count, drop count and unrounded drop percentage."""
    return _aggregate_drop_rates(scope, "tower_id", "city")


def top_towers(scope: DataFrame, n: int = TOP_TOWERS) -> DataFrame:
    """Return the ``n`` towers with the highest drop rate. Rates are rounded only after ranking."""
    sort_order = [try_divide("drops", "calls").desc(), "tower_id"]
    return top_rows(rate_by_tower(scope), sort_order, n).withColumn(
        "drop_rate_pct", rounded_percent()
    )


def rate_by_hour(scope: DataFrame) -> DataFrame:
    """Return the drop percentage for each hour of the day, ordered by hour."""
    return _aggregate_drop_rates(scope, "hour_of_day").orderBy("hour_of_day")


def preview(scope: DataFrame, n: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first ``n`` rows, ordered by tower, date and hour."""
    return scope.orderBy(*TOWER_HOUR).limit(n)


def build_explorer_panels(
    gold: DataFrame,
    cities: FilterSelection = None,
    towers: FilterSelection = None,
    n: int = PREVIEW_ROWS,
) -> DataFrame:
    """Union the tower options and the first ``n`` filtered rows, tagged by ``panel`` and numbered by ``position``."""
    tower_options = global_ordinal(
        list_filter_options(gold, cities), ["tower_id"], "position"
    )
    preview_rows = top_rows(filter_scope(gold, cities, towers), TOWER_HOUR, n)
    preview_rows = preview_rows.select(lit("preview").alias("panel"), "*")
    panels = preview_rows.unionByName(
        tower_options.withColumn("panel", lit("towers")), allowMissingColumns=True
    )
    return panels.withColumn("position", col("position").cast("int"))


def summarise(scope: DataFrame) -> DataFrame:
    """Pre-aggregate panel data in one scan: a row per hour of day, peak concurrency and tower, tagged by ``level``."""
    aggregations = {
        "calls": F.sum("calls"),
        "dropped_calls": F.sum("dropped_calls"),
        "summed_utilisation": F.sum("utilisation"),
        "rated_hours": count("utilisation"),
    }
    keys = ["hour_of_day", "peak_concurrent", "tower_id", "city"]
    level = (
        when(grouping("hour_of_day") == 0, "hour")
        .when(grouping("tower_id") == 0, "tower")
        .otherwise("peak")
    )
    grouping_sets = [
        ["hour_of_day"],
        ["peak_concurrent"],
        ["tower_id", "city", "call_date"],
    ]
    grouped = scope.groupingSets(grouping_sets, *keys, "call_date")
    grouped = grouped.agg(
        level.alias("level"), *[expr.alias(name) for name, expr in aggregations.items()]
    )
    breach_days = count_if(exceeds_drop_rate("dropped_calls")).alias("days_above_5_pct")
    return grouped.groupBy("level", *keys).agg(
        *[F.sum(name).alias(name) for name in aggregations], breach_days
    )


def build_panels(summary: DataFrame) -> DataFrame:
    """Build the panels from a stored summary, with columns ``panel``, ``label``, ``calls``, ``drops`` and ``figure``."""
    hours, peaks, towers = (
        summary.filter(col("level") == level) for level in ("hour", "peak", "tower")
    )
    kpi_exprs = {
        "drop_rate_pct": percent(sum_or_zero("dropped_calls"), sum_or_zero("calls")),
        "towers": count_distinct("tower_id"),
        "avg_utilisation_pct": percent(
            F.sum("summed_utilisation"), F.sum("rated_hours")
        ),
    }
    kpi_columns = [
        coalesce(expr, lit(0.0)).alias(name) for name, expr in kpi_exprs.items()
    ]
    kpis = towers.agg(
        sum_or_zero("calls").alias("calls"),
        sum_or_zero("dropped_calls").alias("drops"),
        *kpi_columns
    )
    watchlist_towers = towers.filter(
        col("days_above_5_pct") > WATCHLIST_DAYS
    ).withColumnRenamed("dropped_calls", "drops")
    panels = [
        _build_panel(
            "kpi",
            kpis.unpivot(["calls", "drops"], list(kpi_exprs), "name", "value"),
            "name",
            "value",
        ),
        _build_panel(
            "hour",
            _aggregate_drop_rates(hours, "hour_of_day"),
            "hour_of_day",
            "drop_rate_pct",
        ),
        _build_panel(
            "concurrency",
            _aggregate_drop_rates(peaks, "peak_concurrent"),
            "peak_concurrent",
            "drop_rate_pct",
        ),
        _build_panel("top_towers", top_towers(towers), "tower_id", "drop_rate_pct"),
        _build_panel("watchlist", watchlist_towers, "tower_id", "days_above_5_pct"),
    ]
    return reduce(DataFrame.unionByName, panels)


def _aggregate_drop_rates(scope: DataFrame, *keys: str) -> DataFrame:
    return (
        sum_calls_and_drops(scope, *keys)
        .fillna({"drops": 0})
        .withColumn("drop_rate_pct", percent())
    )


def _build_panel(
    name: str, rows: DataFrame, label_column: str, metric_column: str
) -> DataFrame:
    return rows.select(
        lit(name).alias("panel"),
        col(label_column).cast("string").alias("label"),
        "calls",
        "drops",
        col(metric_column).cast("double").alias("figure"),
    )
