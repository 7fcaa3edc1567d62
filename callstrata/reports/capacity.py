"""Before-and-after analysis of how channel capacity changes affect a tower's drop rate."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    get,
    sequence,
    sort_array,
    struct,
    try_divide,
)

from callstrata.functions.rates import drop_indicator
from callstrata.operators.joins import join_null_safe
from callstrata.operators.ordinals import group_ordinal, with_previous
from callstrata.operators.running import cumulative_sums_before
from callstrata.sources.scratch import materialise

_METRIC_COLUMNS = ["calls", "drops"]
_BEGINNING = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"
_END = "TIMESTAMP_NTZ '9999-12-31 23:59:59.999999'"


def capacity_change_effect(calls: DataFrame, history: DataFrame) -> DataFrame:
    """Compare calls before and after each change between two positive capacities in ``build_tower_history`` output.

    Each period covers the whole time its capacity was in effect. ``others_rate_change`` is the drop rate change of all
    other towers over the same two periods. Period counts are differences of cumulative sums, which avoids a range join.
    """
    per_second = calls.groupBy("tower_id", col("start_time").alias("at"))
    per_second = materialise(
        per_second.agg(
            count("*").alias("calls"), F.sum(drop_indicator()).alias("drops")
        )
    )
    bounds = bounds_with_totals = materialise(_capacity_period_bounds(history))
    for name, keys in (("own", ["tower_id"]), ("network", [])):
        totals = cumulative_sums_before(
            per_second, bounds, keys, _METRIC_COLUMNS
        ).select(*keys, "at", struct(*_METRIC_COLUMNS).alias(name))
        bounds_with_totals = join_null_safe(bounds_with_totals, totals, [*keys, "at"])
    other_tower_totals = struct(
        *[
            (col("network")[metric] - col("own")[metric]).alias(metric)
            for metric in _METRIC_COLUMNS
        ]
    )
    bound = struct(
        "ordinal", "at", "capacity_channels", "own", other_tower_totals.alias("others")
    )

    # Each boundary is needed by its own capacity change and by the previous and next ones.
    exploded_bounds = bounds_with_totals.withColumn(
        "change", explode(sequence(col("ordinal") - 1, col("ordinal") + 1))
    )
    changes = exploded_bounds.groupBy("tower_id", "change").agg(
        sort_array(collect_list(bound)).alias("bounds")
    )
    start, change, end = (get("bounds", index) for index in range(3))
    periods = {"before": (start, change), "after": (change, end)}

    def count_in_period(group: str, metric: str, period: str) -> Column:
        period_start, period_end = periods[period]
        return period_end[group][metric] - period_start[group][metric]

    def compute_rate_change(group: str) -> Column:
        before, after = (
            try_divide(
                count_in_period(group, "drops", period),
                count_in_period(group, "calls", period),
            )
            for period in periods
        )
        return after - before

    old_capacity = start["capacity_channels"]
    new_capacity = change["capacity_channels"]
    return changes.filter(
        end.isNotNull() & (old_capacity > 0) & (new_capacity > 0)
    ).select(
        "tower_id",
        change["at"].alias("changed_at"),
        old_capacity.alias("old_capacity"),
        new_capacity.alias("new_capacity"),
        *[
            count_in_period("own", metric, period).alias(f"{metric}_{period}")
            for period in periods
            for metric in _METRIC_COLUMNS
        ],
        compute_rate_change("own").alias("rate_change"),
        compute_rate_change("others").alias("others_rate_change"),
    )


def _capacity_period_bounds(history: DataFrame) -> DataFrame:
    """Return each tower's constant-capacity period starts (``at``) and an end sentinel, numbered by ``ordinal``."""
    capacity = struct("capacity_channels")
    lagged = with_previous(history, ["tower_id"], ["version"], {"before": capacity})
    period_start = coalesce("valid_from", expr(_BEGINNING)).alias("at")
    capacity_changes = lagged.filter(~capacity.eqNullSafe(col("before")))
    starts = capacity_changes.select(
        "tower_id", "version", "capacity_channels", period_start
    )
    ends = lagged.filter(col("valid_to").isNull()).select(
        "tower_id", expr(_END).alias("at")
    )
    bounds = starts.unionByName(ends, allowMissingColumns=True)
    return group_ordinal(bounds, ["tower_id"], [asc_nulls_last("version")])
