"""Change data capture (CDC) and history for the tower registry.

A change record overwrites all attributes of its tower, even with nulls. Changes are applied in order of
``changed_at`` and then ``change_id``, regardless of arrival order.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    desc_nulls_last,
    last,
    struct,
    try_divide,
    when,
)

from callstrata.functions.clock import (
    HOUR,
    floor_to_slot,
    from_seconds,
    hour_start,
    to_seconds,
)
from callstrata.layers.silver import cast_tower_columns
from callstrata.operators.ordinals import group_ordinal, with_previous
from callstrata.operators.ranking import top_per_group
from callstrata.schemas import SILVER_TOWERS, TOWER_HOUR

ATTRIBUTES = SILVER_TOWERS.names[1:]


def typed_changes(tower_changes: DataFrame) -> DataFrame:
    """Drop change records with a null ``tower_id`` and cast the rest to the registry's column types."""
    return cast_tower_columns(tower_changes.filter(col("tower_id").isNotNull()))


def get_latest_states(towers: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the latest state of each tower, with its ``change_id`` and ``changed_at``.

    ``towers`` may be a previous result of this function, in which case late changes do not overwrite newer states.
    """
    return top_per_group(
        towers.unionByName(changes, allowMissingColumns=True),
        ["tower_id"],
        _newest_first(),
    )


def build_tower_history(towers: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 tower history, with ``valid_from`` inclusive and ``valid_to`` exclusive.

    The initial registry state has a null ``valid_from`` and the current state a null ``valid_to``. No-op changes
    are dropped.
    """
    states = towers.unionByName(changes, allowMissingColumns=True)
    effective_states = top_per_group(
        states, ["tower_id", "changed_at"], [desc("change_id")]
    )
    state = struct(*ATTRIBUTES)
    lagged = with_previous(
        effective_states, ["tower_id"], ["changed_at"], {"before": state}
    )
    changed = lagged.filter(~state.eqNullSafe(col("before")))
    versions = group_ordinal(
        changed.select(*SILVER_TOWERS.names, col("changed_at").alias("valid_from")),
        ["tower_id"],
        ["valid_from"],
    )
    end_times = versions.select(
        "tower_id",
        (col("ordinal") - 1).alias("ordinal"),
        col("valid_from").alias("valid_to"),
    )
    return versions.join(end_times, ["tower_id", "ordinal"], "left").select(
        "tower_id",
        col("ordinal").cast("int").alias("version"),
        *ATTRIBUTES,
        "valid_from",
        "valid_to"
    )


def utilisation_as_of(gold: DataFrame, changes: DataFrame) -> DataFrame:
    """Return gold utilisation alongside utilisation based on the tower's capacity at the start of each hour.

    Changes are first deduplicated to the one in effect at each hour boundary. The as-of join is then a forward fill
    over at most two rows per tower and hour, regardless of how often a tower changes.
    """
    hour = floor_to_slot(to_seconds("changed_at"), HOUR)
    effective_hour = when(
        from_seconds(hour) < col("changed_at"), hour + HOUR
    ).otherwise(hour)
    effective_changes = top_per_group(
        changes.withColumn("hour", effective_hour),
        ["tower_id", "hour"],
        _newest_first(),
    )
    # The struct distinguishes a change to a null capacity from no change.
    capacity_changes = effective_changes.select(
        "tower_id", "hour", struct("capacity_channels").alias("change")
    )
    timeline = gold.withColumn("hour", hour_start()).unionByName(
        capacity_changes, allowMissingColumns=True
    )

    tower_window = Window.partitionBy("tower_id").orderBy("hour")
    latest_change = last("change", ignorenulls=True).over(tower_window)
    capacity = coalesce(latest_change, struct("capacity_channels"))["capacity_channels"]
    hourly = timeline.withColumn("capacity_as_of", capacity).filter(
        col("change").isNull()
    )
    restated_utilisation = try_divide("peak_concurrent", "capacity_as_of").alias(
        "utilisation_as_of"
    )
    return hourly.select(
        *TOWER_HOUR,
        "peak_concurrent",
        "utilisation",
        "capacity_as_of",
        restated_utilisation
    )


def _newest_first() -> list[Column]:
    return [desc_nulls_last("changed_at"), desc("change_id")]
