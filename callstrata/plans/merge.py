"""Incremental updates to the silver tables that produce the same result as a full rebuild."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    count_if,
    explode,
    lit,
    struct,
)

from callstrata.layers.bronze import localise_ingested_at
from callstrata.layers.silver import (
    DEDUPE_ORDER,
    UNKNOWN_TOWER,
    Rules,
    validate_calls,
    deduplicate_and_validate_calls,
)
from callstrata.operators.joins import (
    join_null_safe,
    semi_join_null_safe,
    anti_join_null_safe,
)
from callstrata.plans.call_index import known_ids
from callstrata.plans.silver_store import (
    CALL_KEY,
    SilverCounts,
    add_batch,
    read_committed,
    overwrite_silver,
    recover_state,
)
from callstrata.plans.tables import BRONZE_DELIVERIES, SCREENED_CALLS, SILVER_QUARANTINE
from callstrata.sources.scratch import (
    materialise,
    materialise_with_metrics,
    short_lived_steps,
)
from callstrata.sources.tables import FILE_OPTIONS, Namespace


@short_lived_steps()
def merge_delivery(
    namespace: Namespace,
    bronze_calls: DataFrame,
    towers: DataFrame,
    rules: Rules | None = None,
) -> SilverCounts:
    """Append a delivery to bronze and merge it into the silver calls, rejects and quarantine.

    A record with an existing call id replaces the stored one, valid or not, only if it sorts first in
    ``DEDUPE_ORDER``. The merge is therefore idempotent and independent of delivery order.
    """
    is_initial_load = recover_state(namespace).batch == 0
    records = localise_ingested_at(bronze_calls, namespace.zone).withColumn(
        "kept_on", lit(date.today())
    )
    delivery = namespace.prepare(BRONZE_DELIVERIES, records)
    if is_initial_load:
        namespace.publish(BRONZE_DELIVERIES)
        return overwrite_silver(
            namespace,
            deduplicate_and_validate_calls(
                namespace.read(BRONZE_DELIVERIES), towers, rules
            ),
        )
    incoming = materialise(
        deduplicate_and_validate_calls(delivery.rows, towers, rules), FILE_OPTIONS
    )
    namespace.publish(BRONZE_DELIVERIES)

    # Ingestion time resolves most key conflicts. Read stored records only for the rest, pruned to their dates.
    is_unresolved = col("arrived_at") <= col("stored_at")
    conflicts, metrics = materialise_with_metrics(
        known_ids(namespace, incoming), undecided=count_if(is_unresolved)
    )
    if not metrics["undecided"]:
        return add_batch(namespace, anti_join_null_safe(incoming, conflicts, CALL_KEY))

    dates = (
        conflicts.filter(is_unresolved)
        .select(explode("dates"))
        .agg(collect_set("col"))
        .first()[0]
    )
    existing = read_committed(namespace, SCREENED_CALLS).filter(
        col("call_date").isin(dates) | ~col("is_valid")
    )
    candidates = semi_join_null_safe(
        incoming, conflicts.filter(is_unresolved), CALL_KEY
    )
    matched = join_null_safe(
        existing,
        candidates.select("call_id", struct(*DEDUPE_ORDER).alias("challenge")),
        CALL_KEY,
    )
    superseded = materialise(
        matched.filter(col("challenge") < struct(*DEDUPE_ORDER)).drop("challenge")
    )
    skipped_ids = anti_join_null_safe(conflicts, superseded, CALL_KEY)
    return add_batch(
        namespace, anti_join_null_safe(incoming, skipped_ids, CALL_KEY), superseded
    )


@short_lived_steps()
def recover_rejected_calls(
    namespace: Namespace, towers: DataFrame, rules: Rules | None = None
) -> SilverCounts:
    """Revalidate calls rejected for an unknown tower that is now in ``towers``.

    Calls that pass all other rules move into silver with their original lineage. The rest stay quarantined, without
    the obsolete reject reason. Only the quarantine is read.
    """
    recover_state(namespace)
    unknown_tower_calls = read_committed(namespace, SILVER_QUARANTINE).filter(
        array_contains("reasons", UNKNOWN_TOWER)
    )
    calls_to_revalidate = materialise(
        unknown_tower_calls.join(towers, "tower_id", "left_semi")
    )
    return add_batch(
        namespace,
        validate_calls(calls_to_revalidate, towers, rules),
        calls_to_revalidate,
    )
