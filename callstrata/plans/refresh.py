"""Incremental refresh of tables derived from silver.

Each table records the last silver batch it processed in the same step that publishes its rows. Every batch is
therefore applied exactly once, and a table that is several batches behind catches up in a single refresh.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_set,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)

from callstrata.functions.rates import sum_or_zero
from callstrata.layers.checks import require_count
from callstrata.layers.gold import (
    TOWER_ATTRIBUTES,
    add_utilisation,
    join_tower_attributes,
    bucket_by_start_hour,
    gold_of_stored_calls,
    gold_tower_hour,
)
from callstrata.operators.joins import join_dimension, matching_few
from callstrata.operators.sieve import prefilter_matching
from callstrata.plans.silver_store import (
    read_changes_since,
    read_committed,
    recover_state,
)
from callstrata.plans.tables import GOLD_TOWER_HOUR
from callstrata.schemas import TOWER_HOUR
from callstrata.sources.scratch import materialise, short_lived_steps
from callstrata.sources.tables import Namespace, Table


@dataclass(frozen=True)
class ChangeSet:
    """Silver call changes not yet applied to a table, each with its ``sign``, and the start dates they affect."""

    calls: DataFrame
    dates: list[date]


@dataclass(frozen=True)
class PartitionUpdate:
    """A transformation of the rows in selected partitions. Without ``partitions``, it applies to the whole table."""

    change: Callable[[DataFrame], DataFrame]
    partitions: Column | None = None


def upsert(
    rows: DataFrame, affected_keys: DataFrame, partitions: Column | None = None
) -> PartitionUpdate:
    """Return an update replacing rows that match ``affected_keys`` with ``rows``. Keys with no new row are deleted."""

    def apply_upsert(existing: DataFrame) -> DataFrame:
        candidates, unchanged = prefilter_matching(
            existing, affected_keys, affected_keys.columns
        )
        return unchanged.unionByName(
            candidates.join(affected_keys, affected_keys.columns, "left_anti")
        ).unionByName(rows)

    return PartitionUpdate(apply_upsert, partitions)


@short_lived_steps()
def keep_current(
    namespace: Namespace,
    table: Table,
    build_table: Callable[[DataFrame], DataFrame],
    build_update: Callable[[DataFrame, ChangeSet], PartitionUpdate],
) -> None:
    """Refresh ``table`` up to the latest silver batch. Both callbacks receive all stored silver calls.

    ``build_table`` returns the full table. It is used for the initial load and after a silver rebuild.
    """
    state = recover_state(namespace)
    applied_batch = namespace.recover(table)
    if applied_batch == state.batch:
        return
    if applied_batch is None or applied_batch < state.rebuilt_in:
        namespace.overwrite(
            table,
            build_table(read_committed(namespace)).hint(
                "rebalance", *table.partition_by
            ),
            state.batch,
        )
        return
    if dates := state.dates_changed_since(applied_batch):
        update = build_update(
            read_committed(namespace),
            ChangeSet(read_changes_since(namespace, applied_batch), dates),
        )
        namespace.update(table, update.change, update.partitions, state.batch)


def refresh_counts(
    namespace: Namespace, table: Table, keys: Sequence[Column], **conditions: Column
) -> None:
    """Refresh a table of call counts for each condition, grouped by ``call_date`` and ``keys``.

    Counts are additive, so only deltas are applied and previously counted calls are not read again.
    """

    def count_calls(calls: DataFrame, weight: Column) -> DataFrame:
        counts = [
            F.sum(when(condition, weight).otherwise(0)).alias(name)
            for name, condition in conditions.items()
        ]
        return calls.groupBy("call_date", *keys).agg(*counts)

    def build_update(_: DataFrame, changes: ChangeSet) -> PartitionUpdate:
        def apply_deltas(existing: DataFrame) -> DataFrame:
            deltas = count_calls(changes.calls, col("sign"))
            group_keys = [name for name in existing.columns if name not in conditions]
            candidates, unchanged = prefilter_matching(existing, deltas, group_keys)
            updated = (
                candidates.unionByName(deltas)
                .groupBy(*group_keys)
                .agg(*[F.sum(name).alias(name) for name in conditions])
            )
            return unchanged.unionByName(updated).filter(
                sum(col(name) for name in conditions) > 0
            )

        return PartitionUpdate(apply_deltas, col("call_date").isin(changes.dates))

    keep_current(
        namespace, table, lambda calls: count_calls(calls, lit(1)), build_update
    )


def refresh_gold(namespace: Namespace, towers: DataFrame) -> None:
    """Refresh gold from silver and the ``towers`` register, then reconcile its call totals with silver.

    Peak concurrency is not additive, so each affected tower-hour is recomputed from all its calls, old and new.
    Changed tower attributes are applied to all of that tower's rows. Unaffected date partitions are not rewritten.
    """

    def build_update(calls: DataFrame, changes: ChangeSet) -> PartitionUpdate:
        date_filter = col("call_date").isin(changes.dates)
        affected_keys = materialise(
            bucket_by_start_hour(changes.calls).select(*TOWER_HOUR).distinct()
        )
        affected_calls = matching_few(
            bucket_by_start_hour(calls.filter(date_filter)), affected_keys, TOWER_HOUR
        )
        return upsert(
            gold_tower_hour(affected_calls, towers), affected_keys, date_filter
        )

    _sync_tower_attributes(namespace, towers)
    keep_current(
        namespace,
        GOLD_TOWER_HOUR,
        lambda calls: gold_of_stored_calls(calls, towers),
        build_update,
    )
    _reconcile_changed_dates(namespace)


def _sync_tower_attributes(namespace: Namespace, towers: DataFrame) -> None:
    """Rewrite gold date partitions that have stale tower attributes. Skip the scan if the register is unchanged."""
    attributes = struct(*TOWER_ATTRIBUTES)
    journal = namespace.journal("gold_register")
    fingerprint = towers.agg(
        bit_xor(xxhash64("tower_id", to_json(attributes)))
    ).first()[0]
    register_state = {
        "fingerprint": fingerprint,
        "rebuilt_in": recover_state(namespace).rebuilt_in,
    }
    if journal.last() == register_state:
        return
    if (version := namespace.recover(GOLD_TOWER_HOUR)) is not None:
        journal.append()
        current_attributes = towers.select("tower_id", attributes.alias("now"))
        joined = join_dimension(
            namespace.read(GOLD_TOWER_HOUR), current_attributes, "tower_id"
        )
        if (
            dates := joined.filter(attributes != col("now"))
            .agg(collect_set("call_date"))
            .first()[0]
        ):
            namespace.update(
                GOLD_TOWER_HOUR,
                lambda gold: add_utilisation(
                    join_tower_attributes(gold.drop(*TOWER_ATTRIBUTES), towers)
                ),
                col("call_date").isin(dates),
                version,
            )
    journal.append(**register_state)


def _reconcile_changed_dates(namespace: Namespace) -> None:
    """Require gold and silver call totals to match over the dates changed since the last reconciliation."""
    state = recover_state(namespace)
    journal = namespace.journal("gold_checks")
    reconciled_batch = journal.last().get("batch", 0)
    date_filter = col("call_date").isin(
        state.dates_changed_since(reconciled_batch)
    ) | lit(reconciled_batch < state.rebuilt_in)
    gold_call_count = (
        namespace.read(GOLD_TOWER_HOUR)
        .filter(date_filter)
        .agg(sum_or_zero("calls"))
        .first()[0]
    )
    require_count(
        f"calls in {GOLD_TOWER_HOUR.name}",
        gold_call_count,
        read_committed(namespace).filter(date_filter).count(),
    )
    journal.append(batch=state.batch)
