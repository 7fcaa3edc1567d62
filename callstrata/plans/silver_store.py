"""Storage for the silver tables, partitioned by call date, with a batch number on every row.

A rebuild writes one batch and each merge appends another, so merges write only new data. A batch is staged next to
the tables and is committed once it is recorded in the journal; an uncommitted batch is overwritten by the next
attempt. Stored rows are rewritten only when a batch withdraws records or a partition's small files need compaction.
"""

from collections.abc import Mapping
from dataclasses import asdict, dataclass, field, replace
from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count_if, lit, to_date, when

from callstrata.layers.bronze import pack_row_hash, unpack_row_hash
from callstrata.layers.silver import explode_reject_reasons
from callstrata.plans.tables import (
    SCREENED_CALLS,
    SILVER_CALLS,
    SILVER_QUARANTINE,
    SILVER_REJECTS,
    SILVER_WITHDRAWN,
)
from callstrata.sources.tables import BATCH_COLUMN, Namespace, Table

CALL_KEY = ["call_id"]
_JOURNAL_NAME = "silver"


@dataclass(frozen=True)
class SilverState:
    """The latest batch, the latest full rebuild, and flags for operations still in progress.

    ``last_change`` maps each date changed since the rebuild to the latest batch that added or withdrew a valid call.
    """

    batch: int = 0
    rebuilt_in: int = 0
    last_change: Mapping[str, int] = field(default_factory=dict)
    publishing: bool = False
    withdrawing: bool = False
    rebuilding: bool = False

    def dates_changed_since(self, batch: int) -> list[date]:
        """Return the sorted call dates that changed after ``batch``."""
        return sorted(
            date.fromisoformat(day)
            for day, last_batch in self.last_change.items()
            if last_batch > batch
        )


@dataclass(frozen=True)
class SilverCounts:
    """The number of rows a batch added to each table, and the number of stored records it withdrew."""

    batch: int
    valid: int
    quarantined: int
    rejects: int
    withdrawn: int = 0


def recover_state(namespace: Namespace) -> SilverState:
    """Complete any pending publish or withdrawal from the latest batch and return the resulting state."""
    state = _load_state(namespace)
    if state.publishing:
        for table in (
            SCREENED_CALLS,
            SILVER_REJECTS,
            *([SILVER_WITHDRAWN] if state.withdrawing else []),
        ):
            namespace.publish(table)
        state = _save_state(namespace, replace(state, publishing=False))
    if state.withdrawing:
        _remove(namespace, state.batch)
        state = _save_state(namespace, replace(state, withdrawing=False))
    return state


def read_committed(namespace: Namespace, table: Table = SILVER_CALLS) -> DataFrame:
    """Read a silver table as of its last complete batch, even if the latest write was interrupted."""
    state = _load_state(namespace)
    if state.publishing:
        return namespace.read(table).filter(col(BATCH_COLUMN) < state.batch)
    rows = namespace.read(table).filter(col(BATCH_COLUMN) <= state.batch)
    return (
        _exclude_retracted(rows, namespace, state.batch) if state.withdrawing else rows
    )


def overwrite_silver(namespace: Namespace, screened: DataFrame) -> SilverCounts:
    """Overwrite the silver calls, quarantine and rejects tables in a single pass over the screened records."""
    previous_state = SilverState(**namespace.journal(_JOURNAL_NAME).last())
    batch = previous_state.batch + 1
    if previous_state.batch:
        _save_state(namespace, replace(previous_state, rebuilding=True))
    records, observation = _tag_and_observe_batch(_to_storage_format(screened), batch)
    total_count = namespace.overwrite(SCREENED_CALLS, records)
    reject_count = namespace.overwrite(
        SILVER_REJECTS, _build_rejects(namespace.read(SILVER_QUARANTINE), batch)
    )
    _save_state(namespace, SilverState(batch, rebuilt_in=batch))
    valid_count = observation.get["valid"]
    return SilverCounts(batch, valid_count, total_count - valid_count, reject_count)


def add_batch(
    namespace: Namespace, screened: DataFrame, superseded: DataFrame | None = None
) -> SilverCounts:
    """Append screened records as a new batch and withdraw the ``superseded`` stored records with the same call ids."""
    state = recover_state(namespace)
    batch = state.batch + 1
    # Rebalance by date: deliveries are small, so writing one file per task per date would produce tiny files.
    rebalanced = unpack_row_hash(
        pack_row_hash(_to_storage_format(screened)).hint("rebalance", "call_date")
    )
    records, observation = _tag_and_observe_batch(rebalanced, batch)
    staged_calls = namespace.prepare(SCREENED_CALLS, records)
    staged_rejects = namespace.prepare(
        SILVER_REJECTS,
        _build_rejects(staged_calls.rows.filter(~col("is_valid")), batch),
    )
    valid_count, dates, withdrawn_count = (
        observation.get["valid"],
        observation.get["dates"],
        0,
    )
    if superseded is not None:
        withdrawn = superseded.withColumns(
            {"stored_in": col(BATCH_COLUMN), BATCH_COLUMN: lit(batch)}
        ).to(SILVER_WITHDRAWN.schema)
        withdrawn, withdrawn_count = namespace.prepare(SILVER_WITHDRAWN, withdrawn)
        dates += withdrawn.agg(collect_set("call_date")).first()[0]
    last_change = {**state.last_change, **{day.isoformat(): batch for day in dates}}
    pending_state = replace(
        state,
        batch=batch,
        last_change=last_change,
        publishing=True,
        withdrawing=withdrawn_count > 0,
    )
    _save_state(namespace, pending_state)
    recover_state(namespace)
    return SilverCounts(
        batch,
        valid_count,
        staged_calls.size - valid_count,
        staged_rejects.size,
        withdrawn_count,
    )


def read_added_since(
    namespace: Namespace, batch: int, table: Table = SILVER_CALLS
) -> DataFrame:
    """Read the records added after ``batch``, pruning unchanged date partitions."""
    in_changed_dates = col("call_date").isin(
        recover_state(namespace).dates_changed_since(batch)
    )
    return read_committed(namespace, table).filter(
        (in_changed_dates | col("call_date").isNull()) & (col(BATCH_COLUMN) > batch)
    )


def read_changes_since(namespace: Namespace, batch: int) -> DataFrame:
    """Read the valid calls added (``sign`` 1) or withdrawn (``sign`` -1) after ``batch``, with their ``call_date``."""
    added = read_added_since(namespace, batch)
    was_counted = (col("stored_in") <= batch) & col("call_date").isNotNull()
    withdrawn = (
        namespace.read(SILVER_WITHDRAWN)
        .filter((col(BATCH_COLUMN) > batch) & was_counted)
        .drop("stored_in")
    )
    inserts = added.select(*withdrawn.columns).withColumn("sign", lit(1))
    return inserts.unionByName(withdrawn.withColumn("sign", lit(-1)))


def _to_storage_format(screened: DataFrame) -> DataFrame:
    """Derive ``call_date`` and null out the raw text columns, for valid records only."""
    is_valid = col("is_valid")
    raw_text = {
        name: when(~is_valid, col(name))
        for name in ("start_ts", "duration_seconds", "end_cause")
    }
    return screened.withColumns(
        {"call_date": when(is_valid, to_date("start_time")), **raw_text}
    )


def _tag_and_observe_batch(
    records: DataFrame, batch: int
) -> tuple[DataFrame, Observation]:
    """Tag records with the batch number and attach an observation of the ``valid`` count and distinct ``dates``."""
    observation = Observation()
    metrics = count_if("is_valid").alias("valid"), collect_set("call_date").alias(
        "dates"
    )
    return (
        records.withColumn(BATCH_COLUMN, lit(batch)).observe(observation, *metrics),
        observation,
    )


def _build_rejects(quarantined: DataFrame, batch: int) -> DataFrame:
    return explode_reject_reasons(quarantined).withColumn(BATCH_COLUMN, lit(batch))


def _remove(namespace: Namespace, batch: int) -> None:
    """Delete the records withdrawn by ``batch`` by rewriting the affected partitions."""
    withdrawn = namespace.read(SILVER_WITHDRAWN).filter(col(BATCH_COLUMN) == batch)
    dates, any_invalid = withdrawn.agg(
        collect_set("call_date"), F.max(col("call_date").isNull())
    ).first()

    def drop_withdrawn(rows: DataFrame) -> DataFrame:
        return _exclude_retracted(rows, namespace, batch)

    if dates:
        namespace.update(SILVER_CALLS, drop_withdrawn, col("call_date").isin(dates))
    if any_invalid:
        for table in (SILVER_QUARANTINE, SILVER_REJECTS):
            namespace.update(table, drop_withdrawn)


def _exclude_retracted(rows: DataFrame, namespace: Namespace, batch: int) -> DataFrame:
    withdrawn_ids = (
        namespace.read(SILVER_WITHDRAWN)
        .filter(col(BATCH_COLUMN) == batch)
        .select(col("call_id").alias("_gone"))
    )
    return rows.join(
        withdrawn_ids,
        col("call_id").eqNullSafe(col("_gone")) & (col(BATCH_COLUMN) < batch),
        "left_anti",
    )


def _load_state(namespace: Namespace) -> SilverState:
    state = SilverState(**namespace.journal(_JOURNAL_NAME).last())
    if state.rebuilding:
        raise RuntimeError(
            f"a rebuild of silver in {namespace.location} has not finished; run it again first"
        )
    return state


def _save_state(namespace: Namespace, state: SilverState) -> SilverState:
    namespace.journal(_JOURNAL_NAME).append(**asdict(state))
    return state
