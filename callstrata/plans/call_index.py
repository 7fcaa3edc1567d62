"""An index of all stored call ids, bucketed so that a delivery can be looked up without shuffling the history.

Each record is shuffled once, when it is indexed. The index is append-only, so an id whose record was replaced has
several entries, and the one with the earliest ingestion time is current. Duplicate entries are harmless.
"""

from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, concat, lit

from callstrata.plans.silver_store import (
    read_added_since,
    read_committed,
    recover_state,
)
from callstrata.plans.tables import SCREENED_CALLS
from callstrata.schemas import DATE, TEXT, TIMESTAMP_NTZ, schema
from callstrata.session import get_shuffle_partitions
from callstrata.sources.files import is_fragmented
from callstrata.sources.tables import Namespace, Table, direct_writes

_INDEX_ENTRY_SCHEMA = schema(id_key=TEXT, stored_at=TIMESTAMP_NTZ, stored_under=DATE)


@dataclass(frozen=True)
class _IndexState:
    """The last indexed silver batch and the index location. Compaction toggles ``side`` between two folders."""

    batch: int = 0
    buckets: int = 1
    side: int = 0

    @property
    def table(self) -> Table:
        name = f"call_index_{self.side}_in_{self.buckets}"
        return Table(
            name,
            _INDEX_ENTRY_SCHEMA,
            folder=f"call_index/{self.side}",
            bucket_by=("id_key", self.buckets),
        )


def known_ids(namespace: Namespace, records: DataFrame) -> DataFrame:
    """Return the call ids in ``records`` that are already stored, valid or not. Input call ids must be unique.

    The result has ``call_id``, the ingestion times of the new record (``arrived_at``) and the stored record
    (``stored_at``), and the call date partitions (``dates``) that may hold the stored record if it is valid.
    """
    incoming = records.select(
        _call_id_join_key(), "call_id", col("_ingested_at").alias("arrived_at")
    )
    # Use a shuffle hash join with the delivery as the build side to avoid sorting each index bucket.
    matches = _refresh_and_read_index(namespace).join(
        incoming.hint("shuffle_hash"), "id_key"
    )
    grouped = matches.groupBy("id_key", "call_id", "arrived_at")
    return grouped.agg(
        F.min("stored_at").alias("stored_at"),
        collect_set("stored_under").alias("dates"),
    ).drop("id_key")


def _refresh_and_read_index(namespace: Namespace) -> DataFrame:
    """Sync the index with silver and return it. A rebuild recreates it with one bucket per shuffle partition."""
    spark = namespace.spark
    silver_state = recover_state(namespace)
    journal = namespace.journal("call_index")
    index = _IndexState(**journal.last())

    def insert(entries: DataFrame, target: _IndexState, overwrite: bool) -> None:
        namespace.register(target.table)
        with direct_writes(spark):
            entries.write.insertInto(namespace.catalog_name(target.table), overwrite)

    if index.batch < silver_state.batch:
        needs_rebuild = index.batch < silver_state.rebuilt_in
        records = (
            read_committed(namespace, SCREENED_CALLS)
            if needs_rebuild
            else read_added_since(namespace, index.batch, SCREENED_CALLS)
        )
        index = replace(
            index,
            batch=silver_state.batch,
            buckets=get_shuffle_partitions(spark) if needs_rebuild else index.buckets,
        )
        insert(
            records.select(
                _call_id_join_key(), "_ingested_at", "call_date"
            ).repartition(index.buckets, "id_key"),
            index,
            needs_rebuild,
        )
        journal.append(**asdict(index))
    namespace.register(index.table)
    if is_fragmented(spark, namespace.path(index.table), index.buckets):
        fragmented = index
        index = replace(index, side=1 - index.side)
        insert(
            spark.table(namespace.catalog_name(fragmented.table)).distinct(),
            index,
            overwrite=True,
        )
        journal.append(**asdict(index))
        insert(namespace.read(index.table).limit(0), fragmented, overwrite=True)
    return spark.table(namespace.catalog_name(index.table))


def _call_id_join_key() -> Column:
    """Encode the call id as a non-null join key, because a null-safe join would not use the bucketing."""
    return coalesce(concat(lit("="), "call_id"), lit("")).alias("id_key")
