"""Storage for tables as directories of Parquet files, registered in the catalog for SQL access.

The directories are the source of truth, so a new session with an empty catalog resumes from the stored state.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import coalesce, col, concat, concat_ws, count, lit
from pyspark.sql.types import StructType

from callstrata.functions import named
from callstrata.functions.clock import DEFAULT_ZONE
from callstrata.session import small_splits
from callstrata.sources.files import (
    Journal,
    ensure_folder,
    exists,
    is_fragmented,
    move_data_files,
    list_partition_folders,
)
from callstrata.sources.scratch import create_scratch_folder

BATCH_COLUMN = "batch_no"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Zstandard halves the size of the hex row hashes, which Snappy does not compress; higher levels add no benefit.
# Small row groups limit memory use per open file and keep files splittable for readers.
FILE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.writer.version": "v2",
    "parquet.block.size": str(2**24),
}
MAX_OPEN_FILES = 32

_MAX_OPEN_FILES_KEY = "spark.sql.maxConcurrentOutputFileWriters"
# Per session: the number of active writes and the config value to restore after the last one.
_active_writes: dict[SparkSession, tuple[int, str]] = {}
_active_writes_lock = Lock()


@dataclass(frozen=True)
class Table:
    """A table's schema and storage layout. ``folder`` defaults to the table name.

    ``parts`` are child tables stored as partitions of this one. They are registered in the catalog instead of the
    parent and populated by a single write. ``bucket_by`` is a (column, bucket count) pair; bucketed tables are
    accessed through the catalog.
    """

    name: str
    schema: StructType
    partition_by: tuple[str, ...] = ()
    folder: str | None = None
    parts: tuple["Table", ...] = ()
    bucket_by: tuple[str, int] | None = None


class WriteResult(NamedTuple):
    """The written rows, read back from storage, and their count."""

    rows: DataFrame
    size: int


@dataclass(frozen=True)
class Namespace:
    """The tables of one deployment. ``zone`` is the network's time zone. Only one job at a time may write."""

    spark: SparkSession
    name: str
    location: str
    file_format: str = "parquet"
    zone: str = DEFAULT_ZONE

    def path(self, table: Table) -> str:
        """Return the table's storage path."""
        return f"{self.location}/{table.folder or table.name}"

    def catalog_name(self, table: Table) -> str:
        """Return the table's qualified name in the catalog."""
        return f"{self.name}.{table.name}"

    def journal(self, name: str) -> Journal:
        """Return the journal that tracks the progress of a job or table."""
        return Journal(self.spark, f"{self.location}/journals/{name}")

    def has(self, table: Table) -> bool:
        """Return whether the table exists in storage."""
        return exists(self.spark, self.path(table))

    def read(self, table: Table) -> DataFrame:
        """Read the table in schema column order, or return an empty DataFrame if it does not exist."""
        return (
            self._load(table, self.path(table))
            if self.has(table)
            else self._no_rows(table)
        )

    def require(self, table: Table) -> None:
        """Raise ``FileNotFoundError`` if the table does not exist in storage."""
        if not self.has(table):
            raise FileNotFoundError(
                f"{table.name} has not been built in {self.location}"
            )

    def read_built(self, table: Table) -> DataFrame:
        """Read a required table, raising ``FileNotFoundError`` if it does not exist."""
        self.require(table)
        return self.read(table)

    def overwrite(
        self, table: Table, rows: DataFrame, version: int | None = None
    ) -> int:
        """Overwrite the whole table and return the number of rows written."""
        for target in (table, *table.parts):
            self._forget(target)
        rows, observation = _observe_row_count(rows)
        writer = self._writer(
            rows.select(*map(named, table.schema.names)), table.partition_by
        )
        with direct_writes(rows.sparkSession):
            if table.parts:
                writer.save(self.path(table))
                for part in table.parts:
                    self.register(part)
            else:
                writer.saveAsTable(self.catalog_name(table), path=self.path(table))
                self.spark.catalog.refreshTable(self.catalog_name(table))
        if version is not None:
            self.journal(table.name).append(version=version)
        return observation.get["rows"]

    def store(self, name: str, rows: DataFrame) -> WriteResult:
        """Create or overwrite an unpartitioned table using the schema of ``rows``."""
        table = Table(name, rows.schema)
        row_count = self.overwrite(table, rows)
        return WriteResult(self.read(table), row_count)

    def recreate(self, table: Table) -> None:
        """Replace the table with an empty one that has the declared schema."""
        self.overwrite(table, self._no_rows(table))

    def write_batch(self, table: Table, rows: DataFrame, batch_no: int) -> int:
        """Overwrite one ``batch_no`` partition with ``rows`` and return the number of rows written."""
        rows, observation = _observe_row_count(
            rows.select(*[name for name in table.schema.names if name != BATCH_COLUMN])
        )
        self._save(rows, (), f"{self.path(table)}/{BATCH_COLUMN}={batch_no}")
        self.register(table, [f"{BATCH_COLUMN}={batch_no}"])
        return observation.get["rows"]

    def append(self, table: Table, rows: DataFrame) -> None:
        """Append rows to a table. This is not atomic: an interruption can leave a partial write."""
        self.recover(table)
        self.prepare(table, rows)
        self.publish(table)

    def prepare(self, table: Table, rows: DataFrame) -> WriteResult:
        """Stage rows for ``publish`` to append, replacing any previously staged additions."""
        rows, observation = _observe_row_count(rows.select(*table.schema.names))
        self._save(rows, table.partition_by, self._additions_path(table))
        return WriteResult(
            self._load(table, self._additions_path(table)), observation.get["rows"]
        )

    def publish(self, table: Table) -> None:
        """Move staged additions into the table and compact any partitions that become fragmented.

        Only the affected partitions are inspected. If interrupted, call it again to complete the operation.
        """
        for part in table.parts or [table]:
            version = self.recover(part)
            additions_path = self._additions_path(part)
            folders = list_partition_folders(
                self.spark, additions_path, len(part.partition_by)
            )
            for folder in folders:
                move_data_files(
                    self.spark,
                    f"{additions_path}/{folder}",
                    f"{self.path(part)}/{folder}",
                )
            self.register(part, folders)
            if fragmented := [
                folder
                for folder in folders
                if is_fragmented(self.spark, f"{self.path(part)}/{folder}")
            ]:
                self.update(
                    part,
                    lambda rows: rows,
                    _partition_path(part).isin(fragmented),
                    version,
                )

    def update(
        self,
        table: Table,
        transform: Callable[[DataFrame], DataFrame],
        partition_filter: Column | None = None,
        version: int | None = None,
    ) -> None:
        """Rewrite the selected partitions by applying ``transform``, leaving other partitions untouched.

        ``partition_filter`` is a predicate on the partition columns, which the new rows must also satisfy. The new
        rows are staged before any existing file is modified, so that ``recover`` can complete an interrupted
        update.
        """
        self.recover(table)
        existing_df = (
            self.read(table)
            if partition_filter is None
            else self.read(table).filter(partition_filter)
        )
        updated_df = (
            transform(existing_df)
            .select(*table.schema.names)
            .hint("rebalance", *table.partition_by)
        )
        self._save(updated_df, table.partition_by, self._staging_path(table))
        self.journal(table.name).append(
            version=version, replacing=_collect_partition_paths(table, existing_df)
        )
        self.recover(table)

    def recover(self, table: Table) -> int | None:
        """Commit any pending staged update and return the version recorded by the last write."""
        journal = self.journal(table.name)
        state = journal.last()
        if "replacing" in state:
            staging_path = self._staging_path(table)
            self._save(
                self._load(table, staging_path),
                table.partition_by,
                self.path(table),
                "dynamic",
            )
            for folder in state["replacing"]:
                if not exists(self.spark, f"{staging_path}/{folder}"):
                    empty_df = self._no_rows(table).drop(*table.partition_by)
                    self._save(empty_df, (), f"{self.path(table)}/{folder}")
            self.register(
                table,
                list_partition_folders(
                    self.spark, staging_path, len(table.partition_by)
                ),
            )
            journal.append(version=state["version"])
        return state.get("version")

    def register(self, table: Table, written: Sequence[str] | None = None) -> None:
        """Create the table's catalog entry if needed and sync it with storage.

        If the table is already registered, pass the changed partition folders as ``written`` to avoid a full listing.
        """
        name = self.catalog_name(table)
        is_registered = self.spark.catalog.tableExists(name)
        ensure_folder(self.spark, self.path(table))
        if not is_registered:
            partitioning = (
                f"PARTITIONED BY ({', '.join(table.partition_by)})"
                if table.partition_by
                else ""
            )
            bucketing = (
                "CLUSTERED BY ({}) INTO {} BUCKETS".format(*table.bucket_by)
                if table.bucket_by
                else ""
            )
            options = ", ".join(
                f"'{key}' '{value}'" for key, value in FILE_OPTIONS.items()
            )
            self.spark.sql(
                f"CREATE TABLE IDENTIFIER(:name) ({table.schema.toDDL()}) "
                f"USING {self.file_format} OPTIONS ({options}) {partitioning} {bucketing} LOCATION :path",
                args={"name": name, "path": self.path(table)},
            )
        if table.partition_by and (written is None or not is_registered):
            self.spark.sql(
                "REPAIR TABLE IDENTIFIER(:name) SYNC PARTITIONS", args={"name": name}
            )
        elif table.partition_by and written:
            partition_clauses = " ".join(map(_partition_clause, written))
            self.spark.sql(
                f"ALTER TABLE IDENTIFIER(:name) ADD IF NOT EXISTS {partition_clauses}",
                args={"name": name},
            )
        self.spark.catalog.refreshTable(name)

    def _forget(self, table: Table) -> None:
        """Clear the table's version and any pending update from the journal before a full overwrite."""
        journal = self.journal(table.name)
        if journal.last():
            journal.append()

    def _additions_path(self, table: Table) -> str:
        return f"{self.location}/additions/{table.folder or table.name}"

    def _staging_path(self, table: Table) -> str:
        return f"{self.location}/updates/{table.name}"

    def _no_rows(self, table: Table) -> DataFrame:
        null_columns = [
            lit(None).cast(field.dataType).alias(field.name) for field in table.schema
        ]
        return self.spark.range(0).select(*null_columns).limit(0)

    def _load(self, table: Table, path: str) -> DataFrame:
        return self.spark.read.load(path, self.file_format, table.schema).select(
            *map(named, table.schema.names)
        )

    def _writer(
        self, rows: DataFrame, partition_by: tuple[str, ...], mode: str = "static"
    ) -> DataFrameWriter:
        writer = (
            rows.write.format(self.file_format)
            .mode("overwrite")
            .option("partitionOverwriteMode", mode)
        )
        return writer.options(**FILE_OPTIONS).partitionBy(*partition_by)

    def _save(
        self,
        rows: DataFrame,
        partition_by: tuple[str, ...],
        path: str,
        mode: str = "static",
    ) -> None:
        with direct_writes(rows.sparkSession):
            self._writer(rows, partition_by, mode).save(path)


@contextmanager
def direct_writes(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable small input splits and concurrent output writers, so partitioned writes can skip the sort.

    A task falls back to sorting by partition only when it reaches ``MAX_OPEN_FILES`` partitions. A write planned
    without a sort fails if the config is restored before it runs, so overlapping contexts are reference counted and
    only the last to exit restores it.
    """
    with _active_writes_lock:
        active_count, original_value = _active_writes.get(
            spark, (0, spark.conf.get(_MAX_OPEN_FILES_KEY))
        )
        spark.conf.set(_MAX_OPEN_FILES_KEY, str(MAX_OPEN_FILES))
        _active_writes[spark] = active_count + 1, original_value
    try:
        with small_splits(spark):
            yield
    finally:
        with _active_writes_lock:
            active_count, original_value = _active_writes.pop(spark)
            if active_count > 1:
                _active_writes[spark] = active_count - 1, original_value
            else:
                spark.conf.set(_MAX_OPEN_FILES_KEY, original_value)


def ensure_namespace(
    spark: SparkSession,
    name: str,
    location: str,
    file_format: str = "parquet",
    zone: str = DEFAULT_ZONE,
) -> Namespace:
    """Create the catalog namespace and its directory if they do not exist."""
    location = ensure_folder(spark, location)
    spark.sql(
        "CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(:name) LOCATION :path",
        args={"name": name, "path": location},
    )
    return Namespace(spark, name, location, file_format, zone)


def create_scratch_namespace(spark: SparkSession) -> Namespace:
    """Create a temporary namespace for tables that do not need to outlive the application."""
    return ensure_namespace(
        spark, f"callstrata_{uuid4().hex[:12]}", create_scratch_folder(spark, "tables")
    )


def _observe_row_count(rows: DataFrame) -> tuple[DataFrame, Observation]:
    observation = Observation()
    return rows.observe(observation, count("*").alias("rows")), observation


def _partition_path(table: Table) -> Column:
    """Return each row's partition path relative to the table root. Partition values must be dates, numbers or null."""
    values = {
        name: coalesce(col(name).cast("string"), lit(_NULL_PARTITION))
        for name in table.partition_by
    }
    return concat_ws(
        "/", *[concat(lit(f"{name}="), value) for name, value in values.items()]
    )


def _collect_partition_paths(table: Table, rows: DataFrame) -> list[str]:
    return (
        [row[0] for row in rows.select(_partition_path(table)).distinct().collect()]
        if table.partition_by
        else []
    )


def _partition_clause(folder: str) -> str:
    values = ["{} = '{}'".format(*segment.split("=")) for segment in folder.split("/")]
    return f"PARTITION ({', '.join(values)})".replace(f"'{_NULL_PARTITION}'", "NULL")
