"""The stages of a full build. Each overwrites its tables and fails the run if a row count check does not pass."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, struct, when
from pyspark.sql.types import StructType

from callstrata.functions.rates import sum_or_zero
from callstrata.layers.bronze import (
    read_bronze_by_header,
    bronze_from_lines,
    filter_data_lines,
    localise_ingested_at,
)
from callstrata.layers.checks import require_count
from callstrata.layers.gold import gold_of_stored_calls, gold_tower_hour
from callstrata.layers.register import get_latest_states, typed_changes
from callstrata.layers.silver import (
    Rules,
    deduplicate_and_validate_calls,
    silver_towers,
)
from callstrata.plans import silver_store
from callstrata.plans.silver_store import SilverCounts
from callstrata.plans.tables import (
    BRONZE_CALL_FILES,
    BRONZE_CALLS,
    BRONZE_DELIVERIES,
    BRONZE_TOWER_CHANGES,
    GOLD_TOWER_HOUR,
    SILVER_TOWERS,
)
from callstrata.reports.reliability import overall_totals
from callstrata.schemas import CALL_TEXT, RUN_LINEAGE, TOWER_TEXT
from callstrata.sources.csv_files import export_csv, write_raw_csv
from callstrata.sources.headers import inspect_headers
from callstrata.sources.scratch import materialise_with_metrics, short_lived_steps
from callstrata.sources.tables import Namespace, WriteResult, Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Landing:
    """The landing folder for raw CSV files, with one subfolder per dataset. Files may be plain or gzipped."""

    folder: str

    @property
    def towers(self) -> str:
        """Path to the tower register subfolder."""
        return f"{self.folder}/towers"

    @property
    def calls(self) -> str:
        """Path to the call files subfolder."""
        return f"{self.folder}/calls"

    def land_towers(self, towers: DataFrame) -> int:
        """Overwrite the landed tower register and return the row count."""
        return write_raw_csv(towers.select(*TOWER_TEXT.names), self.towers)

    def land_calls(self, calls: DataFrame, gzip: bool = False) -> int:
        """Overwrite the landed call files and return the row count."""
        return write_raw_csv(calls.select(*CALL_TEXT.names), self.calls, gzip=gzip)


class HeaderMismatchError(RuntimeError):
    """Raised when a CSV header has missing or duplicate columns."""


def read_by_header(
    spark: SparkSession,
    folder: str,
    source_schema: StructType,
    ingested_at: Column | None = None,
    skip_refused: bool = False,
) -> tuple[DataFrame, int]:
    """Read a CSV folder using each file's own header, and return the bronze rows and the source data line count.

    An invalid header fails the run. With ``skip_refused``, the file is logged and skipped entirely instead.
    """
    files, metrics = materialise_with_metrics(
        inspect_headers(spark, folder, source_schema.names, RUN_LINEAGE.names),
        refused=count_if(~col("accepted")),
        data_lines=sum_or_zero(when(col("accepted"), col("data_lines"))),
    )
    for file in (
        files.filter(~col("accepted")).toLocalIterator() if metrics["refused"] else ()
    ):
        message = f"the header of {file.path} lacks {file.missing} and repeats {file.repeated}"
        if not skip_refused:
            raise HeaderMismatchError(
                f"{message}; files refused in all: {metrics['refused']}"
            )
        log.warning("refused a file: %s", message)
    return (
        read_bronze_by_header(spark, folder, source_schema, files, ingested_at),
        metrics["data_lines"],
    )


@short_lived_steps()
def ingest(
    namespace: Namespace,
    table: Table,
    folder: str,
    landed: int | None = None,
    ingested_at: Column | None = None,
    skip_refused: bool = False,
) -> WriteResult:
    """Overwrite a bronze table with a CSV folder read by ``read_by_header``, preserving any extra columns.

    The row count must match the number of data lines in the accepted files, and ``landed`` if given.
    """
    source_schema = StructType(
        [field for field in table.schema if field.name not in RUN_LINEAGE.names]
    )
    rows, line_count = read_by_header(
        namespace.spark, folder, source_schema, ingested_at, skip_refused
    )
    write_result = namespace.store(table.name, rows)
    for expected in (line_count, landed):
        require_count(table.name, write_result.size, expected)
    return write_result


def ingest_call_lines(namespace: Namespace, call_lines: DataFrame) -> int:
    """Overwrite ``bronze_call_files`` from raw call file lines, checking that each data line produces one row."""
    row_count = namespace.overwrite(BRONZE_CALL_FILES, bronze_from_lines(call_lines))
    require_count(
        BRONZE_CALL_FILES.name, row_count, filter_data_lines(call_lines).count()
    )
    return row_count


def read_all_bronze_calls(namespace: Namespace) -> DataFrame:
    """Union the landed call records with all later deliveries, with ingestion times in the network's time zone."""
    landed = localise_ingested_at(namespace.read(BRONZE_CALLS), namespace.zone)
    return landed.union(namespace.read(BRONZE_DELIVERIES).select(*landed.columns))


def build_silver_towers(namespace: Namespace, bronze_towers: DataFrame) -> int:
    """Overwrite ``silver_towers`` from the tower register and the change records in bronze.

    A duplicate tower id fails the run, because it would duplicate that tower's gold rows.
    """
    towers = silver_towers(bronze_towers)
    distinct_id_count, row_count = towers.agg(
        count_distinct(struct("tower_id")), count("*")
    ).first()
    require_count(f"distinct ids in {SILVER_TOWERS.name}", distinct_id_count, row_count)
    return namespace.overwrite(
        SILVER_TOWERS, apply_bronze_tower_changes(namespace, towers)
    )


def apply_bronze_tower_changes(namespace: Namespace, towers: DataFrame) -> DataFrame:
    """Apply any bronze change records to the typed towers and return each tower's latest state."""
    if not namespace.has(BRONZE_TOWER_CHANGES):
        return towers
    return get_latest_states(
        towers, typed_changes(namespace.read(BRONZE_TOWER_CHANGES))
    )


@short_lived_steps()
def build_silver_calls(
    namespace: Namespace,
    bronze_calls: DataFrame,
    towers: DataFrame,
    expected: int | None = None,
    rules: Rules | None = None,
) -> SilverCounts:
    """Overwrite ``silver_calls``, its rejects and its quarantine. The valid count must match ``expected`` if given."""
    records = localise_ingested_at(bronze_calls, namespace.zone)
    counts = silver_store.overwrite_silver(
        namespace, deduplicate_and_validate_calls(records, towers, rules)
    )
    require_count("silver_calls", counts.valid, expected)
    return counts


def build_gold(
    namespace: Namespace,
    calls: DataFrame,
    towers: DataFrame,
    expected: int | None = None,
    silver_batch: int | None = None,
) -> Row:
    """Overwrite ``gold_tower_hour``, check the ``expected`` row count if given, and return its ``overall_totals``.

    If ``calls`` is the silver table as of ``silver_batch``, later refreshes apply only subsequent batches.
    """
    build_fn = gold_tower_hour if silver_batch is None else gold_of_stored_calls
    gold = build_fn(calls, towers).hint("rebalance", "call_date")
    require_count(
        GOLD_TOWER_HOUR.name,
        namespace.overwrite(GOLD_TOWER_HOUR, gold, silver_batch),
        expected,
    )
    totals = overall_totals(namespace.read(GOLD_TOWER_HOUR)).first()
    log.info(
        "gold: %s calls, %s drops (%s%%)",
        totals.total_calls,
        totals.total_drops,
        totals.overall_drop_rate,
    )
    return totals


def export_gold(namespace: Namespace, folder: str, files: int | None = None) -> int:
    """Export the gold table as CSV, overwriting ``folder``, and return the row count.

    Set ``files`` only if the consumer needs a fixed file count: each file is written by a single task.
    """
    row_count = export_csv(namespace.read(GOLD_TOWER_HOUR), folder, files)
    log.info("exported %s gold rows to %s", row_count, folder)
    return row_count
