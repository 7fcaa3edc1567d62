"""Warehouse publishing: typed, atomic loads of staged CSV files, and the reports built on them.

Each load writes one batch to the target table and one to the load log, which records the status of every file seen.
A load is committed once it is recorded in the journal. An uncommitted load is overwritten by the next one, so no
file is lost or loaded twice.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, when
from pyspark.sql.types import StructType

from callstrata.functions.rates import sum_or_zero
from callstrata.layers.checks import require_count
from callstrata.operators.joins import anti_join_null_safe
from callstrata.plans.tables import WAREHOUSE_TOWER_HOUR
from callstrata.reports.reliability import (
    overall_totals,
    rate_by_concurrency,
    watchlist,
    worst_hour,
)
from callstrata.schemas import GOLD, INT, LONG, TEXT, schema
from callstrata.sources.csv_files import export_csv, list_files
from callstrata.sources.scratch import (
    materialise,
    materialise_with_metrics,
    short_lived_steps,
)
from callstrata.sources.staged import (
    is_loadable,
    build_load_report,
    filter_loaded_lines,
    parse_lines,
    read_staged_lines,
)
from callstrata.sources.tables import BATCH_COLUMN, Namespace, Table, ensure_namespace

log = logging.getLogger(__name__)

MAX_FILES_IN_MESSAGE = 20
LOAD_REPORT_SCHEMA = schema(
    upload_id=LONG,
    file_name=TEXT,
    status=TEXT,
    data_lines=LONG,
    bad_lines=LONG,
    first_bad_line=LONG,
)


class LoadAbortedError(RuntimeError):
    """Raised when a staged file contains a malformed line and ``abort_all`` is set."""


@dataclass(frozen=True)
class LoadCounts:
    """The number of files loaded, rows loaded and files aborted in one load."""

    files: int = 0
    rows: int = 0
    aborted_files: int = 0


def validate_staged_files(
    lines: DataFrame, record_schema: StructType, once_per_name: bool
) -> tuple[DataFrame, DataFrame, LoadCounts]:
    """Parse staged lines once and return the lines of valid files, the per-file load report and its totals."""
    parsed = materialise(parse_lines(lines, record_schema))
    is_loaded = col("status") == "loaded"
    report, metrics = materialise_with_metrics(
        build_load_report(parsed, once_per_name),
        files=count_if(is_loaded),
        rows=sum_or_zero(when(is_loaded, col("data_lines"))),
        aborted_files=count_if(col("status") == "aborted"),
    )
    return filter_loaded_lines(parsed, report), report, LoadCounts(**metrics)


def format_abort_message(report: DataFrame, counts: LoadCounts) -> str:
    """Format a message listing the first aborted files and the first malformed line number in each."""
    examples = (
        report.filter(col("status") == "aborted")
        .orderBy("upload_id", "file_name")
        .take(MAX_FILES_IN_MESSAGE)
    )
    file_details = ", ".join(
        f"{file.file_name} (line {file.first_bad_line})" for file in examples
    )
    return (
        f"bad lines in {counts.aborted_files} staged files, among them {file_details}"
    )


class StagedFileLoader:
    """Loads staged files into a table whose schema is the files' columns, in order, followed by ``batch_no``."""

    def __init__(self, namespace: Namespace, table: Table = WAREHOUSE_TOWER_HOUR):
        self._namespace = namespace
        self._table = table
        self._fields = StructType(
            [field for field in table.schema if field.name != BATCH_COLUMN]
        )
        self._log = Table(
            f"{table.name}_load_log",
            schema(LOAD_REPORT_SCHEMA, batch_no=INT),
            (BATCH_COLUMN,),
        )
        self._journal = namespace.journal(f"{table.name}_loads")

    def recreate(self) -> None:
        """Truncate the table and reset its load history."""
        self._journal.append(batch=0)
        self._namespace.recreate(self._table)
        self._namespace.recreate(self._log)

    def rows(self) -> DataFrame:
        """Return the rows of all committed loads."""
        return self._committed(self._table).drop(BATCH_COLUMN)

    def history(self) -> DataFrame:
        """Return every file processed by a committed load, with its status and first malformed line number."""
        return self._committed(self._log)

    @short_lived_steps()
    def load_lines(
        self, lines: DataFrame, once_per_name: bool = True, abort_all: bool = False
    ) -> LoadCounts:
        """Load the staged lines that belong to valid files.

        With ``once_per_name``, file names that were already loaded are skipped; an aborted upload does not count
        as loaded. With ``abort_all``, any invalid file raises ``LoadAbortedError`` before anything is written.
        """
        new_lines = self._not_loaded(lines) if once_per_name else lines
        valid_lines, report, counts = validate_staged_files(
            new_lines, self._fields, once_per_name
        )
        if counts.aborted_files:
            if abort_all:
                raise LoadAbortedError(format_abort_message(report, counts))
            log.warning(
                "%s; %s lists them all",
                format_abort_message(report, counts),
                self._log.name,
            )

        batch = self._last_batch() + 1
        written_count = self._namespace.write_batch(
            self._table, valid_lines.select("record.*"), batch
        )
        require_count(
            f"rows loaded into {self._table.name}", written_count, counts.rows
        )
        self._namespace.write_batch(self._log, report, batch)
        self._journal.append(batch=batch)
        return counts

    @short_lived_steps()
    def load_folder(self, folder: str, abort_all: bool = False) -> LoadCounts:
        """Load the files in a staging folder that have not been loaded yet.

        Only new file paths are collected to the driver, as in any file scan. Previously loaded files are not opened.
        """
        spark = self._namespace.spark
        new_files = self._not_loaded(list_files(spark, folder).filter(is_loadable()))
        paths = [file.path for file in new_files.select("path").collect()]
        return (
            self.load_lines(read_staged_lines(spark, paths), abort_all=abort_all)
            if paths
            else LoadCounts()
        )

    def _not_loaded(self, files: DataFrame) -> DataFrame:
        return anti_join_null_safe(
            files, self.history().filter(col("status") == "loaded"), ["file_name"]
        )

    def _committed(self, table: Table) -> DataFrame:
        return self._namespace.read(table).filter(
            col(BATCH_COLUMN) <= self._last_batch()
        )

    def _last_batch(self) -> int:
        return self._journal.last().get("batch", 0)


def publish(
    spark: SparkSession,
    gold: DataFrame,
    namespace: str,
    tables_folder: str,
    staging_folder: str,
) -> DataFrame:
    """Export gold, load it into a fresh warehouse table and write the four standard reports to the same namespace.

    Returns one row of control totals. ``second_load_rows`` comes from rerunning the load, and shows that loading
    is idempotent.
    """
    warehouse = ensure_namespace(spark, namespace, tables_folder)
    exported_count = export_csv(gold.select(*GOLD.names), staging_folder)
    loader = StagedFileLoader(warehouse)
    loader.recreate()
    require_count(
        WAREHOUSE_TOWER_HOUR.name,
        loader.load_folder(staging_folder, abort_all=True).rows,
        exported_count,
    )
    second_load = loader.load_folder(staging_folder, abort_all=True)

    loaded = loader.rows()
    totals, _ = warehouse.store("overall_totals", overall_totals(loaded))
    row_counts = {
        "worst_hour_rows": warehouse.store("worst_hour", worst_hour(loaded)).size,
        "watchlist_rows": warehouse.store("watchlist", watchlist(loaded)).size,
        "concurrency_rows": warehouse.store(
            "rate_by_concurrency", rate_by_concurrency(loaded)
        ).size,
        "second_load_rows": second_load.rows,
    }
    return totals.drop("drop_rate").withColumns(
        {name: lit(count).cast("long") for name, count in row_counts.items()}
    )
