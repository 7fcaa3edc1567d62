"""A full-history warehouse table with one row per tower-hour, maintained by upserting staged lines.

Each row records its source line and is replaced only by a line with higher precedence: the gold export outranks any
upload, then upload id and line number decide. Loads are therefore idempotent and order-independent, and an
interrupted load can simply be rerun.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    desc,
    lit,
    unix_millis,
    when,
)

from callstrata.operators.dedupe import dedupe_first
from callstrata.operators.joins import anti_join_null_safe
from callstrata.operators.sieve import prefilter_duplicates
from callstrata.plans.stages import export_gold
from callstrata.plans.warehouse import (
    LOAD_REPORT_SCHEMA,
    LoadCounts,
    format_abort_message,
    validate_staged_files,
)
from callstrata.schemas import BOOLEAN, GOLD, LONG, TEXT, TOWER_HOUR, schema
from callstrata.sources.csv_files import list_files
from callstrata.sources.files import ensure_folder
from callstrata.sources.scratch import short_lived_steps
from callstrata.sources.staged import FILE_KEY, is_loadable, read_staged_lines
from callstrata.sources.tables import Namespace, Table

log = logging.getLogger(__name__)

_HISTORY_SCHEMA = schema(
    GOLD, is_export=BOOLEAN, upload_id=LONG, file_name=TEXT, line_no=LONG
)
HISTORY = Table("warehouse_history", _HISTORY_SCHEMA, ("call_date",))
QUARANTINE = Table("warehouse_history_quarantine", _HISTORY_SCHEMA)
LOAD_LOG = Table("warehouse_history_load_log", LOAD_REPORT_SCHEMA)


def sync_warehouse(namespace: Namespace, staging_folder: str) -> dict[str, LoadCounts]:
    """Merge new uploads from a staging folder, then export gold to its ``export`` subfolder and merge the export."""
    upload_counts = merge_folder(
        namespace, ensure_folder(namespace.spark, staging_folder)
    )
    export_gold(namespace, f"{staging_folder}/export")
    return {
        "uploads": upload_counts,
        "export": merge_folder(namespace, f"{staging_folder}/export", is_export=True),
    }


def tower_hours(namespace: Namespace) -> DataFrame:
    """Return the gold columns of every tower-hour with its source ``upload_id`` (null for rows from the export)."""
    upload_id = when(~col("is_export"), col("upload_id"))
    return namespace.read(HISTORY).select(*GOLD.names, upload_id.alias("upload_id"))


@short_lived_steps()
def merge_folder(
    namespace: Namespace, folder: str, is_export: bool = False
) -> LoadCounts:
    """Merge a folder's files, skipping those already in the load log with the same name and modification time."""
    files = list_files(namespace.spark, folder).filter(is_loadable())
    files = files.withColumn("upload_id", unix_millis("modificationTime"))
    paths = [
        file.path
        for file in anti_join_null_safe(files, namespace.read(LOAD_LOG), FILE_KEY)
        .select("path")
        .collect()
    ]
    return (
        merge_lines(namespace, read_staged_lines(namespace.spark, paths), is_export)
        if paths
        else LoadCounts()
    )


@short_lived_steps()
def merge_lines(
    namespace: Namespace, lines: DataFrame, is_export: bool = False
) -> LoadCounts:
    """Upsert the lines of valid files, rewriting only affected date partitions. Rows with a null key are quarantined."""
    namespace.register(HISTORY, written=())
    valid_lines, report, counts = validate_staged_files(
        lines, GOLD, once_per_name=False
    )
    if counts.aborted_files:
        log.warning(
            "%s; %s lists them all", format_abort_message(report, counts), LOAD_LOG.name
        )
    rows = valid_lines.select(
        "record.*", lit(is_export).alias("is_export"), *FILE_KEY, "line_no"
    )
    has_key = (
        col("tower_id").isNotNull()
        & col("call_date").isNotNull()
        & col("hour_of_day").isNotNull()
    )
    dates, null_key_count = rows.agg(
        collect_set(when(has_key, col("call_date"))), count_if(~has_key)
    ).first()

    def upsert(existing: DataFrame) -> DataFrame:
        precedence_order = [
            desc(name) for name in ("is_export", "upload_id", "line_no", "file_name")
        ]
        duplicate_candidates, unique_rows = prefilter_duplicates(
            existing.unionByName(rows.filter(has_key)), TOWER_HOUR
        )
        return unique_rows.unionByName(
            dedupe_first(duplicate_candidates, TOWER_HOUR, precedence_order)
        )

    if dates:
        namespace.update(HISTORY, upsert, col("call_date").isin(dates))
    if null_key_count:
        namespace.append(
            QUARANTINE,
            anti_join_null_safe(
                rows.filter(~has_key),
                namespace.read(QUARANTINE),
                [*FILE_KEY, "line_no"],
            ),
        )
    namespace.append(
        LOAD_LOG, anti_join_null_safe(report, namespace.read(LOAD_LOG), FILE_KEY)
    )
    return counts
