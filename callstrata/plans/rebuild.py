"""The daily full rebuild: process landed CSV files through bronze, silver and gold to the CSV export.

Deliveries and tower changes merged or streamed between rebuilds are also reprocessed from bronze.
Each stage reads the previous stage's stored output. An interrupted run resumes at its first incomplete stage.
If the landed files or settings have changed, or the last run completed, the job starts from the beginning.
"""

import logging
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime

from pyspark.sql import SparkSession
from pyspark.sql.functions import bit_xor, lit, xxhash64

from callstrata.functions.clock import DEFAULT_ZONE
from callstrata.layers.checks import require_count
from callstrata.plans import stages
from callstrata.plans.silver_store import read_committed, recover_state
from callstrata.plans.stages import Landing
from callstrata.plans.tables import (
    BRONZE_CALLS,
    BRONZE_DELIVERIES,
    BRONZE_TOWERS,
    GOLD_TOWER_HOUR,
    SCREENED_CALLS,
    SILVER_TOWERS,
)
from callstrata.sources.csv_files import list_files
from callstrata.sources.files import ensure_folder
from callstrata.sources.tables import Namespace, ensure_namespace

log = logging.getLogger(__name__)

RowCounts = dict[str, int]


@dataclass(frozen=True)
class RebuildSettings:
    """Input and output settings for a daily rebuild.

    ``expected`` optionally holds row counts for ``bronze_towers``, ``bronze_calls``, ``silver_calls`` and
    ``gold_tower_hour``, such as a sender's control totals. The layers are always reconciled with each other.
    """

    namespace: str
    tables_folder: str
    landing_folder: str
    export_folder: str
    export_files: int | None = None
    expected: Mapping[str, int] = field(default_factory=dict)
    time_zone: str = DEFAULT_ZONE


def daily_rebuild(spark: SparkSession, settings: RebuildSettings) -> RowCounts:
    """Run or resume the job, and return the number of rows in each table and in the export."""
    namespace = ensure_namespace(
        spark, settings.namespace, settings.tables_folder, zone=settings.time_zone
    )
    landing = Landing(settings.landing_folder)
    for folder in (landing.towers, landing.calls):
        ensure_folder(spark, folder)

    run_key = {
        "settings": asdict(settings),
        "files": _fingerprint_landing_files(spark, landing),
    }
    journal = namespace.journal("daily_rebuild")
    checkpoint = journal.last()
    finished = (
        checkpoint["finished"]
        if checkpoint.get("run") == run_key
        and len(checkpoint["finished"]) < len(STAGES)
        else {}
    )
    journal.append(run=run_key, finished=finished)
    for name, stage in STAGES.items():
        if name not in finished:
            finished[name] = stage(namespace, settings)
            journal.append(run=run_key, finished=finished)
        log.info("%s: %s", name, finished[name])
    return {
        table: row_count
        for counts in finished.values()
        for table, row_count in counts.items()
    }


def _run_bronze_stage(namespace: Namespace, settings: RebuildSettings) -> RowCounts:
    landing = Landing(settings.landing_folder)
    ingested_at = lit(_resolve_ingestion_time(namespace))
    return {
        table.name: stages.ingest(
            namespace, table, folder, settings.expected.get(table.name), ingested_at
        ).size
        for table, folder in (
            (BRONZE_TOWERS, landing.towers),
            (BRONZE_CALLS, landing.calls),
        )
    }


def _resolve_ingestion_time(namespace: Namespace) -> datetime:
    """Return the current time, or the last recorded ingestion time once deliveries have been merged.

    If the time kept advancing, a later duplicate dropped in favour of a landed record would replace it on rebuild.
    """
    journal = namespace.journal("landing")
    if not (journal.last() and namespace.has(BRONZE_DELIVERIES)):
        journal.append(arrived_at=datetime.now(UTC).isoformat())
    return datetime.fromisoformat(journal.last()["arrived_at"])


def _run_silver_stage(namespace: Namespace, settings: RebuildSettings) -> RowCounts:
    tower_count = stages.build_silver_towers(namespace, namespace.read(BRONZE_TOWERS))
    records = stages.read_all_bronze_calls(namespace)
    towers = namespace.read(SILVER_TOWERS)
    counts = stages.build_silver_calls(
        namespace, records, towers, settings.expected.get("silver_calls")
    )
    stored_count = read_committed(namespace, SCREENED_CALLS).count()
    require_count(
        "silver_calls and quarantine", stored_count, counts.valid + counts.quarantined
    )
    return {
        "silver_towers": tower_count,
        "silver_calls": counts.valid,
        "silver_rejects": counts.rejects,
        "silver_quarantine": counts.quarantined,
    }


def _run_gold_stage(namespace: Namespace, settings: RebuildSettings) -> RowCounts:
    batch = recover_state(namespace).batch
    calls = read_committed(namespace)
    towers = namespace.read(SILVER_TOWERS)
    totals = stages.build_gold(
        namespace, calls, towers, settings.expected.get("gold_tower_hour"), batch
    )
    require_count("calls in gold_tower_hour", totals.total_calls or 0, calls.count())
    return {"gold_tower_hour": totals.gold_rows}


def _run_export_stage(namespace: Namespace, settings: RebuildSettings) -> RowCounts:
    row_count = stages.export_gold(
        namespace, settings.export_folder, settings.export_files
    )
    require_count("export", row_count, namespace.read(GOLD_TOWER_HOUR).count())
    return {"export": row_count}


STAGES = {
    "bronze": _run_bronze_stage,
    "silver": _run_silver_stage,
    "gold": _run_gold_stage,
    "export": _run_export_stage,
}


def _fingerprint_landing_files(spark: SparkSession, landing: Landing) -> int | None:
    """Return a hash that changes when a landed file is added, removed or replaced."""
    files = list_files(spark, landing.towers, landing.calls)
    return files.agg(bit_xor(xxhash64(*files.columns))).first()[0]
