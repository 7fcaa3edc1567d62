"""The incremental daily job: propagate new call files and tower changes through every stored layer.

Every step is idempotent, so an interrupted run is resumed by rerunning it.
"""

from pyspark.sql import DataFrame

from callstrata.layers.bronze import bronze_from_lines
from callstrata.layers.checks import require_count
from callstrata.operators.joins import anti_join_null_safe
from callstrata.plans import stages
from callstrata.plans.merge import merge_delivery, recover_rejected_calls
from callstrata.plans.refresh import refresh_gold
from callstrata.plans.silver_store import SilverCounts
from callstrata.plans.tables import BRONZE_TOWER_CHANGES, SILVER_TOWERS
from callstrata.schemas import CALL_LINES, CALL_TEXT
from callstrata.sources.scratch import short_lived_steps
from callstrata.sources.tables import Namespace


@short_lived_steps()
def daily_increment(
    namespace: Namespace,
    delivery_folder: str | None,
    tower_changes: DataFrame | None,
    export_folder: str,
) -> dict[str, int]:
    """Apply a delivery, tower changes or both, and overwrite the export. The result matches a full rebuild.

    The delivery is a folder of call CSV files or, if its name ends in ``.parquet``, a table of their unparsed lines.
    Returns the number of calls ``released`` from the quarantine and ``merged``, and of rows ``exported``.
    """
    released_count = (
        0
        if tower_changes is None
        else ingest_tower_changes(namespace, tower_changes).valid
    )
    namespace.recover(SILVER_TOWERS)
    towers = namespace.read_built(SILVER_TOWERS)
    merged_count = 0
    if delivery_folder:
        merged_count = merge_delivery(
            namespace, read_delivery(namespace, delivery_folder), towers
        ).valid
    refresh_gold(namespace, towers)
    return {
        "released": released_count,
        "merged": merged_count,
        "exported": stages.export_gold(namespace, export_folder),
    }


def read_delivery(namespace: Namespace, folder: str) -> DataFrame:
    """Read a delivery as bronze rows."""
    if folder.rstrip("/").endswith(".parquet"):
        return bronze_from_lines(
            namespace.spark.read.schema(CALL_LINES).parquet(folder)
        )
    return stages.read_by_header(namespace.spark, folder, CALL_TEXT)[0]


def ingest_tower_changes(
    namespace: Namespace, tower_changes: DataFrame
) -> SilverCounts:
    """Append raw change records to bronze, apply them to silver towers, and release new towers' quarantined calls."""
    namespace.require(SILVER_TOWERS)
    new_changes = anti_join_null_safe(
        tower_changes, namespace.read(BRONZE_TOWER_CHANGES), ["change_id"]
    )
    namespace.append(BRONZE_TOWER_CHANGES, new_changes)
    namespace.update(
        SILVER_TOWERS,
        lambda towers: stages.apply_bronze_tower_changes(namespace, towers),
    )
    return recover_rejected_calls(namespace, namespace.read(SILVER_TOWERS))


def replace_tower_registry(
    namespace: Namespace, bronze_towers: DataFrame
) -> SilverCounts:
    """Replace the tower register with a full snapshot, and release new towers' quarantined calls.

    A snapshot that drops a tower is rejected, since only a rebuild can remove that tower's calls from silver.
    """
    known_tower_ids = bronze_towers.select("tower_id").union(
        namespace.read(BRONZE_TOWER_CHANGES).select("tower_id")
    )
    missing_towers = anti_join_null_safe(
        namespace.read(SILVER_TOWERS), known_tower_ids, ["tower_id"]
    )
    require_count("towers missing from the register", missing_towers.count(), 0)
    stages.build_silver_towers(namespace, bronze_towers)
    return recover_rejected_calls(namespace, namespace.read(SILVER_TOWERS))
