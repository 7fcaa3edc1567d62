"""Maintain the stored tower register from its change records."""

from pyspark.sql import DataFrame

from callstrata.layers.register import get_latest_states
from callstrata.plans.tables import CURRENT_TOWERS
from callstrata.sources.tables import Namespace

_CHANGE_COLUMN_RENAMES = {
    "change_id": "last_change_id",
    "changed_at": "last_changed_at",
}


def init_current_towers(namespace: Namespace, towers: DataFrame) -> int:
    """Overwrite ``current_towers`` with the initial silver towers, before any changes are applied."""
    return namespace.overwrite(CURRENT_TOWERS, towers.to(CURRENT_TOWERS.schema))


def apply_tower_changes(namespace: Namespace, changes: DataFrame) -> None:
    """Upsert towers from typed change records.

    Each row records the last change applied to it, so late or duplicate changes are handled safely.
    """

    def merge_changes(existing: DataFrame) -> DataFrame:
        towers = existing.withColumnsRenamed(
            {stored_name: name for name, stored_name in _CHANGE_COLUMN_RENAMES.items()}
        )
        return get_latest_states(towers, changes).withColumnsRenamed(
            _CHANGE_COLUMN_RENAMES
        )

    namespace.update(CURRENT_TOWERS, merge_changes)
