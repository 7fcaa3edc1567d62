"""Dashboard refresh from the stored gold table."""

from pyspark.sql import DataFrame

from callstrata.plans.tables import GOLD_TOWER_HOUR
from callstrata.reports.dashboard import (
    FilterSelection,
    build_explorer_panels,
    filter_scope,
    build_panels,
    summarise,
)
from callstrata.sources.scratch import keeps_only_result, materialise
from callstrata.sources.tables import Namespace


def refresh_dashboard(
    namespace: Namespace, cities: FilterSelection = None, towers: FilterSelection = None
) -> DataFrame:
    """Build all panels for the selected cities and towers.

    The panels share one materialised scan of gold, so they are mutually consistent and unaffected by later changes.
    """
    return build_panels(
        materialise(
            summarise(
                filter_scope(namespace.read_built(GOLD_TOWER_HOUR), cities, towers)
            )
        )
    )


@keeps_only_result
def explore_scope(
    namespace: Namespace, cities: FilterSelection = None, towers: FilterSelection = None
) -> DataFrame:
    """Return the tower options and preview for the selected cities and towers, from one listing of the gold files."""
    return build_explorer_panels(namespace.read_built(GOLD_TOWER_HOUR), cities, towers)
