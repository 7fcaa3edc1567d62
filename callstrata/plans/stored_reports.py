"""Reports bound to a deployment's stored tables. This is the intended entry point for routine reporting."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from callstrata.layers import register
from callstrata.layers.silver import silver_towers
from callstrata.models import anomalies, clusters, forecasts, rates, root_causes
from callstrata.plans import tables
from callstrata.plans.dashboard import explore_scope
from callstrata.plans.silver_store import read_committed
from callstrata.plans.stages import read_all_bronze_calls
from callstrata.reports import (
    capacity,
    dashboard,
    estimates,
    load,
    mobility,
    quality,
    reliability,
    subscribers,
    trends,
)
from callstrata.reports.dashboard import FilterSelection
from callstrata.sources.tables import Namespace


@dataclass(frozen=True)
class StoredLayers:
    """Accessors for a namespace's layers. Reading an unbuilt layer raises instead of producing an empty report."""

    namespace: Namespace

    @property
    def records(self) -> DataFrame:
        """All bronze call records, in the call feed schema."""
        self.namespace.require(tables.SILVER_CALLS)
        lineage_renames = {"_source_file": "source_file", "_ingested_at": "ingested_at"}
        return read_all_bronze_calls(self.namespace).withColumnsRenamed(lineage_renames)

    @property
    def towers(self) -> DataFrame:
        """The silver towers table."""
        return self.namespace.read_built(tables.SILVER_TOWERS)

    @property
    def tower_states(self) -> tuple[DataFrame, DataFrame]:
        """The landed tower register and its change records, both with typed columns."""
        changes = register.typed_changes(
            self.namespace.read(tables.BRONZE_TOWER_CHANGES)
        )
        return silver_towers(self.namespace.read_built(tables.BRONZE_TOWERS)), changes

    @property
    def calls(self) -> DataFrame:
        """The committed silver calls."""
        self.namespace.require(tables.SILVER_CALLS)
        return read_committed(self.namespace)

    @property
    def gold(self) -> DataFrame:
        """The gold table."""
        return self.namespace.read_built(tables.GOLD_TOWER_HOUR)

    def store_reach_sketches(self) -> DataFrame:
        """Overwrite the daily subscriber sketch table and return its rows."""
        return self.namespace.store(
            "daily_reach_sketches", estimates.daily_reach_sketches(self.calls)
        ).rows


def _make_scoped_report(
    report: Callable[[DataFrame], DataFrame],
) -> Callable[[StoredLayers, FilterSelection, FilterSelection], DataFrame]:
    return lambda layers, cities, towers: report(
        dashboard.filter_scope(layers.gold, cities, towers)
    )


# Reports that accept city and tower filters.
SCOPED_REPORTS: dict[
    str, Callable[[StoredLayers, FilterSelection, FilterSelection], DataFrame]
] = {
    "explore_scope": lambda layers, cities, towers: explore_scope(
        layers.namespace, cities, towers
    ),
    "list_towers": lambda layers, cities, _: dashboard.list_towers(layers.gold, cities),
    "filter_choices": lambda layers, cities, _: dashboard.list_filter_options(
        layers.gold, cities
    ),
    "filter_scope": _make_scoped_report(lambda scope: scope),
    "gold_preview": _make_scoped_report(dashboard.preview),
    "scope_kpis": _make_scoped_report(dashboard.scope_kpis),
    "top_towers": _make_scoped_report(dashboard.top_towers),
    "rate_by_tower": _make_scoped_report(dashboard.rate_by_tower),
    "rate_by_hour": _make_scoped_report(dashboard.rate_by_hour),
}

STORED_REPORTS: dict[str, Callable[[StoredLayers], DataFrame]] = {
    "overall_totals": lambda layers: reliability.overall_totals(layers.gold),
    "worst_hour": lambda layers: reliability.worst_hour(layers.gold),
    "watchlist": lambda layers: reliability.watchlist(layers.gold),
    "rate_by_concurrency": lambda layers: reliability.rate_by_concurrency(layers.gold),
    "rate_by_tower_hour": lambda layers: reliability.rate_by_tower_hour(layers.gold),
    "rate_by_tower_day": lambda layers: reliability.rate_by_tower_day(layers.gold),
    "rate_by_hour_band": lambda layers: reliability.rate_by_hour_band(layers.gold),
    "area_rollup": lambda layers: reliability.area_rollup(layers.gold),
    "data_coverage": lambda layers: dashboard.data_coverage(layers.gold),
    "list_cities": lambda layers: dashboard.list_cities(layers.gold),
    "upsert_towers": lambda layers: register.get_latest_states(*layers.tower_states),
    "tower_history": lambda layers: register.build_tower_history(*layers.tower_states),
    "capacity_change_effect": lambda layers: capacity.capacity_change_effect(
        layers.calls, register.build_tower_history(*layers.tower_states)
    ),
    "tower_hour_grid": lambda layers: trends.tower_hour_grid(
        layers.gold, layers.towers
    ),
    "silent_periods": lambda layers: trends.silent_periods(layers.gold, layers.towers),
    "rolling_drop_rate": lambda layers: trends.rolling_drop_rate(layers.gold),
    "watchlist_streaks": lambda layers: trends.watchlist_streaks(layers.gold),
    "drop_spike_hours": lambda layers: trends.drop_spike_hours(layers.gold),
    "load_drop_correlation": lambda layers: trends.load_drop_correlation(layers.gold),
    "concurrency_timeline": lambda layers: load.concurrency_timeline(layers.calls),
    "carryover_peak": lambda layers: load.carryover_peak(layers.calls),
    "carried_traffic": lambda layers: load.carried_traffic(layers.calls, layers.towers),
    "channel_sizing": lambda layers: load.channel_sizing(layers.calls, layers.towers),
    "congestion_episodes": lambda layers: load.congestion_episodes(
        layers.calls, layers.towers
    ),
    "rate_by_load_at_start": lambda layers: load.rate_by_load_at_start(
        layers.calls, layers.towers
    ),
    "network_peak_by_day": lambda layers: load.network_peak_by_day(layers.calls),
    "busiest_sixty_minutes": lambda layers: load.busiest_sixty_minutes(layers.calls),
    "redials_after_drop": lambda layers: subscribers.redials_after_drop(layers.calls),
    "worst_served_subscribers": lambda layers: subscribers.worst_served_subscribers(
        layers.calls, layers.towers
    ),
    "tower_moves": lambda layers: mobility.tower_moves(layers.calls),
    "tower_zones": lambda layers: mobility.tower_zones(layers.calls, layers.towers),
    "tower_importance": lambda layers: mobility.tower_importance(
        mobility.tower_moves(layers.calls),
        layers.towers,
        reliability.watchlist(layers.gold),
    ),
    "duplicate_audit": lambda layers: quality.duplicate_audit(layers.records),
    "call_sequence_gaps": lambda layers: quality.sequence_gaps(layers.records),
    "approx_subscriber_reach": lambda layers: estimates.subscriber_reach(
        layers.store_reach_sketches(), layers.towers
    ),
    "cause_mix": lambda layers: quality.end_cause_breakdown(layers.calls),
    "gold_restatements": lambda layers: quality.gold_restatements(layers.calls),
    "approx_duration_quantiles": lambda layers: estimates.duration_quantiles(
        layers.calls
    ),
    "approx_delivery_delay": lambda layers: estimates.delivery_delay(layers.calls),
    "hour_adjusted_drop_rate": lambda layers: rates.hour_adjusted_drop_rate(
        layers.gold
    ),
    "load_drop_curve": lambda layers: rates.load_drop_curve(layers.gold),
    "next_day_breach_forecast": lambda layers: forecasts.next_day_breach_forecast(
        layers.gold
    ),
    "traffic_forecast": lambda layers: forecasts.traffic_forecast(
        layers.gold, layers.towers
    ),
    "tower_profile_clusters": lambda layers: clusters.tower_profile_clusters(
        layers.gold
    ),
    "unusual_tower_days": lambda layers: anomalies.score_tower_day_anomalies(
        layers.calls
    ),
    "drop_root_causes": lambda layers: root_causes.drop_root_causes(
        layers.calls, layers.towers
    ),
}
