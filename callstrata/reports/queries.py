"""Entry points that run each report from a directory of input feeds, deriving the required layers on demand.

Reports that need neither peak concurrency nor utilisation read ``Network.traffic``, which skips the sweep-line pass.
A layer that a report reads more than once is materialised first, like a stored table.
"""

from pyspark.sql import DataFrame, SparkSession

from callstrata.layers.gold import hourly_traffic
from callstrata.layers.network import Network
from callstrata.layers.register import build_tower_history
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
from callstrata.schemas import CALL_TEXT, TOWER_HOUR
from callstrata.sources.scratch import materialise

# Default filter selection for the scoped reports.
FOCUS_CITIES = ("Arvenmoor", "Belquay")
FOCUS_TOWERS = ("BS000001", "BS000003", "BS000006", "BS000008", "BS000012")


def worst_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tower's hour of day with the highest drop rate, along with its overall rate."""
    return reliability.worst_hour(Network(spark, data_dir).traffic)


def watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return towers with a drop rate above 5% on more than ten days."""
    return reliability.watchlist(Network(spark, data_dir).traffic)


def rate_by_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the drop rate by hourly peak concurrency."""
    return reliability.rate_by_concurrency(Network(spark, data_dir).gold)


def overall_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the network-wide gold row count, total calls, total drops and drop rate."""
    return reliability.overall_totals(Network(spark, data_dir).traffic)


def rate_by_tower_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the drop rate per tower and hour of day."""
    return reliability.rate_by_tower_hour(Network(spark, data_dir).traffic)


def rate_by_tower_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the drop rate per tower and date, flagging rates above 5%."""
    return reliability.rate_by_tower_day(Network(spark, data_dir).traffic)


def rate_by_hour_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return traffic and drop rate for large and small towers in quiet, shoulder and peak hours."""
    return reliability.rate_by_hour_band(Network(spark, data_dir).traffic)


def area_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate calls, drops and utilisation at district, city and network level."""
    return reliability.area_rollup(Network(spark, data_dir).gold)


def scope_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard KPIs across all named cities."""
    return dashboard.scope_kpis(dashboard.filter_scope(Network(spark, data_dir).gold))


def rate_by_tower(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tower's overall drop rate across all named cities."""
    return dashboard.rate_by_tower(
        dashboard.filter_scope(Network(spark, data_dir).traffic)
    )


def top_towers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twelve towers with the highest drop rate across all named cities."""
    return dashboard.top_towers(
        dashboard.filter_scope(Network(spark, data_dir).traffic)
    )


def rate_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the drop rate by hour of day across all named cities."""
    return dashboard.rate_by_hour(
        dashboard.filter_scope(Network(spark, data_dir).traffic)
    )


def data_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the date range, towers and rows covered by gold."""
    return dashboard.data_coverage(Network(spark, data_dir).traffic)


def list_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the options for the dashboard's city filter."""
    return dashboard.list_cities(Network(spark, data_dir).traffic)


def list_towers(
    spark: SparkSession, data_dir: str, cities: FilterSelection = None
) -> DataFrame:
    """List the options for the dashboard's tower filter."""
    return dashboard.list_towers(Network(spark, data_dir).traffic, cities)


def filter_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every (city, tower) pair available in the dashboard filters."""
    return dashboard.list_filter_options(Network(spark, data_dir).traffic)


def filter_scope(
    spark: SparkSession,
    data_dir: str,
    cities: FilterSelection = FOCUS_CITIES,
    towers: FilterSelection = FOCUS_TOWERS,
) -> DataFrame:
    """Filter gold to the selected cities and towers."""
    return dashboard.filter_scope(Network(spark, data_dir).gold, cities, towers)


def gold_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 500 gold rows across all named cities."""
    return dashboard.preview(dashboard.filter_scope(Network(spark, data_dir).gold))


def tower_hour_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Densify gold to every tower, date and hour, filling missing rows with zeros."""
    network = Network(spark, data_dir)
    gold = materialise(
        network.gold.select(*TOWER_HOUR, "calls", "dropped_calls", "peak_concurrent")
    )
    return trends.tower_hour_grid(gold, network.towers)


def silent_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of six or more consecutive hours in which a tower had no call starts."""
    network = Network(spark, data_dir)
    return trends.silent_periods(
        materialise(network.traffic.select(*TOWER_HOUR, "calls")), network.towers
    )


def rolling_drop_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tower's rolling seven-day drop rate, along with the rate for the previous seven days."""
    return trends.rolling_drop_rate(Network(spark, data_dir).traffic)


def watchlist_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of three or more days on which a tower's drop rate exceeded 5%."""
    traffic = Network(spark, data_dir).traffic
    return trends.watchlist_streaks(
        materialise(traffic.select(*TOWER_HOUR, "calls", "dropped_calls"))
    )


def drop_spike_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tower-hours with anomalously high drop counts relative to the tower's other hours."""
    return trends.drop_spike_hours(Network(spark, data_dir).traffic)


def load_drop_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation between load and drop rate for each tower."""
    return trends.load_drop_correlation(Network(spark, data_dir).gold)


def concurrency_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tower's concurrent call count as a step function over the whole period."""
    return load.concurrency_timeline(Network(spark, data_dir).calls)


def carryover_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tower-hour's peak concurrency with and without calls carried over from earlier hours."""
    return load.carryover_peak(Network(spark, data_dir).calls)


def carried_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return carried traffic in erlangs per tower and clock hour."""
    network = Network(spark, data_dir)
    return load.carried_traffic(network.calls, network.towers)


def channel_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the channels each tower needs for at most 2% blocking in its peak hour."""
    network = Network(spark, data_dir)
    return load.channel_sizing(network.calls, network.towers)


def congestion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the intervals in which a tower was at or above capacity."""
    network = Network(spark, data_dir)
    return load.congestion_episodes(network.calls, network.towers)


def rate_by_load_at_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the drop rate by tower capacity and concurrent load at call start."""
    network = Network(spark, data_dir)
    return load.rate_by_load_at_start(network.calls, network.towers)


def network_peak_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the network-wide peak concurrency for each date."""
    return load.network_peak_by_day(Network(spark, data_dir).calls)


def busiest_sixty_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each tower's busiest 60-minute span, which need not align with a clock hour."""
    return load.busiest_sixty_minutes(Network(spark, data_dir).calls)


def redials_after_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tower's redial rate and average time to redial after a drop."""
    return subscribers.redials_after_drop(Network(spark, data_dir).calls)


def worst_served_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten subscribers with the most drops in each city."""
    network = Network(spark, data_dir)
    return subscribers.worst_served_subscribers(network.calls, network.towers)


def tower_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count subscriber moves between each pair of towers."""
    return mobility.tower_moves(Network(spark, data_dir).calls)


def tower_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group towers linked by frequent subscriber moves into service zones, with each zone's drop rate."""
    network = Network(spark, data_dir)
    return mobility.tower_zones(_materialise_tower_visits(network), network.towers)


def tower_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tower's PageRank in the mobility graph and its watchlist flag."""
    network = Network(spark, data_dir)
    calls = _materialise_tower_visits(network)
    watchlist_towers = reliability.watchlist(hourly_traffic(calls))
    return mobility.tower_importance(
        mobility.tower_moves(calls), network.towers, watchlist_towers
    )


def raw_call_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw call field: null count, distinct count, space-padded rows and mode."""
    return quality.field_profile(
        Network(spark, data_dir).feed("raw_calls").select(*CALL_TEXT.names)
    )


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate call ids and whether their records conflict."""
    return quality.duplicate_audit(Network(spark, data_dir).feed("raw_calls"))


def delivery_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each source file's records by deduplication and validation outcome."""
    network = Network(spark, data_dir)
    return quality.delivery_quality(network.bronze_calls, network.screened)


def unknown_towers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tower ids that send calls but are missing from the register."""
    network = Network(spark, data_dir)
    return quality.unknown_towers(network.screened, network.towers)


def cause_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count calls by end cause per date, radio technology and direction."""
    return quality.end_cause_breakdown(Network(spark, data_dir).calls)


def gold_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tower-days changed by late-arriving records after the morning run published them."""
    return quality.gold_restatements(Network(spark, data_dir).calls)


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate call duration percentiles per tower, separately for dropped and other calls."""
    return estimates.duration_quantiles(Network(spark, data_dir).calls)


def approx_delivery_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ingestion delay percentiles for each call date."""
    return estimates.delivery_delay(Network(spark, data_dir).calls)


def approx_heavy_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter subscribers, such as autodiallers, that each account for 0.2% or more of the feed."""
    return estimates.heavy_hitter_subscribers(
        Network(spark, data_dir).feed("raw_calls")
    )


def _materialise_tower_visits(network: Network) -> DataFrame:
    columns = [
        "call_id",
        "subscriber_id",
        "tower_id",
        "start_time",
        "duration_int",
        "is_dropped",
    ]
    return materialise(network.calls.select(*columns))


def call_sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each collector's missing sequence numbers, with the surrounding source files for redelivery requests."""
    return quality.sequence_gaps(Network(spark, data_dir).feed("raw_calls"))


def capacity_change_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a tower's drop rate around each capacity change with the rest of the network over the same period."""
    network = Network(spark, data_dir)
    return capacity.capacity_change_effect(
        network.calls, build_tower_history(network.towers, network.tower_changes)
    )
