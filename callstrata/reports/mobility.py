"""Tower mobility graph reports, inferred from subscribers whose consecutive calls use different towers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    least,
    lit,
    try_divide,
)

from callstrata.functions.rates import drop_indicator, sum_or_zero
from callstrata.operators.graph import connected_components, page_rank
from callstrata.operators.joins import join_dimension
from callstrata.operators.ordinals import with_previous
from callstrata.reports.subscribers import filter_with_subscriber_id
from callstrata.sources.scratch import materialise

MIN_LINK_PERCENT = 10


def tower_moves(calls: DataFrame) -> DataFrame:
    """Count ``moves``, distinct ``subscribers`` and moves following a drop for each ordered pair of towers."""
    visits = filter_with_subscriber_id(calls).select(
        "subscriber_id", "start_time", "call_id", "tower_id", "is_dropped"
    )
    lag_cols = {"from_tower": "tower_id", "after_drop": "is_dropped"}
    transitions = with_previous(
        visits, ["subscriber_id"], ["start_time", "call_id"], lag_cols
    )
    return (
        transitions.filter(col("from_tower") != col("tower_id"))
        .groupBy("from_tower", col("tower_id").alias("to_tower"))
        .agg(
            count("*").alias("moves"),
            count_distinct("subscriber_id").alias("subscribers"),
            sum_or_zero("after_drop").alias("moves_after_drop"),
        )
    )


def strong_links(moves: DataFrame, min_percent: int = MIN_LINK_PERCENT) -> DataFrame:
    """Return the undirected edges that account for at least ``min_percent`` of each endpoint tower's total moves."""
    endpoints = least("from_tower", "to_tower").alias("source"), greatest(
        "from_tower", "to_tower"
    ).alias("target")
    edges = materialise(moves.groupBy(*endpoints).agg(F.sum("moves").alias("traffic")))
    endpoint_traffic = edges.select(
        explode(array("source", "target")).alias("tower"), "traffic"
    )
    totals = endpoint_traffic.groupBy("tower").agg(F.sum("traffic").alias("total"))
    for endpoint in ("source", "target"):
        edges = join_dimension(
            edges, totals.withColumnRenamed("tower", endpoint), endpoint, "inner"
        )
        edges = edges.filter(100 * col("traffic") >= min_percent * col("total")).drop(
            "total"
        )
    return edges


def tower_zones(calls: DataFrame, towers: DataFrame) -> DataFrame:
    """Return each tower's zone (connected component of strong links, keyed by lowest tower id) and its metrics."""
    nodes = towers.select(col("tower_id").alias("node"))
    components = materialise(
        connected_components(nodes, strong_links(tower_moves(calls)))
    )
    components = components.withColumnRenamed("node", "tower_id")
    traffic = calls.groupBy("tower_id").agg(
        count("*").alias("calls"), F.sum(drop_indicator()).alias("drops")
    )
    zones = (
        components.join(traffic, "tower_id", "left")
        .groupBy("component")
        .agg(
            F.min("tower_id").alias("zone_id"),
            count("*").alias("zone_towers"),
            sum_or_zero("calls").alias("zone_calls"),
            sum_or_zero("drops").alias("zone_drops"),
        )
        .withColumn("zone_drop_rate", try_divide("zone_drops", "zone_calls"))
    )
    return join_dimension(components, zones, "component").drop("component")


def tower_importance(
    moves: DataFrame, towers: DataFrame, watchlist: DataFrame
) -> DataFrame:
    """Return each tower's PageRank in the mobility graph and its watchlist flag, for prioritising repairs."""
    nodes = towers.select(col("tower_id").alias("node"))
    edges = materialise(moves.select("from_tower", "to_tower", "moves")).toDF(
        "source", "target", "weight"
    )
    watchlist_flags = watchlist.select("tower_id", lit(True).alias("on_watchlist"))
    ranks = page_rank(nodes, edges).toDF("tower_id", "importance")
    return ranks.join(watchlist_flags, "tower_id", "left").fillna(
        {"on_watchlist": False}
    )
