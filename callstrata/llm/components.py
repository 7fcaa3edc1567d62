"""Connected components over an edge list."""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from callstrata.operators.graph import connected_components
from callstrata.operators.joins import join_dimension
from callstrata.sources.scratch import keeps_only_result, materialise

BATCHES_PER_CHUNK = 50


@keeps_only_result
def smallest_reachable(edges: DataFrame, key: str) -> DataFrame:
    """Return ``key``, ``component_id`` and the ``members`` count for each id in ``edges`` (``source``, ``target``).

    The component id is the smallest id in the component. Each task first contracts its edges locally, so only
    edges between the contracted groups go through the iterative joins.
    """

    def contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, BATCHES_PER_CHUNK)):
            ids, endpoints = np.unique(
                [column.to_numpy() for column in pa.concat_batches(chunk)],
                return_inverse=True,
            )
            yield pa.record_batch(
                {"id": ids, "root": ids[local_component_labels(*endpoints, len(ids))]}
            )

    rebalanced = edges.select("source", "target").hint("rebalance", "source")
    local_roots = materialise(
        rebalanced.mapInArrow(contract_edges, "id long, root long")
    )
    nodes = materialise(local_roots.groupBy("id").agg(F.min("root").alias("node")))
    contracted_edges = (
        join_dimension(local_roots, nodes, "id")
        .select("root", "node")
        .toDF("source", "target")
    )
    labelled = materialise(connected_components(nodes, contracted_edges))
    components = labelled.groupBy("component").agg(
        F.min("id").alias("component_id"), count("*").alias("members")
    )
    return join_dimension(labelled, components, "component").select(
        col("id").alias(key), "component_id", "members"
    )


def local_component_labels(
    sources: np.ndarray, targets: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Label each node in ``range(num_nodes)`` with the smallest node in its component, using in-memory union-find."""
    parents = np.arange(num_nodes)
    while not np.array_equal(*(roots := (parents[sources], parents[targets]))):
        np.minimum.at(parents, np.maximum(*roots), np.minimum(*roots))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
    return parents


def map_to_components(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace ids in ``column`` with their component ids from ``smallest_reachable``. Unmatched ids are unchanged."""
    mapping = components.select(
        col(components.columns[0]).alias(column), col("component_id").alias("_moved")
    )
    return (
        join_dimension(df, mapping, column)
        .withColumn(column, coalesce("_moved", column))
        .drop("_moved")
    )
