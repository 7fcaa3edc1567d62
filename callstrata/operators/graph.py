"""Graph algorithms built on joins and aggregations. Nodes have a ``node`` column; edges have ``source`` and ``target``.

Each pass is checkpointed to a scratch table, which keeps query plans short and limits recomputation after executor
loss to one pass.
"""

from itertools import combinations_with_replacement, pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from callstrata.operators.joins import join_dimension
from callstrata.sources.scratch import (
    materialise,
    materialise_with_count,
    materialise_with_metrics,
)

STEPS_PER_PASS = 8


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a ``component`` label that two nodes share if and only if a path connects them.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into the neighbour with the
    lowest hash, which shrinks the graph by a constant fraction per pass. The number of passes is logarithmic,
    even for a long chain.
    """
    mappings = []
    edges, num_edges = materialise_with_count(_simplify_edges(edges))
    while num_edges:
        mapping = materialise(_find_merge_targets(edges, seed=len(mappings)))
        mappings.append(mapping)
        edges, num_edges = materialise_with_count(
            _simplify_edges(
                _relabel_nodes(
                    _relabel_nodes(edges, "source", mapping), "target", mapping
                )
            )
        )
    labelled = nodes.withColumn("component", col("node"))
    if not mappings:
        return labelled
    final_mapping = mappings.pop()
    for mapping in reversed(mappings):
        final_mapping = _relabel_nodes(mapping, "into", final_mapping)
    return _relabel_nodes(labelled, "component", final_mapping)


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and remove self-loops."""
    ordered = edges.select(
        least("source", "target").alias("source"),
        greatest("source", "target").alias("target"),
    )
    return ordered.filter(col("source") != col("target")).distinct()


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each non-isolated node to its merge target, ``into``: itself or a neighbour, whichever hashes lowest."""
    endpoints = ("source", "target")
    min_endpoint = least(
        *[
            struct(xxhash64(lit(seed), c).alias("hash"), col(c).alias("id"))
            for c in endpoints
        ]
    )
    candidates = edges.select(
        explode(array(*endpoints)).alias("node"), min_endpoint.alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["id"].alias("into"))


def _relabel_nodes(df: DataFrame, node_col: str, mapping: DataFrame) -> DataFrame:
    """Replace the nodes in ``node_col`` with their merge targets, leaving unmapped nodes unchanged."""
    lookup = mapping.select(col("node").alias(node_col), col("into").alias("_moved"))
    return (
        join_dimension(df, lookup, node_col)
        .withColumn(node_col, coalesce("_moved", node_col))
        .drop("_moved")
    )


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-9,
    max_passes: int = 200,
) -> DataFrame:
    """Return each ``node`` and its PageRank ``rank``, using edge ``weight``. Dangling nodes teleport uniformly.

    Solves ``score = 1 + damping * inflow(score)`` and normalises the scores to sum to 1, which accounts for
    teleportation without a global sum in every step. In this form the largest change in a step bounds the relative
    error of every score, so ``tolerance`` is a guaranteed error bound. Each pass runs a few steps and then
    extrapolates the iterates to accelerate convergence.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outflow"))
    damped_weight = damping * col("weight") / col("outflow")
    transitions = join_dimension(edges, out_weights, "source").select(
        "source", "target", damped_weight.alias("share")
    )
    self_loops = nodes.select(col("node").alias("source"), col("node").alias("target"))
    links = materialise(transitions.unionByName(self_loops, allowMissingColumns=True))

    scores = nodes.select("node", lit(1 / (1 - damping)).alias("score_0"))
    iterates = [col(f"score_{step}") for step in range(STEPS_PER_PASS + 1)]
    deltas = [current - previous for previous, current in pairwise(iterates)]
    metric_exprs = {
        "total": F.sum(iterates[-1]),
        "error": F.max(F.abs(deltas[-1])),
        "products": array(
            *[F.sum(a * b) for a, b in combinations_with_replacement(deltas, 2)]
        ),
    }
    best_error = float("inf")
    for _ in range(max_passes):
        for _ in range(STEPS_PER_PASS):
            scores = _propagate_scores(scores, links)
        scores, metrics = materialise_with_metrics(scores, **metric_exprs)
        error = metrics["error"] or 0.0
        if error <= tolerance:
            return scores.select(
                "node", (iterates[-1] / metrics["total"]).alias("rank")
            )
        estimate = (
            _extrapolate(iterates[1:], metrics["products"])
            if error < best_error / 2
            else iterates[-1]
        )
        scores = scores.select("node", estimate.alias("score_0"))
        best_error = min(error, best_error)
    raise ArithmeticError(
        f"PageRank did not reach a tolerance of {tolerance} in {max_passes} passes"
    )


def _propagate_scores(scores: DataFrame, links: DataFrame) -> DataFrame:
    """Add the next iterate as a column. Self-loops with a null ``share`` carry the previous iterates forward."""
    score_cols = scores.columns[1:]
    is_self_loop = col("share").isNull()
    inflow = coalesce(F.sum(col("share") * col(score_cols[-1])), lit(0.0))
    contributions = links.join(scores.withColumnRenamed("node", "source"), "source")
    return contributions.groupBy(col("target").alias("node")).agg(
        *[F.max(when(is_self_loop, col(name))).alias(name) for name in score_cols],
        (1 + inflow).alias(f"score_{len(score_cols)}"),
    )


def _extrapolate(iterates: list[Column], inner_products: list[float]) -> Column:
    """Apply reduced rank extrapolation: average the iterates with weights that minimise the combined residual norm."""
    gram = np.zeros((len(iterates), len(iterates)))
    gram[np.triu_indices(len(iterates))] = inner_products
    gram += np.triu(gram, 1).T
    scale = np.sqrt(np.diag(gram))
    weights = (
        np.linalg.solve(
            gram / np.outer(scale, scale) + 1e-14 * np.eye(len(scale)), 1 / scale
        )
        / scale
    )
    return sum(
        float(weight) * iterate
        for weight, iterate in zip(weights / weights.sum(), iterates, strict=True)
    )
