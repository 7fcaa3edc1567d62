"""Tests for the generic operators against brute-force Python reference implementations."""

import random
from itertools import groupby, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from callstrata.operators.dedupe import dedupe_first
from callstrata.operators.graph import connected_components, page_rank
from callstrata.operators.grid import expand_counts
from callstrata.operators.intervals import load_curve, peak_concurrency
from callstrata.operators.joins import (
    join_dimension,
    semi_join_null_safe,
    anti_join_null_safe,
)
from tests.support import assert_same_rows, make_df, collect_sorted_rows

HOUR_BOUNDARY_SECONDS = st.sampled_from([0, 1, 1800, 3599, 3600, 3601, 7199, 7200])
INTERVALS = st.lists(
    st.tuples(st.sampled_from("ab"), HOUR_BOUNDARY_SECONDS, HOUR_BOUNDARY_SECONDS),
    min_size=8,
    max_size=40,
)


@given(INTERVALS)
@settings(max_examples=8, deadline=None, derandomize=True, database=None)
def test_sweep_line_concurrency_matches_brute_force(spark, generated_intervals):
    intervals = [
        (key, start - 3600, start - 3600 + duration)
        for key, start, duration in generated_intervals
    ]
    intervals_df = make_df(spark, intervals, "key string, start long, end long")

    def count_active(key, ts):
        return sum(
            start <= ts < end
            for interval_key, start, end in intervals
            if interval_key == key
        )

    expected_peaks = {
        key: max(count_active(key, start) for _, start, _ in intervals)
        for key, _, _ in intervals
    }
    assert (
        dict(peak_concurrency(intervals_df, ["key"], "start", "end").collect())
        == expected_peaks
    )

    event_points = {
        (key, ts)
        for key, start, end in intervals
        for ts in (start, end, *range(start - start % -3600, end, 3600))
    }
    curve_df = load_curve(intervals_df, ["key"], col("start"), col("end"))
    assert collect_sorted_rows(curve_df, "key", "at", "open", "delta") == [
        (
            key,
            ts,
            count_active(key, ts),
            count_active(key, ts) - count_active(key, ts - 1),
        )
        for key, ts in sorted(event_points)
    ]


def test_dedupe_keeps_first_row_per_key(spark):
    rows = [("hot", position) for position in range(500, 0, -1)] + [
        (None, 2),
        (None, 1),
        ("", 3),
        ("once", 9),
        ("hot", 1),
    ]
    deduplicated_df = dedupe_first(
        make_df(spark, rows, "key string, place int"), ["key"], ["place"]
    )
    assert collect_sorted_rows(deduplicated_df) == [
        (None, 1),
        ("", 3),
        ("hot", 1),
        ("once", 9),
    ]


@pytest.fixture
def grouped(spark, as_if_large):
    """Return sorted rows with a null key, a hot key and several small groups, plus a randomly ordered DataFrame of them."""
    group_sizes = {None: 30, "a": 1, "hot": 400, "y": 2, "z": 70}
    rows = [
        (key, position) for key, size in group_sizes.items() for position in range(size)
    ]
    return rows, make_df(
        spark, random.Random(1).sample(rows, len(rows)), "key string, place int"
    )


def test_counts_expand_in_chunks_and_zero_or_null_counts_are_dropped(spark):
    counts_df = make_df(
        spark,
        [("many", 25), ("even", 10), ("none", 0), ("unknown", None)],
        "key string, size long",
    )
    expanded_df = expand_counts(counts_df, "size", "k", rows_per_chunk=10)
    assert collect_sorted_rows(expanded_df, "key", "k") == [
        ("even", k + 1) for k in range(10)
    ] + [("many", k + 1) for k in range(25)]


def test_null_keys_match_in_semi_and_anti_joins_but_not_in_dimension_join(spark):
    fact_df = make_df(spark, [(None,), ("",), ("a",), ("b",)], "key string")
    dimension_df = make_df(spark, [(None, 0), ("a", 1)], "key string, value int")
    assert collect_sorted_rows(join_dimension(fact_df, dimension_df, "key")) == [
        (None, None),
        ("", None),
        ("a", 1),
        ("b", None),
    ]
    assert collect_sorted_rows(semi_join_null_safe(fact_df, dimension_df, ["key"])) == [
        (None,),
        ("a",),
    ]
    assert collect_sorted_rows(anti_join_null_safe(fact_df, dimension_df, ["key"])) == [
        ("",),
        ("b",),
    ]


def test_connected_components_finds_long_chain_star_and_isolated_nodes(spark):
    chain = list(range(150))
    star = list(range(200, 260))
    edges = [*pairwise(chain), *((leaf, 200) for leaf in star), (300, 300), (1, 0)]
    nodes_df = make_df(
        spark, [(node,) for node in [*chain, *star, 300, 301]], "node int"
    )
    actual = collect_sorted_rows(
        connected_components(nodes_df, make_df(spark, edges, "source int, target int")),
        "component",
        "node",
    )
    components = [
        [node for _, node in rows]
        for _, rows in groupby(actual, key=lambda row: row[0])
    ]
    assert sorted(components) == [chain, star, [300], [301]]


@pytest.mark.parametrize(
    "edges",
    [
        [],
        [(0, 1, 1), (1, 2, 1)],
        [(0, 1, 1), (1, 0, 1), (2, 0, 1)],
        [(node, (node + 1) % 25, 5) for node in range(25)]
        + [(node, node * 7 % 29, node % 3 + 1) for node in range(1, 28)],
    ],
    ids=["no edges", "dead end", "cycle", "ring with shortcuts"],
)
def test_page_rank_matches_stationary_distribution(spark, edges):
    num_nodes = 30
    weights = np.zeros((num_nodes, num_nodes))
    for source, target, weight in edges:
        weights[source, target] += weight
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = (
        0.85 * weights / weights.sum(axis=1, keepdims=True) + 0.15 / num_nodes
    )
    nodes_df = spark.range(num_nodes).toDF("node")
    ranks_df = page_rank(
        nodes_df,
        make_df(spark, edges, "source long, target long, weight long"),
        tolerance=1e-10,
    )
    assert_same_rows(
        collect_sorted_rows(ranks_df),
        enumerate(np.linalg.matrix_power(transition_matrix, 512)[0].tolist()),
    )
