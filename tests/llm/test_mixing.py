"""Tests for source mixing: token targets, sampling, and packed blocks checked against their source documents."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from callstrata.llm.draws import permute, shard_counts
from callstrata.llm.mixing import MixConfig, mix_blocks, plan_mix, source_targets
from callstrata.llm.queries import rotating_weights, source_mix
from tests.llm.support import with_conflicting_columns
from tests.support import make_df, collect_sorted_rows

SOURCE_DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
RECIPE = MixConfig(rotating_weights, block_tokens=16, blocks_per_shard=10)


@pytest.fixture(scope="module")
def docs(spark):
    """Build documents whose tokens have the form ``doc_id:position``, so each can be traced to its origin."""
    rng = random.Random(0)
    sources = ["big"] * 60 + ["Z"] * 20 + ["tiny"] + [None] * 20
    texts = [
        " \n".join(f"{doc_id}:{n}" for n in range(rng.randrange(3, 50)))
        for doc_id in range(len(sources))
    ]
    return make_df(
        spark,
        zip(range(len(sources)), texts, sources, strict=True),
        SOURCE_DOCUMENTS_SCHEMA,
    )


def test_source_targets_redistribute_excess_from_capped_sources():
    assert source_targets([1, 10, 89], [3, 1, 1], 100, 3) == [3, 30, 67]
    assert source_targets([0, 50, 50], [1, 1, 0], 1000, 3) == [0, 150, 0]


@given(st.integers(1, 3000), st.integers(0, 2**64 - 1))
def test_permute_returns_each_index_exactly_once(size, key):
    assert sorted(
        permute(np.arange(size), np.full(size, size), np.full(size, key, np.uint64))
    ) == list(range(size))


def test_shard_counts_are_proportional_sum_to_quotas_and_compute_independently():
    quotas = np.array([30_000, 0, 10_000, 7])
    _, offsets, counts = map(
        np.array, zip(*shard_counts(quotas, 100, range(10**6), 1), strict=True)
    )
    assert (counts.sum(axis=0) == quotas).all() and (
        offsets == counts.cumsum(axis=0) - counts
    ).all()
    assert (
        counts.sum(axis=1).tolist() == [100] * 400 + [7]
        and 3 < counts[:-1, 0].std() < 9
    )
    ((_, _, single_shard_counts),) = shard_counts(quotas, 100, range(123, 124), 1)
    assert (single_shard_counts == counts[123]).all()
    assert (
        next(shard_counts(quotas * 10**7, 100, range(10**9, 10**9 + 1), 1))[2].sum()
        == 100
    )


def test_block_contents_match_mix_plan(docs):
    plan = plan_mix(docs, RECIPE).collect()
    blocks = mix_blocks(with_conflicting_columns(docs), RECIPE).collect()
    token_counts = Counter(token for block in blocks for token in block.text.split())
    tokens_by_source = Counter()
    repeats_by_source = defaultdict(set)
    for row in plan:
        doc_token_counts = [
            token_counts[f"{row.doc_id}:{position}"] for position in range(row.size)
        ]
        assert sum(doc_token_counts) == row.taken
        tokens_by_source[row.source] += row.taken
        repeats_by_source[row.source].update(doc_token_counts)
    assert tokens_by_source == {row.source: round(row.target) for row in plan}
    assert (
        abs(tokens_by_source["big"] - 2 * tokens_by_source["Z"]) <= 1
        and tokens_by_source["Z"] == tokens_by_source[None]
    )
    assert repeats_by_source == {"big": {0, 1}, "Z": {1, 2}, "tiny": {3}, None: {1, 2}}

    assert sorted((block.shard, block.slot) for block in blocks) == [
        divmod(n, 10) for n in range(len(blocks))
    ]
    assert sum(block.n_tokens != 16 for block in blocks) <= 1 + 2 + 3 + 2
    for block in blocks:
        segments = [
            [tuple(map(int, token.split(":"))) for token in line.split(" ")]
            for line in block.text.split("\n")
        ]
        assert [segment[0][0] for segment in segments] == block.doc_ids and sum(
            map(len, segments)
        ) == block.n_tokens
        assert all(
            segment == [(segment[0][0], segment[0][1] + n) for n in range(len(segment))]
            for segment in segments
        )


def test_each_shard_is_in_one_partition_sorted_by_slot(docs):
    rows = (
        mix_blocks(docs, RECIPE)
        .selectExpr("spark_partition_id() AS task", "shard", "slot")
        .collect()
    )
    assert rows == sorted(rows) and all(
        partition_id == shard % 8 for partition_id, shard, _ in rows
    )


def test_mix_depends_on_seed_but_not_partitioning(docs):
    def collect_mix_plan(df, seed):
        config = MixConfig({"big": 1}, total_tokens=500, block_tokens=8, seed=seed)
        return collect_sorted_rows(plan_mix(df, config), "doc_id", "taken")

    assert (
        collect_mix_plan(docs, 1)
        == collect_mix_plan(docs.repartition(5), 1)
        != collect_mix_plan(docs, 2)
    )


def test_token_counts_for_edge_case_rows(spark):
    rows = [
        (1, None, "a"),
        (2, " \t", "a"),
        (3, "x\u00a0y z", "b"),
        (3, "x\u00a0y z", "b"),
        (None, "lost", "b"),
    ]
    plan_df = plan_mix(
        make_df(spark, [*rows, (4, "w " * 300_000, "b")], SOURCE_DOCUMENTS_SCHEMA),
        MixConfig(rotating_weights),
    )
    assert collect_sorted_rows(
        plan_df, "doc_id", "size", "source_size", "target", "taken"
    ) == [
        (1, 0, 0, 0, 0),
        (2, 0, 0, 0, 0),
        (3, 2, 300_002, 300_002, 2),
        (4, 300_000, 300_002, 300_002, 300_000),
    ]
    assert mix_blocks(make_df(spark, [], SOURCE_DOCUMENTS_SCHEMA), RECIPE).count() == 0


def test_rejects_too_many_sources(docs):
    with pytest.raises(ValueError, match="more than 3 sources"):
        plan_mix(docs, MixConfig({}, max_sources=3))


def test_sample_sources_meet_token_targets(spark, small_sample):
    mix_pdf = source_mix(spark, small_sample).toPandas()
    source_totals = mix_pdf.groupby("source").agg({"taken": "sum", "target": "first"})
    assert (source_totals.taken - source_totals.target).abs().max() <= 0.5 and (
        mix_pdf.taken <= 3 * mix_pdf["size"]
    ).all()
    assert source_totals.target.sum() == pytest.approx(mix_pdf["size"].sum())
