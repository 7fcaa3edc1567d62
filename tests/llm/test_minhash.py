"""Tests for MinHash near-duplicate grouping, checked against brute-force Jaccard similarity."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from callstrata.llm.corpus import read_table
from callstrata.llm.minhash import Banding, drop_near_duplicates, near_duplicate_groups
from callstrata.llm.queries import near_duplicates
from callstrata.llm.shingles import pairs_across_components
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    make_documents_df,
    generate_random_words,
    reference_connected_components,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted_rows


def brute_force_jaccard_dedup(texts, width, similarity):
    shingles = {}
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(words[n : n + width])
            for n in range(max(len(words) - width + 1, bool(words)))
        }
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if (overlap := len(shingles[a] & shingles[b]))
        and overlap >= Fraction(str(similarity)) * len(shingles[a] | shingles[b])
    ]
    return [
        (n, len(shingles[n]), component_id, n == component_id)
        for n, component_id in sorted(
            reference_connected_components(shingles, edges).items()
        )
    ]


def apply_random_edits(rng, words, edit_count):
    words = list(words)
    for replacement in generate_random_words(rng, edit_count):
        words[rng.randrange(len(words))] = replacement
    return words


@pytest.mark.parametrize(("width", "similarity"), [(3, 0.85), (5, 0.8)])
def test_groups_match_brute_force_for_clusters_chains_and_boilerplate(
    spark, small_batches, width, similarity
):
    rng = random.Random(width)
    base, excluded_base, chain_words, boilerplate = (
        generate_random_words(rng, 100) for _ in range(4)
    )
    texts = [base] * 20 + [
        apply_random_edits(rng, base, rng.randint(1, 4)) for _ in range(120)
    ]
    texts += [
        apply_random_edits(rng, excluded_base, 1)[rng.randrange(12) :]
        for _ in range(60)
    ]
    texts += [
        chain_words := apply_random_edits(rng, chain_words, rng.randint(1, 3))
        for _ in range(40)
    ]
    for _ in range(40):
        texts.append(boilerplate + generate_random_words(rng, rng.randint(14, 30)))
        texts.append(apply_random_edits(rng, texts[-1], 3))
    texts = [" ".join(words) for words in rng.sample(texts, len(texts))]
    groups_df = near_duplicate_groups(
        make_documents_df(spark, texts), width, similarity
    )
    assert collect_sorted_rows(groups_df) == brute_force_jaccard_dedup(
        dict(enumerate(texts)), width, similarity
    )


def test_variants_below_threshold_produce_few_candidate_pairs(spark):
    rng = random.Random(2)
    excluded_base = generate_random_words(rng, 200)
    variants_df = make_documents_df(
        spark, [" ".join(apply_random_edits(rng, excluded_base, 4)) for _ in range(400)]
    )
    singletons_df = variants_df.selectExpr(
        "*", "doc_id AS component_id", "1L AS members"
    )
    assert pairs_across_components(singletons_df, 5, Fraction(4, 5)).count() < 400


def test_threshold_is_inclusive_and_edge_cases_match_brute_force(spark):
    words = generate_random_words(random.Random(0), 44)
    long_doc = generate_random_words(random.Random(1), 60_000)
    texts = [
        words[:22],
        words[:19],
        words[22:],
        words[22:40],
        long_doc,
        long_doc[:55_000],
        long_doc[:30_000] + long_doc[:29_999:-1],
    ]
    texts = [
        *map(" ".join, texts),
        None,
        None,
        "",
        " \n",
        "A\tb",
        "\x0ba  B\r",
        "b a",
        "É",
        "é",
        "a\u00a0b",
        "a a a a",
    ]
    actual = collect_sorted_rows(
        near_duplicate_groups(make_documents_df(spark, texts), 3, 0.85)
    )
    assert actual == brute_force_jaccard_dedup(dict(enumerate(texts)), 3, 0.85)
    assert [doc_id for doc_id, _, _, is_kept in actual if not is_kept] == [1, 5, 12]


def test_drop_near_duplicates_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (7, "same text"),
        (7, "same text"),
        (9, "SAME text"),
        (None, "lost"),
        (3, None),
        (4, None),
    ]
    docs = with_conflicting_columns(make_df(spark, rows, DOCUMENTS_SCHEMA))
    assert collect_sorted_rows(drop_near_duplicates(docs)) == collect_sorted_rows(
        docs.filter("doc_id < 9").distinct()
    )
    assert near_duplicate_groups(make_documents_df(spark, [])).count() == 0


def test_half_key_collision_rate_matches_recall_formula():
    hashes = np.random.default_rng(0).integers(2**64, size=(400, 100), dtype=np.uint64)
    banding = Banding.for_recall(0.8, 1e-6)
    collisions = banding.half_keys(list(hashes[:, :90])) == banding.half_keys(
        list(hashes[:, 10:])
    )
    assert collisions.mean() == pytest.approx(0.8**3, abs=0.02)
    assert collisions.sum(axis=1).var() == pytest.approx(
        collisions.shape[1] * 0.8**3 * (1 - 0.8**3), rel=0.25
    )
    assert 2 * (1 - 0.8**3) ** banding.halves <= 1e-6


def test_sample_groups_match_brute_force(spark, small_sample):
    texts = dict(
        collect_sorted_rows(
            read_table(spark, small_sample, "documents"), "doc_id", "text"
        )
    )
    assert collect_sorted_rows(
        near_duplicates(spark, small_sample)
    ) == brute_force_jaccard_dedup(texts, 3, 0.85)
