"""Test removal of repeated byte strings against a brute-force sliding-window reference."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from callstrata.llm.corpus import read_table
from callstrata.llm.queries import repeated_bytes
from callstrata.llm.repeats import find_repeats, remove_repeats
from callstrata.llm.suffixes import (
    longest_previous_factors,
    build_suffix_and_lcp_arrays,
)
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted_rows


def brute_force_repeats(texts, length, keep_first):
    texts = [(text or "").encode() for text in texts]
    windows = [
        [text[n : n + length] for n in range(len(text) - length + 1)] for text in texts
    ]
    window_counts = Counter(window for doc_windows in windows for window in doc_windows)
    seen = set()
    results = []
    for text, doc_windows in zip(texts, windows, strict=True):
        repeat_mask = bytearray(len(text))
        for start, window in enumerate(doc_windows):
            if window in seen or not keep_first and window_counts[window] > 1:
                repeat_mask[start : start + length] = b"x" * length
            seen.add(window)
        retained_bytes = bytes(
            byte
            for byte, is_repeat in zip(text, repeat_mask, strict=True)
            if not is_repeat
        )
        results.append(
            (
                len(text),
                [match.span() for match in re.finditer(b"x+", repeat_mask)],
                retained_bytes,
            )
        )
    return results


def run_repeat_detection(spark, texts, length, keep_first):
    rows = (
        find_repeats(make_documents_df(spark, texts), length, keep_first)
        .orderBy("doc_id")
        .collect()
    )
    return [(row.n_bytes, row.spans, row.kept) for row in rows]


def generate_overlapping_texts(length):
    """Generate texts that mix random filler with fully or partly shared passages sized around ``length``."""
    rng = random.Random(length)

    def generate_noise(size):
        return "".join(rng.choices("ab\0é", k=size))

    passages = [
        generate_noise(size) for size in (length // 2, length - 1, length, 3 * length)
    ] + ["ab" * length, "a" * length]
    texts = [
        "".join(
            generate_noise(rng.randrange(length))
            + rng.choice(passages)[rng.randrange(3) :]
            for _ in range(3)
        )
        for _ in range(60)
    ]
    periodic_texts = [
        "x" * length,
        "y" * (length + 1),
        "zw" * (length // 2 + 2),
        "q" * 700,
    ]
    return [
        *texts,
        *texts[:3],
        *periodic_texts,
        None,
        "",
        "k" * (length - 1),
        "k" * (length - 1),
    ]


@given(st.text("ab\0", min_size=1, max_size=60), st.integers(1, 12))
def test_longest_previous_factors_match_brute_force(text, depth):
    data = text.encode() + bytes(depth)
    suffix_and_lcp_arrays = build_suffix_and_lcp_arrays(
        np.frombuffer(data, np.uint8), np.arange(len(text)), depth
    )
    factors = longest_previous_factors(*suffix_and_lcp_arrays)
    suffixes = [data[start : start + depth] for start in range(len(text))]
    expected = [
        max(
            (
                len(os.path.commonprefix([suffix, earlier_suffix]))
                for earlier_suffix in suffixes[:n]
            ),
            default=0,
        )
        for n, suffix in enumerate(suffixes)
    ]
    assert factors.tolist() == expected


@pytest.mark.parametrize(
    ("length", "keep_first"), [(1, True), (9, False), (200, True), (200, False)]
)
def test_spans_match_brute_force(spark, small_batches, length, keep_first):
    texts = generate_overlapping_texts(length)
    assert run_repeat_detection(
        spark, texts, length, keep_first
    ) == brute_force_repeats(texts, length, keep_first)


@pytest.mark.parametrize("keep_first", [True, False])
def test_redistributing_skewed_buckets_preserves_results(
    spark, monkeypatch, keep_first
):
    monkeypatch.setattr("callstrata.llm.repeats.MAX_BUCKET_RUNS", 2)
    texts = generate_overlapping_texts(48)
    assert run_repeat_detection(spark, texts, 48, keep_first) == brute_force_repeats(
        texts, 48, keep_first
    )


def test_finds_repeat_at_end_of_very_long_text(spark):
    long_text = random.Random(0).randbytes(600_000).hex()
    assert [
        spans
        for _, spans, _ in run_repeat_detection(
            spark, [long_text[-200:], long_text, long_text[:199]], 200, True
        )
    ] == [
        [],
        [(len(long_text) - 200, len(long_text))],
        [],
    ]


def test_removal_preserves_utf8_boundaries_and_other_columns(spark):
    # In UTF-8, "é" and "ĩ" share their last byte, and "é" and "è" share their first byte.
    rows = [
        (1, "é shared passage é"),
        (2, "ĩ shared passage è"),
        (2, "a"),
        (3, None),
        (4, ""),
        (None, "lost"),
    ]
    docs = with_conflicting_columns(make_df(spark, [*rows, rows[0]], DOCUMENTS_SCHEMA))
    deduplicated_df = remove_repeats(docs, min_bytes=10)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        rows[0],
        (2, "ĩè"),
        (3, None),
        (4, ""),
    ]
    assert collect_sorted_rows(
        deduplicated_df.drop("doc_id", "text").distinct()
    ) == collect_sorted_rows(docs.drop("doc_id", "text").distinct())
    assert find_repeats(make_documents_df(spark, [])).count() == 0


def test_repeated_bytes_matches_brute_force_on_sample(spark, small_sample):
    doc_ids, texts = zip(
        *collect_sorted_rows(
            read_table(spark, small_sample, "documents"), "doc_id", "text"
        ),
        strict=True,
    )
    assert collect_sorted_rows(repeated_bytes(spark, small_sample)) == [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, (n_bytes, spans, retained_bytes) in zip(
            doc_ids, brute_force_repeats(texts, 200, False), strict=True
        )
    ]
