"""Tests that prefilters preserve all rows and produce no false negatives, even when saturated."""

import pytest

from callstrata.operators import sieve
from tests.support import make_df, collect_sorted_rows

UNIQUE_KEY_ROWS = [(f"key {i}", i) for i in range(500)]
SCHEMA = "key string, value long"


@pytest.fixture(params=[1, sieve.SLOT_BITS], ids=["crowded", "roomy"])
def is_roomy(request, monkeypatch):
    monkeypatch.setattr(sieve, "SLOT_BITS", request.param)
    return request.param > 1


def assert_valid_split(split, input_df, required_rows, expect_exact):
    candidates = set(collect_sorted_rows(split.suspects))
    assert (
        candidates == set(required_rows)
        if expect_exact
        else candidates > set(required_rows)
    )
    assert collect_sorted_rows(
        split.suspects.unionByName(split.cleared)
    ) == collect_sorted_rows(input_df)


def test_prefilter_duplicates_selects_all_rows_with_duplicate_keys(spark, is_roomy):
    duplicate_rows = [*UNIQUE_KEY_ROWS[:60], (None, 1), (None, 2)]
    df = make_df(spark, UNIQUE_KEY_ROWS + duplicate_rows, SCHEMA)
    assert_valid_split(
        sieve.prefilter_duplicates(df, ["key"]), df, duplicate_rows, is_roomy
    )


def test_prefilter_matching_selects_all_matches_with_null_keys_and_narrower_type(
    spark, is_roomy
):
    matching_rows = [*UNIQUE_KEY_ROWS[:60], (None, 1), ("key 1", None)]
    df = make_df(spark, UNIQUE_KEY_ROWS + matching_rows[-2:], SCHEMA)
    lookup_df = make_df(spark, matching_rows * 2, "key string, value int")
    assert_valid_split(
        sieve.prefilter_matching(df, lookup_df, ["key", "value"]),
        df,
        matching_rows,
        is_roomy,
    )


def test_prefilter_recent_selects_all_rows_at_or_after_cutoff(spark, is_roomy):
    df = make_df(spark, UNIQUE_KEY_ROWS, SCHEMA)
    cutoffs_df = make_df(
        spark,
        [("key 5", 5), ("key 6", 7), ("key 7", 0), ("key 8", None)],
        "key string, since long",
    )
    assert_valid_split(
        sieve.prefilter_recent(df, "value", cutoffs_df, "since", ["key"]),
        df,
        [UNIQUE_KEY_ROWS[5], UNIQUE_KEY_ROWS[7]],
        is_roomy,
    )
