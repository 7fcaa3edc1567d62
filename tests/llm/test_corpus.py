"""Tests for id deduplication and the helpers shared by the corpus operators."""

import numpy as np
import pyarrow as pa
import pytest

from callstrata.llm.batches import slices_by_size, rebatch_by_group
from callstrata.llm.components import smallest_reachable
from callstrata.llm.corpus import literal_table, deduplicate_by_key
from tests.llm.support import with_conflicting_columns
from tests.support import make_df, collect_sorted_rows


def test_deduplicate_by_key_keeps_max_content_and_drops_null_ids(spark):
    rows = [
        (1, "b", 1),
        (1, "a", 2),
        (1, None, 3),
        (2, None, 4),
        (2, None, 4),
        (3, "", 5),
        (None, "x", 6),
    ]
    input_df = with_conflicting_columns(
        make_df(spark, rows, "doc_id long, text string, other int")
    )
    deduplicated_df = deduplicate_by_key(input_df, "doc_id", "text")
    assert deduplicated_df.columns == input_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text", "other") == [
        (1, "b", 1),
        (2, None, 4),
        (3, "", 5),
    ]


def test_literal_table_preserves_values(spark):
    rows = [(None, [0.1]), ('a"\\\né😀', [])]
    assert (
        collect_sorted_rows(
            literal_table(spark, rows, "name string, weights array<double>")
        )
        == rows
    )
    assert literal_table(spark, [], "name string").count() == 0


@pytest.mark.parametrize("one_task", ["true", "false"])
def test_chain_and_star_components_are_labelled_by_smallest_id(
    spark, settings, one_task
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": one_task})
    chain = np.random.default_rng(0).permutation(300).tolist()
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((900, leaf) for leaf in range(500, 800)),
        (-4, -4),
    ]
    components_df = smallest_reachable(
        make_df(spark, edges, "source long, target long").repartition(4), "id"
    )
    expected_star = [(node, 500, 301) for node in [*range(500, 800), 900]]
    assert collect_sorted_rows(components_df) == [
        (-4, -4, 1),
        *((node, 0, 300) for node in range(300)),
        *expected_star,
    ]


def test_slices_cover_all_rows_and_rebatching_does_not_split_groups():
    texts = pa.array(["a" * 30, None, "", "b" * 5, "c" * 9, "d"])
    assert [
        row for row_slice in slices_by_size(texts, 10) for row in range(6)[row_slice]
    ] == list(range(6))
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([1, 1], [], [1, 2], [2, 3, 4], [4])
    ]
    assert [batch["key"].to_pylist() for batch in rebatch_by_group(batches, "key")] == [
        [1, 1, 1],
        [2, 2, 3],
        [4, 4],
    ]
