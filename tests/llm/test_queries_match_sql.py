"""Compare the corpus queries that have exact results with their reference SQL, run in DuckDB."""

import math
import random
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from callstrata.llm import queries
from callstrata.sqltext import load_sql
from tests.llm.support import generate_random_words
from tests.support import assert_same_rows, collect_sorted_rows

MAX_CONCURRENT_QUERIES = 4
INPUT_TABLE_BY_QUERY = {
    "near_duplicates": "documents",
    "embedding_duplicates": "embeddings",
    "repeated_bytes": "documents",
    "archived_pages": "pages",
}


@pytest.fixture(scope="module")
def odd_corpus(tmp_path_factory):
    """Write a synthetic data directory with duplicates, near-duplicate chains, nulls and values that match nothing."""
    words = generate_random_words(random.Random(3), 160, "abcdeñüжß")
    sliding_windows = [
        " ".join(words[start : start + 100]) for start in (0, 7, 14, 23, 60)
    ]
    texts = [
        *sliding_windows,
        sliding_windows[0].replace("a", "A").replace(" ", "\t\n"),
        "é" * 101,
        "A b",
        "a B",
        "É",
        "é",
        " ",
        "",
    ]
    rotated_vectors = [
        [math.cos(angle), math.sin(angle), 0.0]
        for angle in (0.0, 0.0, 0.25, 0.5, 0.9, 2.0)
    ]
    vectors = [
        *rotated_vectors,
        [4.0, 0.0, 0.0],
        [1.0, 0.0],
        [0.0] * 3,
        [0.0] * 3,
        [1.0, None, 0.0],
        [1.0, math.nan, 0.0],
        [],
    ]
    pages = [
        "<p>é</p>",
        "",
        "WARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n",
        "<p>é</p>",
        "<p>e</p>",
    ]
    tables = {
        "documents": {"doc_id": range(len(texts) + 1), "text": [*texts, None]},
        "embeddings": {
            "vec_id": range(len(vectors) + 1),
            "embedding": [*vectors, None],
        },
        "pages": {
            "page_id": range(len(pages) + 1),
            "url": [None] + ["//a"] * len(pages),
            "html": [*pages, None],
        },
    }
    data_dir = tmp_path_factory.mktemp("odd_corpus")
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")
    return str(data_dir)


def compare(spark, data_dir, name):
    result_df = getattr(queries, name)(spark, data_dir)
    table_name = INPUT_TABLE_BY_QUERY[name]
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
            table_name
        )
        expected = connection.sql(load_sql(name))
        assert result_df.columns == expected.columns
        assert_same_rows(rows := collect_sorted_rows(result_df), expected.fetchall())
    return len(rows)


@pytest.fixture(scope="module")
def corpus_comparisons(spark, request):
    """Return a future for each selected case. Cases run concurrently because one small query leaves most cores idle."""
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "corpus_comparisons" in item.fixturenames
    ]
    cases = [(params["data"], params["name"]) for params in selected_params]
    with ThreadPoolExecutor(MAX_CONCURRENT_QUERIES) as pool:
        return {
            (data, name): pool.submit(
                compare, spark, request.getfixturevalue(data), name
            )
            for data, name in cases
        }


@pytest.mark.parametrize("data", ["odd_corpus", "small_sample"])
@pytest.mark.parametrize("name", INPUT_TABLE_BY_QUERY)
def test_query_matches_reference_sql(corpus_comparisons, data, name):
    assert corpus_comparisons[data, name].result() > 0
