"""Synthetic corpus builders and reference implementations shared by the corpus operator tests."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "bytes component_id count family first hash host kept key keys place row score size spans start target template "
    "tokens toxic verdict words _content _row _rows"
).split()


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a three-partition documents DataFrame with sequential ids starting at 0."""
    return make_df(spark, enumerate(texts), DOCUMENTS_SCHEMA).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.withColumns(
        {
            name: lit("clash")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def generate_random_words(
    rng: random.Random, count: int, alphabet: str = "abcdefghkmnoprstu"
) -> list[str]:
    """Generate random words of 4 to 8 letters. Duplicates are possible but rare."""
    return ["".join(rng.choices(alphabet, k=rng.randint(4, 8))) for _ in range(count)]


def split_on_ascii_whitespace(text: str | None) -> list[str]:
    """Split text into tokens on ASCII whitespace, treating None as empty."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each id to the smallest id in its connected component, using union-find."""
    parent = {node: node for node in ids}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}
