"""Build sharded training blocks from raw documents: filter, deduplicate, decontaminate and mix.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All stages but the last preserve
the input columns, including any extra ones. Texts are never truncated, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from callstrata.llm.corpus import read_table
from callstrata.llm.decontamination import drop_contaminated
from callstrata.llm.languages import filter_by_language, train_language_model
from callstrata.llm.minhash import drop_near_duplicates
from callstrata.llm.mixing import MixConfig, mix_blocks
from callstrata.llm.queries import rotating_weights
from callstrata.llm.repeats import remove_repeats
from callstrata.session import build_session
from callstrata.sources.scratch import keeps_only_result


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents written mostly in one of the corpus's labeled languages.

    Documents whose text is null or contains no letters are dropped. A document's own language label may be null.
    """
    return filter_by_language(docs, train_language_model(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop near-duplicates (80% similarity on five-word shingles), keeping the smallest id in each cluster.

    In this and later stages, rows with a null id are dropped, rows are deduplicated by id, and null or empty
    text never counts as a match.
    """
    return drop_near_duplicates(docs, shingle_words=5, similarity=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove duplicate substrings of at least 200 bytes, keeping the first occurrence, and recompute ``n_chars``."""
    return remove_repeats(docs, min_bytes=200).withColumn(
        "n_chars", length("text").cast("long")
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``data_dir``."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack documents into sharded blocks, assigning source weights 1, 2, 3 round-robin. Empty texts are skipped."""
    return mix_blocks(docs, MixConfig(rotating_weights))


STAGES = [
    ("language_id", identify_language),
    ("minhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
]


@keeps_only_result
def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build training blocks from the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = keeps_only_result(stage)(spark, docs, data_dir)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data", help="folder with the documents and benchmark tables")
    parser.add_argument("output", help="new folder for the blocks")
    arguments = parser.parse_args()
    run(build_session(), arguments.data).write.parquet(arguments.output)
