"""Queries that apply the corpus operators to the tables in a data directory."""

from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, size

from callstrata.llm.corpus import assign_fold, read_table
from callstrata.llm.decontamination import find_contamination
from callstrata.llm.embeddings import near_duplicate_vectors
from callstrata.llm.languages import identify_languages, train_language_model
from callstrata.llm.licences import scan_licences, train_licence_model
from callstrata.llm.minhash import near_duplicate_groups
from callstrata.llm.mixing import MixConfig, Source, plan_mix
from callstrata.llm.repeats import find_repeats
from callstrata.llm.site_templates import extract_main_text
from callstrata.llm.toxicity import learn_lexicon, score_toxicity
from callstrata.llm.warc import read_archives, resolve_revisits, write_archives
from callstrata.sources.scratch import create_scratch_folder

TOXIC_FROM = 0.7


def rotating_weights(sources: Sequence[Source]) -> dict[Source, int]:
    """Assign the weights 1, 2, 3 to the sources in a repeating cycle."""
    return dict(zip(sources, cycle((1, 2, 3))))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a lexicon trained with one third of the labels held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = assign_fold("doc_id", 3) == 1
    scores = score_toxicity(
        docs,
        learn_lexicon(docs, read_table(spark, data_dir, "labels").filter(~held_out)),
    )
    predicted = (col("score") >= TOXIC_FROM).cast("int")
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "n_matches",
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licence families declared in each document."""
    return scan_licences(
        read_table(spark, data_dir, "documents"), train_licence_model(spark)
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each embedding's near-duplicate links and group at a cosine similarity threshold of 0.95."""
    return near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), min_cosine=0.95
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and spans using a model trained with one fifth of the documents held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = assign_fold("doc_id", 5) == 0
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of tokens sampled from each document when source weights cycle through 1, 2, 3."""
    plan = plan_mix(
        read_table(spark, data_dir, "documents"), MixConfig(rotating_weights)
    )
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the pages through WARC archives, storing duplicate payloads as revisit records."""
    archive_dir = f"{create_scratch_folder(spark, 'crawl')}/archives"
    write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    records = resolve_revisits(read_archives(spark, archive_dir))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing site template boilerplate."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items in each document, either verbatim or with altered numbers, names and units."""
    return find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using three-word shingles and a Jaccard similarity threshold of 0.85."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, similarity=0.85
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing all occurrences of repeated 200-byte substrings."""
    repeats = find_repeats(
        read_table(spark, data_dir, "documents"), min_bytes=200, keep_first=False
    )
    return repeats.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


QUERIES = (
    toxicity_scores,
    document_licences,
    embedding_duplicates,
    document_languages,
    source_mix,
    archived_pages,
    page_texts,
    benchmark_contamination,
    near_duplicates,
    repeated_bytes,
)
