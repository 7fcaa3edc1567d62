"""Word shingling and exact Jaccard comparison of shingle sets.

Texts are split on ASCII whitespace, with A to Z lowercased. A shingle is a sequence of ``shingle_words`` consecutive
words. A shorter text yields a single shingle of all its words, and a text without words yields an empty set.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_xor,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    shiftright,
    struct,
    when,
)

from callstrata.llm.batches import GOLDEN, lengths_to_offsets, mix64, slices_by_size
from callstrata.operators.joins import join_null_safe, join_dimension
from callstrata.sources.scratch import materialise

_PARITY_WORDS = [f"parity_{idx}" for idx in range(12)]


def hash_shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield each text's shingle set as a sorted array of distinct 64-bit hashes."""
    for chunk in slices_by_size(texts):
        word_lists = pc.ascii_split_whitespace(
            pc.ascii_trim_whitespace(pc.ascii_lower(texts[chunk].fill_null("")))
        )
        encoded = word_lists.flatten().dictionary_encode()
        vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
            encoded.indices.to_numpy()
        ]
        for word_hashes in np.split(
            hashes, lengths_to_offsets(word_lists.value_lengths().to_numpy())[1:-1]
        ):
            num_shingles = max(
                len(word_hashes) - shingle_words + 1,
                int(word_hashes[0] != xxhash.xxh3_64_intdigest("")),
            )
            shingles = word_hashes[:num_shingles]
            for shift in range(1, min(shingle_words, len(word_hashes))):
                shingles = shingles * GOLDEN + word_hashes[shift : shift + num_shingles]
            shingles = np.sort(mix64(shingles))
            yield np.append(shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]])


def meets_jaccard_threshold(
    threshold: Fraction, overlap: Column, size_sum: Column
) -> Column:
    """Check whether two sets with intersection size ``overlap`` have a Jaccard similarity of at least ``threshold``."""
    return overlap * threshold.denominator >= (size_sum - overlap) * threshold.numerator


def verify_pairs(
    pairs: DataFrame, texts: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Flag ``pairs`` (``source``, ``target``) as ``linked`` if their unhashed shingles meet the Jaccard threshold."""

    def build_shingle_set(text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(
                *(words[shift:] for shift in range(min(shingle_words, len(words)))),
                strict=False,
            )
        )

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_source, source_set = None, set()
        for batch in batches:
            linked = []
            for idx, source in enumerate(batch["source"].to_pylist()):
                if source != current_source:
                    current_source = source
                    source_set = build_shingle_set(batch["source_text"][idx].as_py())
                target_set = build_shingle_set(batch["target_text"][idx].as_py())
                overlap = len(source_set & target_set)
                linked.append(
                    overlap >= threshold * (len(source_set) + len(target_set) - overlap)
                )
            yield batch.select(["source", "target"]).append_column(
                "linked", pa.array(linked, pa.bool_())
            )

    for side in ("target", "source"):
        side_texts = texts.select(
            col("doc_id").alias(side), col("text").cast("binary").alias(f"{side}_text")
        )
        pairs = join_dimension(pairs, side_texts, side, "inner")
    return pairs.mapInArrow(verify_batches, "source long, target long, linked boolean")


def pairs_across_components(
    docs: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Return all candidate pairs (``source``, ``target``) from different components that could meet ``threshold``.

    ``docs`` has ``doc_id``, ``text``, ``component_id`` and ``members`` (the component size). Uses prefix filtering:
    with shingles sorted by ascending frequency, the overlap of two sets is bounded by the shorter suffix starting at
    their first shared shingle. Common boilerplate therefore produces no pairs unless it makes up nearly all of the
    documents. Pairs that pass the prefix filter must also have similar parity bitmaps.
    """
    prefixes = materialise(_explode_prefix_shingles(docs, shingle_words, threshold))

    # A shingle's largest component is never self-joined, so the cost of a huge near-duplicate cluster is driven by the
    # documents outside it. Most of those are pruned, as they cannot match even the smallest set with that shingle.
    largest_component = F.max(struct("members", "component_id"))["component_id"]
    shingle_stats = prefixes.groupBy("shingle").agg(
        largest_component.alias("largest"), F.min("size").alias("least_size")
    )
    probe_rows = join_dimension(prefixes, shingle_stats, "shingle", "inner").filter(
        (col("component_id") != col("largest"))
        & meets_jaccard_threshold(
            threshold, col("remaining"), col("size") + col("least_size")
        )
    )
    prefix_matches = join_null_safe(
        materialise(probe_rows),
        prefixes.select("shingle", struct("*").alias("other")),
        ["shingle"],
    )
    hamming_distance = sum(
        bit_count(col(word).bitwiseXOR(col("other")[word])) for word in _PARITY_WORDS
    )
    max_overlap = least(
        "remaining",
        "other.remaining",
        (col("common") + col("other.common") - hamming_distance) / 2,
    )
    candidates = prefix_matches.filter(
        (col("component_id") != col("other.component_id"))
        & meets_jaccard_threshold(
            threshold, max_overlap, col("size") + col("other.size")
        )
    )
    id_cols = "doc_id", "other.doc_id"
    return candidates.select(
        least(*id_cols).alias("source"), greatest(*id_cols).alias("target")
    ).distinct()


def _explode_prefix_shingles(
    docs: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Return one row per ``shingle`` in each document's prefix, with the count ``remaining`` from that position on.

    ``size`` is the set size and ``common`` counts the shingles that also occur in other sets. Each common shingle
    flips one parity bit, so the Hamming distance between two bitmaps is a lower bound on the number of differing shingles.
    """

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slices_by_size(batch["text"]):
                shingle_sets = [
                    shingles.view(np.int64)
                    for shingles in hash_shingle_sets(
                        batch["text"][chunk], shingle_words
                    )
                ]
                yield batch[chunk].drop_columns("text").append_column(
                    "shingles", pa.array(shingle_sets, pa.list_(pa.int64()))
                )

    doc_cols = ["doc_id", "component_id", "members"]
    schema = "doc_id long, component_id long, members long, shingles array<long>"
    shingle_sets = docs.select(*doc_cols, "text").mapInArrow(shingle_batches, schema)
    size = F.size("shingles").cast("long")
    postings = shingle_sets.select(
        *doc_cols, size.alias("size"), explode("shingles").alias("shingle")
    )
    doc_frequencies = postings.groupBy("shingle").count().filter(col("count") > 1)

    frequency_window = Window.partitionBy("doc_id").orderBy(desc("count"), "shingle")
    doc_window = frequency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    word_index = pmod(shiftright("shingle", 6), lit(len(_PARITY_WORDS)))
    bit_mask = expr("shiftleft(1L, shingle & 63)")
    window_cols = {
        "remaining": row_number().over(frequency_window).cast("long"),
        "common": count("*").over(doc_window),
    }
    for idx, name in enumerate(_PARITY_WORDS):
        window_cols[name] = bit_xor(
            when(word_index == idx, bit_mask).otherwise(0)
        ).over(doc_window)
    ranked = (
        join_dimension(postings, doc_frequencies, "shingle", "inner")
        .withColumns(window_cols)
        .drop("count")
    )
    return ranked.filter(
        meets_jaccard_threshold(
            threshold, col("remaining"), col("size") + col("remaining")
        )
    )
