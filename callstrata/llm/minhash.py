"""Near-duplicate document detection using MinHash LSH with tensored banding (Christiani, 2019).

Standard banding computes independent minhashes for each hash table. Here each document gets two small collections of
half keys, and their cross product forms the table keys, so the minhash count grows as the square root of the table count.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    least,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from callstrata.llm.batches import list_array, mix64, slices_by_size
from callstrata.llm.components import map_to_components, smallest_reachable
from callstrata.llm.corpus import deduplicate_by_key, exclude_ids
from callstrata.llm.shingles import (
    hash_shingle_sets,
    pairs_across_components,
    meets_jaccard_threshold,
    verify_pairs,
)
from callstrata.operators.joins import join_dimension, semi_join_null_safe
from callstrata.sources.scratch import keeps_only_result, materialise

HASHES_PER_HALF = 3
SHINGLES_PER_CHUNK = 4_096


@dataclass(frozen=True)
class Banding:
    """LSH banding scheme with two collections of ``halves`` half keys, giving ``halves`` squared hash tables."""

    halves: int

    @classmethod
    def for_recall(cls, similarity: float, miss_rate: float) -> "Banding":
        """Return the smallest banding with a false negative rate of at most ``miss_rate`` at ``similarity``."""
        half_mismatch_prob = 1 - similarity**HASHES_PER_HALF
        return cls(
            math.ceil(math.log(miss_rate / 2, half_mismatch_prob))
            if half_mismatch_prob
            else 1
        )

    def half_keys(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return one row per hashed shingle set: the first collection's half keys, followed by the second's."""
        shape = (2 * self.halves * HASHES_PER_HALF, 1)
        multipliers = (
            mix64(np.arange(1, shape[0] + 1, dtype=np.uint64))
            .astype(np.uint32)
            .reshape(shape)
            | 1
        )
        signatures = np.full((len(shingle_sets), shape[0]), 2**32 - 1, np.uint32)
        for row, shingles in zip(signatures, shingle_sets, strict=True):
            for start in range(0, len(shingles), SHINGLES_PER_CHUNK):
                permuted = multipliers * shingles[
                    start : start + SHINGLES_PER_CHUNK
                ].astype(np.uint32)
                np.minimum(row, permuted.min(axis=1), out=row)
        keys = mix64(np.arange(1, 2 * self.halves + 1, dtype=np.uint64))
        for minhashes in np.split(signatures, HASHES_PER_HALF, axis=1):
            keys = mix64(keys + minhashes)
        return keys.view(np.int64)


@keeps_only_result
def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    miss_rate: float = 1e-6,
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per document.

    Two documents are linked if the Jaccard similarity of their full shingle sets is at least ``similarity``. Links
    are verified exactly, and each is missed with probability at most ``miss_rate``. ``component_id`` is the smallest
    id in the connected component, and that document is kept. Null texts and texts without words are never linked.
    Null and duplicate ids are handled by ``deduplicate_by_key``. Other columns are ignored.
    """
    docs = deduplicate_by_key(docs.select("doc_id", "text"), "doc_id", "text")
    return _find_duplicate_groups(docs, shingle_words, similarity, miss_rate)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    miss_rate: float = 1e-6,
) -> DataFrame:
    """Return the input rows that ``near_duplicate_groups`` marks as kept, unchanged and one per group."""
    docs = deduplicate_by_key(docs, "doc_id", "text")

    @keeps_only_result
    def find_duplicate_ids() -> DataFrame:
        return (
            _find_duplicate_groups(docs, shingle_words, similarity, miss_rate)
            .filter(~col("kept"))
            .select("doc_id")
        )

    return exclude_ids(docs, find_duplicate_ids(), "doc_id")


def _find_duplicate_groups(
    docs: DataFrame, shingle_words: int, similarity: float, miss_rate: float
) -> DataFrame:
    if not (0 < similarity <= 1 and 0 < miss_rate < 1 and shingle_words > 0):
        raise ValueError(
            "similarity must be in (0, 1], miss_rate in (0, 1) and shingle_words positive"
        )
    docs = docs.select(col("doc_id").cast("long"), "text")
    threshold = Fraction(similarity).limit_denominator(10**6)
    signatures = materialise(
        _compute_signatures(
            docs, shingle_words, Banding.for_recall(similarity, miss_rate)
        )
    )
    # From here on, documents with identical shingle sets are represented by the one with the smallest id.
    canonical_ids = (
        signatures.filter(col("n_shingles") > 0)
        .groupBy("digest")
        .agg(F.min("doc_id").alias("component_id"))
    )
    signatures = materialise(
        join_dimension(signatures, canonical_ids, "digest").drop("digest")
    )

    pairs = materialise(
        _pivot_pairs(signatures.filter(col("doc_id") == col("component_id")))
    )
    candidate_ids = pairs.select(
        explode(array("source", "target")).alias("doc_id")
    ).distinct()
    # Candidate ids grow with the corpus, so never broadcast them. A shuffle hash join avoids sorting the texts.
    texts = materialise(
        docs.join(candidate_ids.hint("shuffle_hash"), "doc_id", "left_semi")
    )
    size_filter = meets_jaccard_threshold(
        threshold,
        least("source_size", "target_size"),
        col("source_size") + col("target_size"),
    )
    edges = verify_pairs(
        pairs.filter(size_filter).select("source", "target"),
        texts,
        shingle_words,
        threshold,
    ).filter("linked")
    components = smallest_reachable(edges, "doc_id")

    cross_pairs = pairs_across_components(
        materialise(_find_unresolved_docs(pairs, components, texts)),
        shingle_words,
        threshold,
    )
    cross_edges = verify_pairs(cross_pairs, texts, shingle_words, threshold).filter(
        "linked"
    )
    merged_components = smallest_reachable(
        map_to_components(
            map_to_components(cross_edges, "source", components), "target", components
        ),
        "doc_id",
    )

    groups = signatures.select(
        "doc_id", "n_shingles", coalesce("component_id", "doc_id").alias("component_id")
    )
    groups = map_to_components(
        map_to_components(groups, "component_id", components),
        "component_id",
        merged_components,
    )
    return groups.withColumn("kept", col("doc_id") == col("component_id"))


def _compute_signatures(
    docs: DataFrame, shingle_words: int, banding: Banding
) -> DataFrame:
    """Compute each document's ``n_shingles``, a 128-bit ``digest`` of its shingle set, and its half ``keys``."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            input_batch[chunk]
            for input_batch in batches
            for chunk in slices_by_size(input_batch["text"])
        ):
            shingle_sets = list(hash_shingle_sets(batch["text"], shingle_words))
            sizes = pa.array(map(len, shingle_sets), pa.int64())
            digests = pa.array(map(xxhash.xxh3_128_digest, shingle_sets), pa.binary())
            keys = list_array(
                banding.half_keys(shingle_sets).ravel(),
                [2 * banding.halves] * len(shingle_sets),
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": sizes,
                    "digest": digests,
                    "keys": keys,
                }
            )

    return docs.mapInArrow(
        hash_batches, "doc_id long, n_shingles long, digest binary, keys array<long>"
    )


def _pivot_pairs(signatures: DataFrame) -> DataFrame:
    """Pair each document (``target``) with the pivot (``source``) of each of its LSH buckets, with both set sizes.

    Half keys unique to one document cannot produce a bucket collision, so they are dropped before the cross product.
    The pivot is the member with the most frequent half keys, which is the most central one in a cluster of edited copies.
    """
    half_keys = signatures.select(
        "doc_id", "n_shingles", size("keys").alias("n_keys"), posexplode("keys")
    )
    half_keys = half_keys.select(
        "doc_id",
        "n_shingles",
        col("col").alias("half"),
        (2 * col("pos") < col("n_keys")).alias("is_left"),
    )
    shared_keys = join_dimension(
        half_keys,
        half_keys.groupBy("half").count().filter(col("count") > 1),
        "half",
        "inner",
    )
    keys_by_doc = shared_keys.groupBy("doc_id", "n_shingles").agg(
        F.sum("count").alias("support"),
        collect_list(when(col("is_left"), col("half"))).alias("lefts"),
        collect_list(when(~col("is_left"), col("half"))).alias("rights"),
    )
    keys_by_doc = materialise(
        keys_by_doc.filter((size("lefts") > 0) & (size("rights") > 0))
    )
    entries = keys_by_doc.withColumn("left", explode("lefts")).withColumn(
        "right", explode("rights")
    )
    entries = entries.select(
        xxhash64("left", "right").alias("bucket"), "support", "doc_id", "n_shingles"
    )
    pivot = F.max(struct("support", "doc_id", "n_shingles"))
    pivots = (
        entries.groupBy("bucket")
        .agg(pivot.alias("pivot"), count("*").alias("size"))
        .filter(col("size") > 1)
    )
    # Force a sort-merge join: the planner ignores the fan-out from exploding half keys and would broadcast the pivots.
    members = join_dimension(entries, pivots.hint("merge"), "bucket", "inner").filter(
        col("doc_id") != col("pivot.doc_id")
    )
    pairs = members.select("pivot.doc_id", "doc_id", "pivot.n_shingles", "n_shingles")
    return pairs.toDF("source", "target", "source_size", "target_size").distinct()


def _find_unresolved_docs(
    pairs: DataFrame, components: DataFrame, texts: DataFrame
) -> DataFrame:
    """Return all targets of pivots that have a target outside their component, with each target's component and text.

    Two of these documents may be near duplicates of each other even if they do not match the pivot.
    """
    endpoints = pairs.select(
        "source", col("source").alias("ours"), col("target").alias("theirs")
    )
    cross_pairs = map_to_components(
        map_to_components(endpoints, "ours", components), "theirs", components
    ).filter(col("ours") != col("theirs"))
    unresolved_ids = semi_join_null_safe(
        pairs, cross_pairs.select("source").distinct(), ["source"]
    ).select(col("target").alias("doc_id"))
    docs = join_dimension(
        semi_join_null_safe(texts, unresolved_ids, ["doc_id"]), components, "doc_id"
    )
    return docs.withColumn("component_id", coalesce("component_id", "doc_id")).fillna(
        {"members": 1}
    )
