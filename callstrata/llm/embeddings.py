"""Near-duplicate embeddings: find candidates with learned binary codes, then verify by double-precision cosine similarity.

Large duplicate clusters take linear rather than quadratic time. Identical vectors are reduced to one representative,
and near-duplicates close enough to be guaranteed a clique are counted without pairwise comparison.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    forall,
    lit,
    posexplode,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from callstrata.llm.batches import as_matrix, list_array
from callstrata.llm.binary_codes import BinaryEncoder, train_encoder, unit_vectors
from callstrata.llm.components import map_to_components, smallest_reachable
from callstrata.llm.corpus import deduplicate_by_key
from callstrata.llm.hamming_tables import search_links, explode_table_entries
from callstrata.operators.joins import join_dimension
from callstrata.sources.scratch import (
    keeps_only_result,
    materialise,
    materialise_with_count,
)

BUCKET_ROWS = 64
BLOCK_ROWS = 128
KEY_BITS = range(8, 32)
ROUNDING_MARGIN = 1e-9


@keeps_only_result
def near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.95,
    recall: float = 0.999,
    sample_size: int = 8_000,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Cluster near-duplicates and return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each vector.

    Two ``embedding`` values are linked only if their cosine similarity is at least ``min_cosine``. The index is sized
    to reach ``recall`` for pairs at that threshold, with higher recall for closer pairs. It is trained on a hash-based
    sample of at most ``sample_size`` vectors but indexes all of them. ``component_id`` is the smallest id in the
    connected component, and that vector is kept.

    Null, empty and zero vectors, and those with a null or non-finite element, have no links. Vectors of different lengths
    are never linked. Null and duplicate ids are handled by ``deduplicate_by_key``. Other columns are ignored.
    """
    if not (0 < min_cosine <= 1 and 0 < recall < 1):
        raise ValueError("min_cosine must be in (0, 1] and recall in (0, 1)")
    vectors = deduplicate_by_key(
        vectors.select(col("vec_id").cast("long"), "embedding"), "vec_id", "embedding"
    )
    is_finite = forall(
        "embedding", lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    fingerprint = struct(xxhash64("embedding"), xxhash64(lit(1), "embedding"))
    is_valid = is_finite & exists("embedding", lambda value: value != 0)
    fingerprints = materialise(
        vectors.select("vec_id", when(is_valid, fingerprint).alias("print"))
    )
    # Represent each group of exact duplicates by its smallest id, weighted by the group size.
    exact_groups = fingerprints.groupBy("print").agg(
        F.min("vec_id").alias("first"), count("*").alias("copies")
    )
    members = materialise(
        join_dimension(fingerprints, exact_groups, "print").drop("print")
    )
    representatives = members.filter(col("vec_id") == col("first")).select(
        "vec_id", "copies"
    )
    distinct_vectors, num_distinct = materialise_with_count(
        vectors.join(representatives, "vec_id")
    )

    key_bits = min(
        max((num_distinct // BUCKET_ROWS).bit_length(), KEY_BITS.start),
        KEY_BITS.stop - 1,
    )
    encoder = train_encoder(
        _sample_unit_vectors(distinct_vectors, sample_size),
        key_bits,
        min_cosine,
        recall,
    )
    codes = materialise(_encode(distinct_vectors, encoder))
    cliques = _find_cliques(codes, distinct_vectors, min_cosine, block_rows)
    codes = materialise(
        codes.join(
            cliques.select("source", "target").toDF("vec_id", "clique"),
            "vec_id",
            "left",
        )
    )
    edges = materialise(
        search_links(
            codes, distinct_vectors, encoder.radius, min_cosine, block_rows
        ).unionByName(cliques)
    )

    link_counts = edges.groupBy(col("source").alias("first")).agg(
        F.sum("links").alias("links")
    )
    components = join_dimension(members, link_counts, "first").select(
        "vec_id",
        (coalesce("links", lit(0)) + coalesce("copies", lit(1)) - 1).alias("n_links"),
        coalesce("first", "vec_id").alias("component_id"),
    )
    components = map_to_components(
        components, "component_id", smallest_reachable(edges, "vec_id")
    )
    return components.withColumn("kept", col("vec_id") == col("component_id"))


def _sample_unit_vectors(vectors: DataFrame, sample_size: int) -> np.ndarray:
    """Sample up to ``sample_size`` unit vectors, keeping the most common dimension. Empty input gives a dummy matrix."""
    sampled_ids = (
        vectors.select("vec_id").orderBy(xxhash64("vec_id")).limit(sample_size)
    )
    sample = (
        vectors.join(broadcast(sampled_ids), "vec_id")
        .toArrow()
        .sort_by("vec_id")["embedding"]
        .combine_chunks()
    )
    return max(
        (matrix for _, matrix in _group_by_length(sample)),
        key=len,
        default=np.ones((1, 1)),
    )


def _group_by_length(vectors: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indexes and unit vectors for each distinct vector length."""
    lengths = vectors.value_lengths().to_numpy()
    for length in np.unique(lengths):
        indexes = np.flatnonzero(lengths == length)
        yield indexes, unit_vectors(as_matrix(vectors.take(indexes)))


def _encode(vectors: DataFrame, encoder: BinaryEncoder) -> DataFrame:
    """Return each vector's ``vec_id``, ``length`` and the ``keys`` that make up its binary code."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for indexes, matrix in _group_by_length(batch["embedding"]):
                keys = list_array(
                    encoder.keys(matrix).astype(np.int32).ravel(),
                    [encoder.tables] * len(indexes),
                )
                lengths = np.full(len(indexes), matrix.shape[1])
                yield pa.record_batch(
                    {
                        "vec_id": batch["vec_id"].take(indexes),
                        "length": lengths,
                        "keys": keys,
                    }
                )

    return vectors.mapInArrow(
        encode_batches, "vec_id long, length long, keys array<int>"
    )


@keeps_only_result
def _find_cliques(
    codes: DataFrame, vectors: DataFrame, min_cosine: float, block_rows: int
) -> DataFrame:
    """Return each clique member (``source``), the clique's smallest id (``target``) and its in-clique ``links`` count.

    Oversized buckets with the same minimum id hash form one cluster. Vectors within half the threshold angle of its
    centroid form a clique, since by the triangle inequality any two of them are within the full angle.
    """
    entries = explode_table_entries(codes).select("bucket", "vec_id")
    buckets = entries.groupBy("bucket").agg(
        count("*").alias("size"), F.min(xxhash64("vec_id")).alias("leader")
    )
    skewed_entries = join_dimension(
        entries,
        materialise(buckets.filter(col("size") > block_rows)),
        "bucket",
        "inner",
    )
    clusters = vectors.join(
        skewed_entries.groupBy("vec_id").agg(F.min("leader").alias("family")), "vec_id"
    )
    clusters = clusters.withColumn(
        "scale", array_max(transform("embedding", lambda value: F.abs(value)))
    )
    direction = transform("embedding", lambda value: value / col("scale")).alias(
        "direction"
    )
    clusters = materialise(clusters.select("family", "vec_id", "copies", direction))

    sums = (
        clusters.select("family", posexplode("direction"))
        .groupBy("family", "pos")
        .agg(F.sum("col").alias("sum"))
    )
    centroids = sums.groupBy("family").agg(
        sort_array(collect_list(struct("pos", "sum")))["sum"].alias("centre")
    )
    norm_product = sqrt(_dot("direction", "direction") * _dot("centre", "centre"))
    cosine = try_divide(_dot("direction", "centre"), norm_product)
    members = join_dimension(clusters, centroids, "family").filter(
        cosine >= math.sqrt((1 + min_cosine) / 2) + ROUNDING_MARGIN
    )
    members = materialise(members.select("family", "vec_id", "copies"))
    cliques = members.groupBy("family").agg(
        F.min("vec_id").alias("target"), F.sum("copies").alias("members")
    )
    link_count = (col("members") - col("copies")).alias("links")
    return join_dimension(members, cliques, "family").select(
        col("vec_id").alias("source"), "target", link_count
    )


def _dot(left: str, right: str) -> Column:
    return aggregate(
        zip_with(left, right, lambda a, b: a * b), lit(0.0), lambda acc, x: acc + x
    )
