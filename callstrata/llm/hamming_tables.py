"""All-pairs similarity search using multi-index Hamming tables (Norouzi, Punjani and Fleet, 2012).

Each substring of a binary code is the key for one hash table. Only codes are shuffled during candidate generation;
embeddings are joined in only for buckets where they have a candidate. Each pair is evaluated in the first table where
it collides, so tasks can count links and merge components without emitting pairs. Large buckets are split into blocks,
and each pair of blocks forms a tile of bounded size. Vectors in the same ``clique`` are already known to be linked and
are never compared with each other.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from callstrata.llm.batches import as_matrix, run_starts, rebatch_by_group
from callstrata.llm.binary_codes import unit_vectors
from callstrata.operators.joins import join_dimension
from callstrata.sources.scratch import materialise

LINKS_SCHEMA = "source long, target long, links long"


def explode_table_entries(codes: DataFrame) -> DataFrame:
    """Explode ``keys`` into one row per ``table`` and assign a ``bucket`` by vector ``length``, table and key."""
    entries = codes.select("*", posexplode("keys").alias("table", "key"))
    return entries.withColumn("bucket", xxhash64("length", "table", "key"))


def search_links(
    codes: DataFrame,
    vectors: DataFrame,
    radius: int,
    min_cosine: float,
    block_rows: int,
) -> DataFrame:
    """Return one row per linked vector (``source``) and tile, with its number of ``links``.

    ``target`` is the first vector of its component in the tile. Links are weighted by the other vector's ``copies``.
    """

    def filter_candidates(tile: pa.RecordBatch) -> pa.RecordBatch:
        return tile.filter(_candidate_pairs(tile, radius).any(axis=1))

    def rerank(tile: pa.RecordBatch) -> pa.RecordBatch:
        normalised = unit_vectors(as_matrix(tile["embedding"]))
        adjacency = _candidate_pairs(tile, radius) & (
            normalised @ normalised.T >= min_cosine
        )
        labels = np.arange(tile.num_rows)
        converged = False
        while not converged:
            min_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
            labels, converged = min_labels[min_labels], np.array_equal(
                min_labels, labels
            )
        links = adjacency @ tile["copies"].to_numpy()
        ids = tile["vec_id"]
        return pa.record_batch(
            {"source": ids, "target": ids.take(labels), "links": links}
        ).filter(links > 0)

    candidates = _apply_per_tile(
        _build_tiles(explode_table_entries(codes), block_rows), filter_candidates
    )
    return _apply_per_tile(
        candidates.hint("merge").join(vectors, "vec_id"), rerank, LINKS_SCHEMA
    )


def _build_tiles(entries: DataFrame, block_rows: int) -> DataFrame:
    """Assign codes to tiles. Each ``tile`` compares ``side`` 1 with side 2, or side 0 with itself.

    A bucket's largest clique is placed in separate blocks, which are paired only with blocks of the other vectors.
    """
    clique, size = col("clique"), col("count")
    largest = F.max(when(clique.isNotNull(), struct(size, clique)))
    largest_size = coalesce(largest["count"], lit(0))
    layouts = (
        entries.groupBy("bucket", "clique")
        .count()
        .groupBy("bucket")
        .agg(
            largest["clique"].alias("largest"),
            ceil(largest_size / block_rows).alias("clique_blocks"),
            ceil((F.sum(size) - largest_size) / block_rows).alias("other_blocks"),
        )
    )
    n_other = col("other_blocks")
    n_clique = col("clique_blocks")
    entries = join_dimension(
        entries, materialise(layouts.filter((n_other != 1) | (n_clique > 0))), "bucket"
    )
    entries = entries.fillna({"other_blocks": 1, "clique_blocks": 0}).filter(
        n_other > 0
    )

    salt = xxhash64("vec_id")
    in_largest = clique == col("largest")
    block = when(in_largest, n_other + pmod(salt, n_clique)).otherwise(
        pmod(salt, n_other)
    )
    partner = col("partner")
    partners = sequence(
        lit(0), when(in_largest, n_other).otherwise(n_other + n_clique) - 1
    )
    tile = xxhash64("bucket", least(block, partner), greatest(block, partner)).alias(
        "tile"
    )
    side = when(block == partner, 0).when(block < partner, 1).otherwise(2).alias("side")
    return entries.withColumn("partner", explode(partners)).select(
        tile, "table", side, "vec_id", "clique", "keys"
    )


def _apply_per_tile(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str = ""
) -> DataFrame:
    """Apply ``func`` to the rows of each tile. Most tiles are small, so many share one Arrow batch."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, "tile"):
            bounds = [*run_starts(batch["tile"].to_numpy()).tolist(), batch.num_rows]
            yield pa.concat_batches(
                [func(batch[start:stop]) for start, stop in pairwise(bounds)]
            )

    return (
        df.repartition("tile")
        .sortWithinPartitions("tile", "vec_id")
        .mapInArrow(process_partition, schema or df.schema)
    )


def _candidate_pairs(tile: pa.RecordBatch, radius: int) -> np.ndarray:
    """Return a mask of the tile's candidate pairs: within Hamming ``radius``, with no collision in an earlier table."""
    sides = tile["side"].to_numpy()
    cliques = tile["clique"].fill_null(tile["vec_id"]).to_numpy()
    pair_mask = ((sides[:, None] + sides) % 3 == 0) & (cliques[:, None] != cliques)
    current_table = tile["table"][0].as_py()
    distances = np.zeros(pair_mask.shape, np.uint16)
    for table, keys in enumerate(np.ascontiguousarray(as_matrix(tile["keys"]).T)):
        key_distances = np.bitwise_count(keys[:, None] ^ keys)
        distances += key_distances
        if table < current_table:
            pair_mask &= key_distances > 0
    return pair_mask & (distances <= radius)
