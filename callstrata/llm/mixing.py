"""Weighted mixing of data sources into shards of fixed-length token blocks.

Each source's documents are concatenated in pseudorandom order and split into blocks. Each shard samples how many of
its slots go to each source, and a source's blocks are read in a permuted order that changes every epoch.
Planning uses only token counts; texts are not shuffled until the final step. A token is a run of characters other
than ASCII whitespace.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    sort_array,
    sqrt,
    struct,
    xxhash64,
)

from callstrata.llm.batches import concat_ranges, mix64
from callstrata.llm.corpus import literal_table, deduplicate_by_key
from callstrata.llm.draws import permute, shard_counts
from callstrata.session import get_shuffle_partitions
from callstrata.sources.scratch import keeps_only_result, materialise

TOKEN_PATTERN = r"[^\x20\x09-\x0D]+"

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]


@dataclass(frozen=True)
class MixConfig:
    """Configuration for source mixing. The mix is deterministic for a given config and set of documents.

    ``weights`` maps sources to weights, or is a callable that builds the mapping from the sources (in code-point
    order, null last). Sources without a weight are excluded. ``total_tokens`` is the token budget and defaults to the
    input size. Each source is sampled for at most ``max_epochs`` epochs. Every task holds per-source state in memory,
    so inputs with more than ``max_sources`` sources are rejected.
    """

    weights: Weights
    total_tokens: int | None = None
    max_epochs: int = 3
    block_tokens: int = 1_024
    blocks_per_shard: int = 1_024
    seed: int = 0
    max_sources: int = 100_000


def source_targets(
    sizes: Sequence[int], weights: Sequence[float], total_tokens: int, max_epochs: int
) -> list[Fraction]:
    """Allocate tokens by weight, capping each source at ``max_epochs`` times its size and redistributing the excess."""
    if min(weights, default=0) < 0:
        raise ValueError("weights must not be negative")
    nonzero_weights = {
        idx: Fraction(weight) for idx, weight in enumerate(weights) if weight
    }
    targets = [Fraction(0)] * len(sizes)
    tokens_left = Fraction(total_tokens)
    weight_left = sum(nonzero_weights.values())
    for idx in sorted(
        nonzero_weights, key=lambda idx: sizes[idx] / nonzero_weights[idx]
    ):
        targets[idx] = min(
            tokens_left * nonzero_weights[idx] / weight_left,
            Fraction(max_epochs * sizes[idx]),
        )
        tokens_left = tokens_left - targets[idx]
        weight_left = weight_left - nonzero_weights[idx]
    return targets


@keeps_only_result
def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Build the sampling plan for a mix, with one row per document.

    The columns are ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``taken`` and ``pieces``. Each piece
    assigns ``tokens`` tokens, starting at the document's ``first_token``, to offset ``place`` of the block at ``shard``
    and ``slot``. ``taken`` is the total over a document's pieces, and sums to the rounded target for each source.
    A null text has size 0, and a null source is treated as its own source. Null and duplicate ids are handled by
    ``deduplicate_by_key``. Other columns are ignored.
    """
    spark = docs.sparkSession
    token_count = coalesce(regexp_count("text", lit(TOKEN_PATTERN)), lit(0)).cast(
        "long"
    )
    doc_sizes = materialise(
        deduplicate_by_key(docs, "doc_id", "text").select(
            "doc_id", "source", token_count.alias("size")
        )
    )
    totals = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("tokens"), count("*").alias("documents")
    )
    source_rows = sorted(
        totals.limit(config.max_sources + 1).collect(),
        key=lambda row: (row.source is None, row.source),
    )
    if len(source_rows) > config.max_sources:
        raise ValueError(f"the documents have more than {config.max_sources} sources")

    names = [row.source for row in source_rows]
    sizes = [row.tokens for row in source_rows]
    weights = config.weights(names) if callable(config.weights) else config.weights
    total_tokens = sum(sizes) if config.total_tokens is None else config.total_tokens
    targets = source_targets(
        sizes, [weights.get(name, 0) for name in names], total_tokens, config.max_epochs
    )
    sources = literal_table(
        spark,
        [(*row, idx, float(targets[idx])) for idx, row in enumerate(source_rows)],
        "name string, source_size long, documents long, source_no long, target double",
    )
    enriched_docs = doc_sizes.join(
        broadcast(sources), col("source").eqNullSafe(col("name"))
    )

    slots = _draw_slots(
        spark,
        np.array(sizes, np.int64),
        np.array(list(map(round, targets)), np.int64),
        config,
    )
    # Force a sort-merge join: the planner estimates the slots from the small shard count and would broadcast them.
    assignments = _pack_documents(enriched_docs, config).join(
        slots.hint("merge"), ["source_no", "block"]
    )
    assignments = assignments.withColumn(
        "tokens", least("tokens", col("length") - col("place"))
    ).filter(col("tokens") > 0)
    piece = struct("shard", "slot", "place", "first_token", "tokens")
    pieces = sort_array(collect_list(piece))
    pieces_by_doc = assignments.groupBy("doc_id").agg(
        F.sum("tokens").alias("taken"), pieces.alias("pieces")
    )
    plan = enriched_docs.select(
        "doc_id", "source", "size", "source_size", "target"
    ).join(pieces_by_doc, "doc_id", "left")
    return plan.fillna({"taken": 0}).withColumn("pieces", coalesce("pieces", array()))


def mix_blocks(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Assemble the mix planned by ``plan_mix``, with one row per block.

    The columns are ``shard``, ``slot``, ``source``, ``doc_ids``, ``n_tokens`` and ``text``. Tokens are separated by
    spaces and documents by newlines. Partial blocks occur only at the end of a source or of its token target. Each
    shard is contained in a single partition, sorted by slot.
    """
    plan = plan_mix(docs, config).filter(col("taken") > 0).select("doc_id", "pieces")
    texts = (
        deduplicate_by_key(docs, "doc_id", "text")
        .select("doc_id", "source", "text")
        .join(plan, "doc_id")
    )
    pieces = texts.withColumn(
        "words", regexp_extract_all("text", lit(TOKEN_PATTERN), 0)
    ).select("*", inline("pieces"))
    text = concat_ws(
        " ",
        F.slice(
            "words", (col("first_token") + 1).cast("int"), col("tokens").cast("int")
        ),
    )
    part = struct("place", "doc_id", text.alias("text"))
    parts = pieces.select("shard", "slot", "source", "tokens", part.alias("part"))
    # Assign shards to partitions round-robin. Hash partitioning would skew some tasks to several times the average.
    num_partitions = get_shuffle_partitions(docs.sparkSession)
    partitioned = parts.withColumn(
        "task", (col("shard") % num_partitions).cast("int")
    ).repartitionById(num_partitions, "task")
    blocks = partitioned.groupBy("task", "shard", "slot", "source")
    blocks = blocks.agg(
        sort_array(collect_list("part")).alias("parts"),
        F.sum("tokens").alias("n_tokens"),
    )
    doc_ids = col("parts.doc_id").alias("doc_ids")
    text = concat_ws("\n", "parts.text").alias("text")
    return blocks.select(
        "shard", "slot", "source", doc_ids, "n_tokens", text
    ).sortWithinPartitions("shard", "slot")


def _pack_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return ``place``, ``first_token`` and ``tokens`` for each source ``block`` that a document overlaps.

    Token offsets use a two-level prefix sum. A source of n documents is split into about sqrt(n) range buckets of its
    sort key, so that no window partition grows linearly with the source.
    """

    def exclusive_prefix_sum(
        size_col: str, keys: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*keys)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return F.sum(size_col).over(window) - col(size_col)

    sort_key = xxhash64(lit(config.seed), "doc_id")
    bucket = floor(sort_key / 2.0**64 * sqrt("documents"))
    non_empty_docs = docs.filter(col("size") > 0)
    bucketed_docs = non_empty_docs.select(
        "source_no", "doc_id", "size", sort_key.alias("lot"), bucket.alias("stretch")
    )
    keys = ["source_no", "stretch"]
    buckets = bucketed_docs.groupBy(*keys).agg(F.sum("size").alias("size"))
    buckets = buckets.select(
        *keys, exclusive_prefix_sum("size", ["source_no"], ["stretch"]).alias("base")
    )
    doc_offsets = bucketed_docs.join(buckets, keys).withColumn(
        "start", col("base") + exclusive_prefix_sum("size", keys, ["lot", "doc_id"])
    )

    block_size = config.block_tokens
    start = col("start")
    stop = col("start") + col("size")
    blocks = sequence(
        expr(f"start div {block_size}"), expr(f"(start + size - 1) div {block_size}")
    )
    piece_start = greatest(start, col("block") * block_size)
    piece_stop = least(stop, (col("block") + 1) * block_size)
    return doc_offsets.withColumn("block", explode(blocks)).select(
        "source_no",
        "block",
        "doc_id",
        (piece_start % block_size).alias("place"),
        (piece_start - start).alias("first_token"),
        (piece_stop - piece_start).alias("tokens"),
    )


def _draw_slots(
    spark: SparkSession, sizes: np.ndarray, targets: np.ndarray, config: MixConfig
) -> DataFrame:
    """Sample a ``source_no`` and ``block`` for each ``shard`` and ``slot``, with the ``length`` to take in tokens.

    A source's partial final block comes last in each epoch, and its last sampled block is truncated to meet ``targets``.
    """
    block_size = config.block_tokens
    shard_size = config.blocks_per_shard
    seed = config.seed
    full_blocks = sizes // block_size
    blocks_per_epoch = -(-sizes // block_size)
    epochs, remainder = np.divmod(targets, np.maximum(sizes, 1))
    quotas = epochs * blocks_per_epoch - (-remainder // block_size)

    def build_shard(
        shard: int, draw_offsets: np.ndarray, counts: np.ndarray
    ) -> pa.RecordBatch:
        source = np.repeat(np.arange(len(counts)), counts)
        epoch, block = np.divmod(
            concat_ranges(draw_offsets, counts), blocks_per_epoch[source]
        )
        lengths = np.minimum(
            block_size, targets[source] - epoch * sizes[source] - block * block_size
        )
        is_full = block < full_blocks[source]
        keys = mix64(mix64(((source << 32) + epoch).astype(np.uint64)) + seed)
        block[is_full] = permute(
            block[is_full], full_blocks[source[is_full]], keys[is_full]
        )
        slot = np.random.default_rng([seed, shard]).permutation(len(source))
        columns = {"slot": slot, "source_no": source, "block": block, "length": lengths}
        return pa.record_batch({"shard": np.full(len(source), shard), **columns})

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard_ids = range(batch["id"][0].as_py(), batch["id"][-1].as_py() + 1)
            yield from (
                build_shard(*allocation)
                for allocation in shard_counts(quotas, shard_size, shard_ids, seed)
            )

    shards = spark.range(-(-int(quotas.sum()) // shard_size))
    return shards.mapInArrow(
        build_shards, "shard long, slot long, source_no long, block long, length long"
    )
