"""Prefilters that select, before any shuffle, the few candidate rows that an exact join or ranking needs.

Each prefilter is a broadcast table of at most ``2**SLOT_BITS`` pairs of numbers, regardless of data size. It has no
false negatives. It does have false positives, increasingly so as it fills up, so an exact step must follow.

Each output DataFrame scans the input separately, so the input must be deterministic.
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from callstrata.session import small_splits
from callstrata.sources.scratch import materialise

SLOT_BITS = 20

# Blocked Bloom filter: each key sets three of the 64 bits in its slot.
_BLOOM_NUM_HASHES = 3
_BLOOM_BITS_PER_HASH = 6


class PrefilterResult(NamedTuple):
    """Candidate rows that need the exact step (``suspects``) and rows that can skip it (``cleared``)."""

    suspects: DataFrame
    cleared: DataFrame


def prefilter_duplicates(rows: DataFrame, keys: Sequence[str]) -> PrefilterResult:
    """Split rows into possible duplicates and rows with unique keys (null-safe). Only short key hashes are shuffled.

    Each counting task holds all its keys in memory, so the count is materialised eagerly with small input splits
    instead of running under the settings of each downstream action.
    """
    counts = rows.groupBy(_fingerprint(keys).alias("_fingerprint")).count()
    with small_splits(rows.sparkSession):
        duplicate_fingerprints = materialise(
            counts.filter(col("count") > 1).drop("count")
        )
    return _split_by_bloom_filter(rows, keys, duplicate_fingerprints)


def prefilter_matching(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> PrefilterResult:
    """Split rows by whether their keys may occur in ``lookup``. Comparison is null-safe, in the types of ``rows``."""
    cast_keys = lookup.select(
        *[col(key).try_cast(rows.schema[key].dataType).alias(key) for key in keys]
    )
    return _split_by_bloom_filter(
        rows, keys, cast_keys.select(_fingerprint(keys).alias("_fingerprint"))
    )


def prefilter_recent(
    rows: DataFrame,
    time_col: str,
    cutoffs: DataFrame,
    cutoff_col: str,
    keys: Sequence[str],
) -> PrefilterResult:
    """Split rows by whether their keys may have a cutoff in ``cutoffs`` at or before the row's ``time_col``."""
    fingerprint = _fingerprint(keys)
    slot_cutoffs = cutoffs.groupBy(_slot(fingerprint).alias("_slot")).agg(
        F.min(cutoff_col).alias("_earliest")
    )
    return _sift(rows, fingerprint, slot_cutoffs, col(time_col) >= col("_earliest"))


def _split_by_bloom_filter(
    rows: DataFrame, keys: Sequence[str], fingerprints: DataFrame
) -> PrefilterResult:
    build_hash = col("_fingerprint")
    probe_hash = _fingerprint(keys)
    bloom_filter = fingerprints.groupBy(_slot(build_hash).alias("_slot")).agg(
        bit_or(_marks(build_hash)).alias("_marks")
    )
    return _sift(
        rows,
        probe_hash,
        bloom_filter,
        _marks(probe_hash).bitwiseAND(bitwise_not("_marks")) == 0,
    )


def _sift(
    rows: DataFrame, fingerprint: Column, filter_table: DataFrame, condition: Column
) -> PrefilterResult:
    joined = rows.join(
        broadcast(filter_table), _slot(fingerprint) == col("_slot"), "left"
    )
    is_candidate = coalesce(condition, lit(False))
    return PrefilterResult(
        *[
            joined.filter(predicate).drop(*filter_table.columns)
            for predicate in (is_candidate, ~is_candidate)
        ]
    )


def _fingerprint(keys: Sequence[str]) -> Column:
    return shiftrightunsigned(
        xxhash64(*keys), 64 - SLOT_BITS - _BLOOM_NUM_HASHES * _BLOOM_BITS_PER_HASH
    )


def _slot(fingerprint: Column) -> Column:
    return shiftright(fingerprint, _BLOOM_NUM_HASHES * _BLOOM_BITS_PER_HASH)


def _marks(fingerprint: Column) -> Column:
    positions = [
        shiftright(fingerprint, i * _BLOOM_BITS_PER_HASH).bitwiseAND(
            2**_BLOOM_BITS_PER_HASH - 1
        )
        for i in range(_BLOOM_NUM_HASHES)
    ]
    bits = [
        call_function("shiftleft", lit(1).cast("long"), position.cast("int"))
        for position in positions
    ]
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
