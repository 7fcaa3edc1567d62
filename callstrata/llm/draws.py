"""Stateless random sampling: each task computes its own part independently from a shared seed."""

from collections.abc import Iterator

import numpy as np

from callstrata.llm.batches import mix64

FEISTEL_ROUNDS = 6


def shard_counts(
    quotas: np.ndarray, shard_size: int, shard_range: range, seed: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each shard in ``shard_range``, yield its index, the per-quota totals of earlier shards and its own counts.

    Counts are split recursively between the halves of a shard range by a multinomial draw, so computing one shard
    takes O(log n) draws. All shards except the last are full, and their counts sum exactly to the quotas.
    """

    def split(
        start: int, stop: int, offsets: np.ndarray, counts: np.ndarray
    ) -> Iterator:
        if max(start, shard_range.start) >= min(stop, shard_range.stop):
            return
        if stop - start == 1:
            yield start, offsets, counts
            return
        middle = (start + stop) // 2
        left_counts = _draw_capped_multinomial(
            np.random.default_rng([seed, start, stop]),
            (middle - start) * shard_size,
            counts,
        )
        yield from split(start, middle, offsets, left_counts)
        yield from split(middle, stop, offsets + left_counts, counts - left_counts)

    return split(0, -(-int(quotas.sum()) // shard_size), np.zeros_like(quotas), quotas)


def _draw_capped_multinomial(
    rng: np.random.Generator, size: int, available: np.ndarray
) -> np.ndarray:
    """Draw multinomial counts proportional to ``available`` and capped by it, redrawing any excess."""
    counts = np.zeros_like(available)
    while shortfall := size - counts.sum():
        remaining = available - counts
        counts += np.minimum(
            rng.multinomial(shortfall, remaining / remaining.sum()), remaining
        )
    return counts


def permute(indexes: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through the pseudorandom permutation of ``range(size)`` determined by its key.

    Uses a Feistel network over the next power of four, with cycle walking until the value is in range.
    """
    half_bits = (np.frexp(sizes)[1].astype(np.uint64) + 1) // 2
    values = indexes.astype(np.uint64)
    pending = np.arange(len(indexes))
    while len(pending):
        bits = half_bits[pending]
        mask = (1 << bits) - 1
        high = values[pending] >> bits
        low = values[pending] & mask
        round_keys = keys[pending]
        for _ in range(FEISTEL_ROUNDS):
            round_keys = mix64(round_keys + 1)
            high, low = low, high ^ (mix64(low + round_keys) & mask)
        values[pending] = (high << bits) | low
        pending = pending[values[pending] >= sizes[pending]]
    return values.astype(np.int64)
