"""Task-local routines for finding duplicate windows: minimiser keys, suffix arrays and longest previous factors."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from callstrata.llm.batches import GOLDEN, concat_ranges, run_starts, mix64

MAX_RUN = 128
_WORD_BYTES = 8


class Runs(NamedTuple):
    """Runs of consecutive windows sharing a ``key``, with their ``text`` index, ``start`` offset and ``windows`` count.

    A run is ``periodic`` if its key occurs more than once in it. Only periodic runs can contain two equal windows.
    """

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    key: np.ndarray
    periodic: np.ndarray


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and their offsets. Nulls are treated as empty."""
    _, offsets, data = (
        values.cast(pa.large_binary())
        .fill_null(b"")
        .take(np.arange(len(values)))
        .buffers()
    )
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1)
    return np.frombuffer(data or b"", np.uint8, offsets[-1]), offsets


def find_minimiser_runs(texts: pa.Array, window_size: int, ngram_size: int) -> Runs:
    """Group each text's ``window_size``-byte windows into runs by minimiser, their smallest n-gram hash.

    Equal windows get equal keys regardless of position, and adjacent windows usually share a key. Runs are split at
    ``MAX_RUN`` windows.
    """
    data, offsets = flatten_bytes(texts)
    hashes = _gram_hashes(np.append(data, np.zeros(window_size, np.uint8)), ngram_size)
    ngrams_per_window = window_size - ngram_size + 1
    keys = _sliding_minimum(hashes, ngrams_per_window)

    starts = np.union1d(run_starts(keys), offsets)
    text_ids = np.searchsorted(offsets, starts[:-1], side="right") - 1
    lengths = (
        np.minimum(starts[1:], offsets[text_ids + 1] - window_size + 1) - starts[:-1]
    )
    n_chunks = -(-np.maximum(lengths, 0) // MAX_RUN)
    text_ids = np.repeat(text_ids, n_chunks)
    stops = np.repeat(starts[:-1] + lengths, n_chunks)
    starts = concat_ranges(starts[:-1], n_chunks, MAX_RUN)
    stops = np.minimum(starts + MAX_RUN, stops)

    key_repeats = np.flatnonzero(hashes[ngrams_per_window:] == keys[:-1]) + 1
    periodic = np.searchsorted(key_repeats, stops) > np.searchsorted(
        key_repeats, starts, side="right"
    )
    return Runs(
        text_ids,
        starts - offsets[text_ids],
        stops - starts,
        mix64(keys[starts]).view(np.int64),
        periodic,
    )


def build_suffix_and_lcp_arrays(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build suffix and longest common prefix (LCP) arrays for the suffixes at ``starts``, up to ``depth`` bytes."""
    prefixes = np.lib.stride_tricks.sliding_window_view(data, depth)[starts]
    order = np.argsort(prefixes.view(f"S{depth}").ravel(), kind="stable")
    prefixes = prefixes[order]
    differs = prefixes[1:] != prefixes[:-1]
    first_diff = differs.argmax(axis=1)
    return order, np.append(
        0, np.where(differs[np.arange(len(first_diff)), first_diff], first_diff, depth)
    )


def longest_previous_factors(suffix_array: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Return the length of each position's longest match with any earlier position (Crochemore and Ilie, 2008).

    The longest match is always with the nearest smaller position before or after it in suffix order.
    """
    left_lcp = _match_with_previous_smaller(suffix_array, lcp)
    right_lcp = _match_with_previous_smaller(
        suffix_array[::-1], np.append(0, lcp[:0:-1])
    )[::-1]
    factors = np.empty_like(lcp)
    factors[suffix_array] = np.maximum(left_lcp, right_lcp)
    return factors


def _match_with_previous_smaller(positions: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Return each entry's LCP with the previous smaller position, using vectorised pointer jumping."""
    previous = np.arange(len(positions)) - 1
    lengths = lcp.copy()
    active = np.arange(len(positions))
    while len(
        active := active[
            (lengths[active] > 0) & (positions[previous[active]] > positions[active])
        ]
    ):
        skipped = previous[active]
        lengths[active], previous[active] = (
            np.minimum(lengths[active], lengths[skipped]),
            previous[skipped],
        )
    return lengths


def _gram_hashes(data: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash the ``ngram_size`` bytes at every position by repeatedly doubling the hashed span."""
    span = _WORD_BYTES if ngram_size >= _WORD_BYTES else 1
    words = np.ndarray(len(data) - span + 1, f"<u{span}", data, strides=1)
    hashes = mix64(words.astype(np.uint64) + GOLDEN)
    while span < ngram_size:
        step = min(span, ngram_size - span)
        prefix_hashes = hashes[:-step] * GOLDEN
        prefix_hashes ^= prefix_hashes >> 32
        hashes = np.add(prefix_hashes, hashes[step:], out=prefix_hashes)
        span = span + step
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span = span + step
    return values
