"""Tokenisation of texts into single-script words, and feature hashing of their character n-grams."""

import sys
import unicodedata
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from callstrata.llm.batches import GOLDEN, lengths_to_offsets, run_starts

# Unicode blocks for each script, as inclusive code point ranges. Letters outside these ranges count as "Other".
SCRIPT_RANGES = {
    "Other": [],
    "Latin": [
        (0x0041, 0x036F),
        (0x1E00, 0x1EFF),
        (0x2C60, 0x2C7F),
        (0xA720, 0xA7FF),
        (0xFF21, 0xFF5A),
    ],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F), (0xA640, 0xA69F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
# Script ids start at 1; 0 is reserved for word separators.
NUM_SCRIPT_IDS = len(SCRIPT_RANGES) + 1
NGRAM_ORDERS = 5
_LAST_PLANE_WITH_LETTERS = 3


class Words(NamedTuple):
    """The words in a batch of texts, in order. ``start`` and ``stop`` are code point offsets within the word's text.

    ``spelling`` indexes the vocabulary of distinct lowercase words. These are concatenated in ``characters``, each
    preceded by a zero separator whose offset is in ``spelling_starts``, with a trailing zero after the last word.
    """

    text: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    letters: np.ndarray
    script: np.ndarray
    spelling: np.ndarray
    characters: np.ndarray
    spelling_starts: np.ndarray

    def gram_buckets(self, hash_bits: int) -> Iterator[np.ndarray]:
        """Yield, per n-gram order, the hash bucket at each offset in ``characters``; 0 if the n-gram overruns its word."""
        padded = np.append(self.characters, np.zeros(NGRAM_ORDERS, np.uint32))
        size = len(self.characters)
        hashes = np.zeros(size, np.uint64)
        within_word = np.arange(size) < size - 1
        for offset in range(NGRAM_ORDERS):
            hashes = (hashes + padded[offset : offset + size] + 1) * GOLDEN
            if offset > 1:
                within_word &= padded[offset - 1 : offset - 1 + size] != 0
            yield np.where(within_word, (hashes >> (64 - hash_bits)).view(np.int64), 0)


class Alphabet:
    """Script and lowercase lookup tables, indexed by code point, for vectorised tokenisation."""

    def __init__(self):
        characters = [
            chr(code_point)
            for code_point in range((_LAST_PLANE_WITH_LETTERS + 1) << 16)
        ]
        categories = np.array(
            [unicodedata.category(character)[0] for character in characters]
        )
        scripts = np.ones(len(characters), np.uint8)
        for script_id, ranges in enumerate(SCRIPT_RANGES.values(), start=1):
            for first, last in ranges:
                scripts[first : last + 1] = script_id
        self._scripts = np.pad(
            scripts * np.isin(categories, ["L", "M"]),
            (0, sys.maxunicode + 1 - len(characters)),
        )
        self._is_letter = categories == "L"
        self._lower = np.array(
            [ord(character.lower()[0]) for character in characters], np.uint32
        )

    def split(self, texts: Sequence[str]) -> Words:
        """Tokenise texts into runs of letters and combining marks from a single script."""
        code_points = np.frombuffer(
            "\n".join([*texts, ""]).encode("utf-32-le"), np.uint32
        )
        scripts = self._scripts.take(code_points)
        script_starts = run_starts(scripts)
        word_runs = np.flatnonzero(scripts[script_starts])
        start = script_starts[word_runs]
        stop = script_starts[word_runs + 1]
        text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
        text = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(start, text_starts))
        )

        word_chars = code_points[scripts != 0]
        word_offsets = lengths_to_offsets(stop - start)
        mark_counts = np.diff(
            np.searchsorted(
                np.flatnonzero(~self._is_letter.take(word_chars)), word_offsets
            )
        )
        buffers = [
            None,
            pa.py_buffer(word_offsets * 4),
            pa.py_buffer(self._lower.take(word_chars)),
        ]
        encoded = pa.Array.from_buffers(
            pa.large_binary(), len(start), buffers
        ).dictionary_encode()
        _, offsets, data = encoded.dictionary.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(encoded.dictionary) + 1) // 4
        return Words(
            text=text,
            start=start - text_starts[text],
            stop=stop - text_starts[text],
            letters=stop - start - mark_counts,
            script=scripts[start],
            spelling=encoded.indices.to_numpy(),
            characters=np.insert(
                np.frombuffer(data or b"", np.uint32, offsets[-1]), offsets, 0
            ),
            spelling_starts=offsets[:-1] + np.arange(len(offsets) - 1),
        )
