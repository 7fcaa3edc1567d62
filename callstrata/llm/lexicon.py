"""Weighted lexicons and term matching for obfuscated text."""

import math
import re
import unicodedata
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import ahocorasick

# Homoglyphs and digits used as substitutes for Latin letters. "1" can replace either "i" or "l", so those
# two letters are folded together as well.
HOMOGLYPHS = {
    "a": "аαɑ4",
    "b": "вьβ8",
    "c": "сς",
    "d": "ԁ",
    "e": "еёєε3",
    "g": "ɡ9",
    "h": "нһ",
    "i": "іїιıӏ1l",
    "j": "ј",
    "k": "кκ",
    "m": "мμ",
    "n": "пη",
    "o": "оοσ0",
    "p": "рρ",
    "r": "г",
    "s": "ѕ5",
    "t": "тτ7",
    "u": "υս",
    "v": "ν",
    "w": "ԝω",
    "x": "хχ",
    "y": "уγ",
}
# Symbols used as substitutes for letters. Only replaced next to letters, since they are also ordinary punctuation.
SYMBOL_LETTERS = str.maketrans("@$!", "asi")
_SYMBOL_IN_WORD = re.compile(r"[@$!](?<![^\w]!)(?<!^!)[@$]?(?=[^\W\d_])")

# Word count at which each match's weight is scaled by 1/sqrt(2).
LENGTH_SCALE = 100


@dataclass(frozen=True)
class Lexicon:
    """Term ``weights`` in log-odds, and the log-odds ``bias`` for a text with no matches.

    A term is a word or phrase; a trailing ``*`` makes it a prefix match. Matches that fall within a match of one of
    the ``exceptions`` are ignored.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()
    bias: float = -4.0


# Common English insults, weighted by how likely they are to be abusive, with benign phrases as exceptions.
ENGLISH_INSULTS = Lexicon(
    weights={
        **dict.fromkeys(
            [
                "asshole*",
                "fuck you",
                "kill yourself",
                "piece of shit",
                "scumbag*",
                "go to hell",
            ],
            7.0,
        ),
        **dict.fromkeys(
            [
                "bastard*",
                "bitch*",
                "cretin*",
                "dumbass*",
                "idiot*",
                "imbecile*",
                "moron*",
                "scum",
            ],
            5.5,
        ),
        **dict.fromkeys(
            ["jerk", "loser*", "pathetic", "shut up", "stupid", "worthless"], 4.0
        ),
        **dict.fromkeys(
            ["clown", "disgusting", "dumb", "fool", "garbage", "trash", "ugly"], 2.5
        ),
    },
    exceptions=(
        "april fool*",
        "bastard sword*",
        "circus clown",
        "clown fish",
        "garbage can*",
        "garbage collect*",
        "idiot proof",
        "jerk chicken",
        "knee jerk",
        "pathetic fallacy",
        "pond scum",
        "soap scum",
        "take out the trash",
        "trash bag*",
        "trash can*",
        "ugly duckling",
    ),
)


class _CharFoldingTable(dict):
    """A ``str.translate`` table that computes and caches each character's mapping on first lookup."""

    def __missing__(self, code_point: int) -> str | None:
        character = chr(code_point)
        category = unicodedata.category(character)
        is_ignorable = category == "Cf" or "\u0300" <= character <= "\u036f"
        self[code_point] = folded = (
            None if is_ignorable else character if category[0] in "LMN" else " "
        )
        return folded


_CHAR_FOLDING_TABLE = _CharFoldingTable(
    {ord(glyph): letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs}
)


def folded_words(text: str) -> list[str]:
    """Tokenise text, folding case, styled forms, homoglyphs and leetspeak, and removing invisible characters.

    Accented letters are preserved because they distinguish words.
    """
    normalised = unicodedata.normalize("NFKC", text).casefold()
    return (
        _SYMBOL_IN_WORD.sub(
            lambda match: match[0].translate(SYMBOL_LETTERS), normalised
        )
        .translate(_CHAR_FOLDING_TABLE)
        .split()
    )


def length_discount(word_count: int) -> float:
    """Return the length normalisation factor for match weights, which downweights isolated matches in long texts."""
    return 1 / math.sqrt(1 + word_count / LENGTH_SCALE)


class Matcher:
    """An Aho-Corasick automaton that finds all terms and exception phrases in a single pass over a text."""

    def __init__(self, terms: Sequence[str], exceptions: Sequence[str]):
        self._automaton = ahocorasick.Automaton()
        for term_index, phrase in [
            *enumerate(terms),
            *((None, phrase) for phrase in exceptions),
        ]:
            if pattern := " ".join(folded_words(phrase)):
                suffix = "" if phrase.endswith("*") else " "
                self._automaton.add_word(
                    f" {pattern}{suffix}", (term_index, len(pattern), len(suffix))
                )
        self._automaton.make_automaton()

    def find(self, words: Sequence[str]) -> list[int]:
        """Return the term index of each match in the folded ``words``, excluding matches covered by exceptions."""
        if not len(self._automaton):
            return []
        text = f" {' '.join(words)} "
        matches, exception_mask = [], bytearray(len(text))
        for end_index, (term_index, length, suffix_length) in self._automaton.iter(
            text
        ):
            span = slice(
                end_index + 1 - suffix_length - length, end_index + 1 - suffix_length
            )
            if term_index is None:
                exception_mask[span] = b"\x01" * length
            else:
                matches.append((term_index, span))
        return [
            term_index for term_index, span in matches if not all(exception_mask[span])
        ]
