"""Test toxicity scoring. All insults and obfuscated spellings here are synthetic test data."""

import math
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from callstrata.llm.corpus import read_table
from callstrata.llm.lexicon import ENGLISH_INSULTS, Lexicon, Matcher, folded_words
from callstrata.llm.queries import toxicity_scores
from callstrata.llm.toxicity import learn_lexicon, score_toxicity
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    make_documents_df,
    generate_random_words,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted_rows

LABELS_SCHEMA = "doc_id long, toxic int"


def find_matched_terms(text, lexicon=ENGLISH_INSULTS):
    terms = list(lexicon.weights)
    return [
        terms[index]
        for index in Matcher(terms, lexicon.exceptions).find(folded_words(text))
    ]


@pytest.mark.parametrize(
    ("text", "term"),
    [
        ("you 1d10t", "idiot*"),
        ("іdіоts", "idiot*"),
        ("ＳＴＵＰＩＤ", "stupid"),
        ("$tup!d", "stupid"),
        ("mo\u200bro\u00adn", "moron*"),
        ("105er", "loser*"),
        ("p@thetic!!", "pathetic"),
        ("scum$$$", "scum"),
        ("SHUT,\n up", "shut up"),
    ],
)
def test_matches_obfuscated_terms(text, term):
    assert find_matched_terms(text) == [term]


def test_terms_match_whole_words_and_exceptions_suppress_only_their_own_match():
    assert find_matched_terms("an oxymoron, foolproof and trashy") == []
    assert find_matched_terms("the trash cans by the pond scum") == []
    assert find_matched_terms(
        "idiot-proof, you idiot; garbage collection is garbage"
    ) == ["idiot*", "garbage"]
    assert find_matched_terms("anything", Lexicon({})) == []


@given(st.lists(st.sampled_from(["a", "b", "ab", "abc", "c"]), max_size=20))
def test_automaton_matches_brute_force_search(words):
    terms = ["a", "a b", "ab*", "b a*", "c c"]
    line = " ".join(words) + " "
    word_starts = [
        offset for offset in range(len(line)) if offset == 0 or line[offset - 1] == " "
    ]
    patterns = [term[:-1] if term.endswith("*") else f"{term} " for term in terms]
    expected = [
        index
        for index, pattern in enumerate(patterns)
        for start in word_starts
        if line.startswith(pattern, start)
    ]
    assert sorted(Matcher(terms, ()).find(words)) == expected


def test_scores_are_length_normalised_and_cover_edge_case_rows(spark):
    rows = [
        (1, "bad bad"),
        (1, "bad bad"),
        (2, "fine " * 200_000 + "bad"),
        (3, ""),
        (4, None),
        (None, "bad apple"),
    ]
    lexicon = Lexicon({"bad": 3.0}, ["bad apple"], bias=-2.0)
    scores_df = score_toxicity(
        with_conflicting_columns(make_df(spark, rows, DOCUMENTS_SCHEMA)), lexicon
    )

    def expected_score(n_matches, n_words):
        return pytest.approx(
            1 / (1 + math.exp(2 - 3 * n_matches / math.sqrt(1 + n_words / 100)))
        )

    assert collect_sorted_rows(scores_df) == [
        (None, expected_score(0, 2), 0, []),
        *[(1, expected_score(2, 2), 2, ["bad"])] * 2,
        (2, expected_score(1, 200_001), 1, ["bad"]),
        (3, expected_score(0, 0), 0, []),
        (4, expected_score(0, 0), 0, []),
    ]
    assert score_toxicity(make_documents_df(spark, [])).count() == 0


def test_learn_lexicon_finds_stem_and_ignores_words_from_heavily_duplicated_text(spark):
    rng = random.Random(1)
    duplicated_words = generate_random_words(rng, 40)
    clean_docs = [generate_random_words(rng, 40) for _ in range(150)]
    toxic_docs = [
        generate_random_words(rng, 40)
        + [f"zxyv{suffix}" for suffix in generate_random_words(rng, 2)]
        for _ in range(30)
    ]
    texts = [
        *map(
            " ".join,
            clean_docs + toxic_docs + [[*duplicated_words, "idiot", "moron"]] * 40,
        ),
        None,
    ]
    labels = make_df(
        spark,
        [*((n, int(n >= 150)) for n in range(221)), (3, None), (None, 1), (160, 0)],
        LABELS_SCHEMA,
    )
    lexicon = learn_lexicon(
        with_conflicting_columns(make_documents_df(spark, texts)), labels
    )
    assert lexicon.weights.keys() - ENGLISH_INSULTS.weights.keys() == {"zxyv*"}
    scores_df = score_toxicity(
        make_documents_df(
            spark, ["a zxyvling and a ZXYV0T", " ".join(duplicated_words)]
        ),
        lexicon,
    )
    assert [
        score >= 0.7 for _, score in collect_sorted_rows(scores_df, "doc_id", "score")
    ] == [True, False]


def test_learn_lexicon_adds_exception_for_benign_word_with_toxic_prefix(spark):
    rng = random.Random(2)
    clean_docs = [
        generate_random_words(rng, 40) + ["zxyvand"] * (n % 10 == 0) for n in range(200)
    ]
    toxic_docs = [
        generate_random_words(rng, 40)
        + [f"zxyv{suffix}" for suffix in generate_random_words(rng, 1)]
        for _ in range(40)
    ]
    labels = make_df(spark, [(n, int(n >= 200)) for n in range(240)], LABELS_SCHEMA)
    lexicon = learn_lexicon(
        make_documents_df(spark, map(" ".join, clean_docs + toxic_docs)),
        labels,
        seed=Lexicon({}),
    )
    assert (list(lexicon.weights), lexicon.exceptions) == (["zxyv*"], ("zxyvand",))
    scores_df = score_toxicity(
        make_documents_df(
            spark, ["what a zxyvling", "zxyvand after Zxyvand", "a zxyvander"]
        ),
        lexicon,
    )
    assert [
        score >= 0.7 for _, score in collect_sorted_rows(scores_df, "doc_id", "score")
    ] == [True, False, True]


@pytest.mark.parametrize("labels", [[], [(0, 0)], [(0, 1), (1, None)]])
def test_learn_lexicon_returns_seed_unless_both_classes_are_present(spark, labels):
    assert (
        learn_lexicon(
            make_documents_df(spark, ["a", "b"]), make_df(spark, labels, LABELS_SCHEMA)
        )
        == ENGLISH_INSULTS
    )


def test_predicts_held_out_labels(spark, sample):
    held_out_df = (
        toxicity_scores(spark, sample)
        .filter("held_out")
        .join(read_table(spark, sample, "labels"), "doc_id")
    )
    outcomes = collect_sorted_rows(held_out_df, "toxic", "predicted")
    assert outcomes.count((0, 1)) <= 1 and outcomes.count((1, 1)) > outcomes.count(
        (1, 0)
    )
