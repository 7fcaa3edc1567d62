"""Tests for language identification on synthetic languages and held-out documents."""

import random
from itertools import pairwise

import numpy as np
import pytest

from callstrata.llm.corpus import read_table
from callstrata.llm.languages import (
    identify_languages,
    filter_by_language,
    train_language_model,
)
from callstrata.llm.queries import document_languages
from callstrata.llm.viterbi import viterbi_decode
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    make_documents_df,
    generate_random_words,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted_rows

ALPHABETS = {"aa": "abcdeé", "bb": "eklmno", "cc": "абвгде"}
LABELLED_SCHEMA = "doc_id long, text string, lang string"


def generate_text(language, word_count, seed=0):
    return " ".join(
        generate_random_words(random.Random(seed), word_count, ALPHABETS[language])
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (doc_id, generate_text(language, 200, doc_id + 1), language)
        for doc_id, language in enumerate([*ALPHABETS] * 5)
    ]
    edge_case_rows = [
        (50, None, "aa"),
        (51, "12 + 3", "digits"),
        (52, "qqq", None),
        (None, "qqq", "bb"),
        rows[0],
    ]
    return train_language_model(
        with_conflicting_columns(make_df(spark, rows + edge_case_rows, LABELLED_SCHEMA))
    )


@pytest.mark.parametrize(("spread", "penalty"), [(10, 0), (10, 12), (2, 400)])
def test_viterbi_path_score_matches_reference_implementation(spread, penalty):
    scores = (
        np.random.default_rng(penalty).integers(-spread, 1, (1500, 3)).astype(np.int32)
    )
    bounds = [0, 1, 2, 128, 129, 300, 1500]
    labels = viterbi_decode(scores, np.array(bounds[:-1]), penalty)
    for start, stop in pairwise(bounds):
        best_scores = np.zeros(3)
        for row in scores[start:stop]:
            best_scores = np.maximum(best_scores, best_scores.max() - penalty) + row
        path = labels[start:stop]
        assert (
            scores[np.arange(start, stop), path].sum()
            - penalty * np.count_nonzero(np.diff(path))
            == best_scores.max()
        )


def test_splits_mixed_text_into_spans_but_ignores_isolated_foreign_word(spark, model):
    aa_text = generate_text("aa", 30)
    bb_text = generate_text("bb", 10)
    cc_text = generate_text("cc", 1)
    texts = [
        f"😀 {aa_text.upper()}, {bb_text} {cc_text}!",
        f"{aa_text} {generate_text('bb', 1)} {aa_text}",
    ]
    mixed, monolingual = (
        identify_languages(make_documents_df(spark, texts), model)
        .orderBy("doc_id")
        .collect()
    )
    spans = [(texts[0][span.start : span.stop], span.lang) for span in mixed.spans]
    assert spans == [(aa_text.upper(), "aa"), (bb_text, "bb"), (cc_text, "cc")]
    letter_counts = [len(part.replace(" ", "")) for part in (aa_text, bb_text, cc_text)]
    assert (mixed.lang_pred, mixed.score) == (
        "aa",
        pytest.approx(letter_counts[0] / sum(letter_counts)),
    )
    assert monolingual.spans == [(0, len(texts[1]), "aa")]


def test_long_text_is_not_truncated(spark, model):
    text = f"{generate_text('aa', 40_000)} {generate_text('bb', 160_000)}"
    prediction = identify_languages(make_documents_df(spark, [text]), model).first()
    assert prediction.lang_pred == "bb" and [
        span.lang for span in prediction.spans
    ] == ["aa", "bb"]


def test_edge_case_rows_get_defined_predictions_and_are_filtered(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ?! \u0301"),
        (4, "λόγος"),
        (5, "где"),
        (5, "где"),
        (None, "где"),
    ]
    docs = with_conflicting_columns(make_df(spark, rows, DOCUMENTS_SCHEMA))
    confident_cc = ("cc", pytest.approx(1))
    assert model.languages == ["aa", "bb", "cc"]
    assert collect_sorted_rows(
        identify_languages(docs, model), "doc_id", "lang_pred", "score"
    ) == [
        (None, *confident_cc),
        (1, "und", 0),
        (2, "und", 0),
        (3, "und", 0),
        (4, "aa", 0),
        (5, *confident_cc),
        (5, *confident_cc),
    ]
    assert collect_sorted_rows(filter_by_language(docs, model)) == collect_sorted_rows(
        docs.filter("text = 'где'")
    )
    assert filter_by_language(docs, model, ["aa"]).count() == 0


def test_predicts_undetermined_without_training_data(spark):
    empty_df = make_df(spark, [], LABELLED_SCHEMA)
    model = train_language_model(empty_df)
    assert collect_sorted_rows(
        identify_languages(make_documents_df(spark, ["word"]), model)
    ) == [(0, "und", 0, [])]
    assert identify_languages(empty_df, model).count() == 0


def test_accuracy_on_held_out_documents(spark, sample):
    held_out_df = (
        document_languages(spark, sample)
        .filter("held_out")
        .join(read_table(spark, sample, "documents"), "doc_id")
    )
    is_correct = [
        predicted == actual
        for predicted, actual in collect_sorted_rows(held_out_df, "lang_pred", "lang")
    ]
    assert len(is_correct) > 150 and np.mean(is_correct) > 0.98
