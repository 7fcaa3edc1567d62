"""Tests for benchmark decontamination. The questions in this module are synthetic."""

import random
import re
from contextlib import redirect_stdout
from io import StringIO

import pytest

from callstrata.llm.corpus import read_table
from callstrata.llm.decontamination import (
    ContaminationRules,
    drop_contaminated,
    find_contamination,
    find_leaks,
)
from callstrata.llm.queries import benchmark_contamination
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    make_documents_df,
    generate_random_words,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted_rows

ITEMS_SCHEMA = "item_id long, text string"
QUESTION_TEMPLATE = "{0} walks {2} {4} to school and {1} walks {3} {4}. How many {4} more does {5} walk than {1} on the way there?"
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format("Tom", "Ann", 12, 3, "miles", "Tom")
LONG_TEXT_WORDS = generate_random_words(random.Random(0), 60)
VERBATIM = (True, False)
CHANGED = (True, True)
CLEAN = (False, False)


@pytest.fixture(scope="module")
def benchmark(spark):
    items = [
        (1, ORIGINAL_QUESTION),
        (9, ORIGINAL_QUESTION),
        (2, " ".join(LONG_TEXT_WORDS)),
        (3, "Why not?"),
        (4, None),
        (5, ""),
    ]
    items += [
        (6, "1 2 3 4 5 6 7 8 9"),
        (7, "Which river flows slowly through Arvenmoor?"),
    ]
    return with_conflicting_columns(
        make_df(
            spark,
            [*items, (None, "an item that has no id is found all the same")],
            ITEMS_SCHEMA,
        )
    )


@pytest.mark.parametrize(
    "max_broadcast_bytes", [ContaminationRules.max_broadcast_bytes, 0]
)
def test_flags_only_verbatim_copies_and_consistent_rewrites(
    spark, benchmark, max_broadcast_bytes
):
    cases = {
        f"Homework. {ORIGINAL_QUESTION} Answer: 9": VERBATIM,
        ORIGINAL_QUESTION.lower().replace(" ", " |\n"): VERBATIM,
        ORIGINAL_QUESTION.upper(): VERBATIM,
        ORIGINAL_QUESTION.title(): VERBATIM,
        "Quiz night, first question: which river flows slowly through Arvenmoor? No phones, please.": VERBATIM,
        "Quiz night, first question: which river flows slowly through Belquay? No phones, please.": CHANGED,
        "We never learned which river flows slowly through the valley": CLEAN,
        "filler " * 100_000 + ORIGINAL_QUESTION: VERBATIM,
        " ".join(LONG_TEXT_WORDS[20:33]): VERBATIM,
        " ".join(LONG_TEXT_WORDS).title(): VERBATIM,
        "7 " * 50_000 + "1 2 3 4 5 6 7 8 9": VERBATIM,
        "why not": VERBATIM,
        "An item that has no id is found all the same.": VERBATIM,
        QUESTION_TEMPLATE.format(
            "Zoë", "Raj", "1,250.5", "seven", "km", "Zoë"
        ): CHANGED,
        QUESTION_TEMPLATE.format("Ann", "Tom", 4, 4, "miles", "Ann"): CHANGED,
        QUESTION_TEMPLATE.format("Zoë", "Raj", 8, 7, "km", "Eve"): CLEAN,
        QUESTION_TEMPLATE.format("Raj", "Raj", 8, 7, "km", "Raj"): CLEAN,
        "Eve walks 5 km to school and Raj walks home with the dog": CLEAN,
        " ".join(LONG_TEXT_WORDS[20:32]): CLEAN,
        "You may ask: why not? There is no reason at all, I think": CLEAN,
        "11 12 13 14 15 16 17 18 19": CLEAN,
        "": CLEAN,
        None: CLEAN,
    }
    result_df = find_contamination(
        make_documents_df(spark, cases),
        benchmark,
        ContaminationRules(max_broadcast_bytes=max_broadcast_bytes),
    )
    rows = collect_sorted_rows(result_df)
    assert [row[1:3] for row in rows] == list(cases.values())
    details = {text: row[3:] for text, row in zip(cases, rows, strict=True)}
    full_match = f"Homework. {ORIGINAL_QUESTION} Answer: 9"
    partial_match = " ".join(LONG_TEXT_WORDS[20:33])
    assert [details[text] for text in (full_match, partial_match, None)] == [
        ([1], 1.0),
        ([2], 13 / 60),
        ([], 0.0),
    ]


def test_matches_case_insensitive_brute_force_13_gram_search(spark):
    rng = random.Random(2)
    vocabulary = [
        *generate_random_words(rng, 30),
        "the",
        "of",
        "and",
        "7",
        "twelve",
        "miles",
    ]
    items = [rng.choices(vocabulary, k=40) for _ in range(10)]
    doc_words = []
    for _ in range(120):
        start = rng.randrange(25)
        passage = rng.choice(items)[start : start + rng.randint(10, 15)]
        doc_words.append(
            [*rng.choices(vocabulary, k=9), *passage, *rng.choices(vocabulary, k=9)]
        )

    def join_with_random_case(words):
        return " ".join(
            rng.choice([str.lower, str.title, str.upper])(word) for word in words
        )

    def get_ngrams(words):
        return {tuple(words[start : start + 13]) for start in range(len(words) - 12)}

    benchmark = make_df(
        spark, enumerate(map(join_with_random_case, items)), ITEMS_SCHEMA
    )
    result_df = find_contamination(
        make_documents_df(spark, map(join_with_random_case, doc_words)), benchmark
    )
    expected = [
        (doc_id,)
        for doc_id, words in enumerate(doc_words)
        if any(get_ngrams(words) & get_ngrams(item) for item in items)
    ]
    assert (
        30 < len(expected) < 90
        and collect_sorted_rows(result_df.where("contaminated"), "doc_id") == expected
    )


def test_plan_scans_documents_once_with_broadcast_join_and_no_python_udfs(
    spark, benchmark, small_sample, settings
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxPlanStringLength": "1000000",
        }
    )
    leaks_df = find_leaks.__wrapped__(
        read_table(spark, small_sample, "documents"), benchmark
    )
    with redirect_stdout(StringIO()) as explain_output:
        leaks_df.explain()
    plan_nodes = re.findall(
        r"FileScan|\w+Join|Python|Arrow|Pandas", explain_output.getvalue()
    )
    assert plan_nodes == ["BroadcastHashJoin", "FileScan", "FileScan"]


def test_rejects_window_larger_than_verbatim_tokens():
    with pytest.raises(ValueError, match="ascending"):
        ContaminationRules(window=20, verbatim_tokens=13)


def test_drop_contaminated_preserves_clean_rows(spark, benchmark):
    rows = [
        (1, ORIGINAL_QUESTION),
        (1, ORIGINAL_QUESTION),
        (2, "clean"),
        (2, "clean"),
        (3, None),
        (None, "lost"),
    ]
    docs = with_conflicting_columns(make_df(spark, rows, DOCUMENTS_SCHEMA))
    assert collect_sorted_rows(
        drop_contaminated(docs, benchmark)
    ) == collect_sorted_rows(docs.where("doc_id > 1").distinct())
    assert drop_contaminated(docs, benchmark.limit(0)).count() == 3
    assert find_contamination(docs.limit(0), benchmark).count() == 0


def test_sample_contamination_matches_substring_search(spark, sample):
    items = [
        text
        for (text,) in collect_sorted_rows(
            read_table(spark, sample, "benchmark"), "text"
        )
    ]
    docs = collect_sorted_rows(read_table(spark, sample, "documents"), "doc_id", "text")
    expected = [
        (doc_id,) for doc_id, text in docs if any(item in text for item in items)
    ]
    assert (
        expected
        and collect_sorted_rows(
            benchmark_contamination(spark, sample).where("contaminated"), "doc_id"
        )
        == expected
    )
