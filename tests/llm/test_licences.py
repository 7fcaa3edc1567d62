"""Tests for licence detection on wordings not seen during training."""

import pytest

from callstrata.llm.corpus import read_table
from callstrata.llm.licence_texts import generate_training_paragraphs
from callstrata.llm.licences import (
    classify_paragraphs,
    scan_licences,
    train_licence_model,
)
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted_rows


@pytest.fixture(scope="module")
def model(spark):
    return train_licence_model(spark)


def test_classifies_notices_by_family_and_other_text_as_unknown(spark, model):
    cases = {
        "You can use my code under the MIT licence.": "MIT",
        "# Licensed under the Apache\n# License, Version 2.0": "Apache",
        "Covered by version 3 of the GNU General Public License.": "GPL",
        "See the GNU Lesser General Public License for more details.": "LGPL",
        "SPDX-License-Identifier: AGPL-3.0-only": "AGPL",
        "Photo: CC BY 4.0": "CC-BY",
        "Text under Creative Commons Attribution-ShareAlike 4.0 International": "CC-BY-SA",
        "Shared as CC BY-NC-SA 4.0": "CC-BY-NC",
        "© 2024 Some Firm Ltd. ALL RIGHTS RESERVED": "proprietary",
        "Licensed under the Frobnicator Public License, version 3.": "unknown",
        "Researchers at MIT released a new version of their robot.": "unknown",
        "The general public has rights, and some seats are reserved.": "unknown",
    }
    actual = collect_sorted_rows(
        scan_licences(make_documents_df(spark, cases), model), "doc_id", "licence"
    )
    assert [licence for _, licence in actual] == list(cases.values())


def test_classifier_is_accurate_and_calibrated_on_unseen_paragraphs(spark, model):
    texts, families = zip(
        *set(generate_training_paragraphs(30, seed=5))
        - set(generate_training_paragraphs()),
        strict=True,
    )
    predictions = classify_paragraphs(make_documents_df(spark, texts), model).collect()
    is_correct = [row.family == families[row.doc_id] for row in predictions]
    assert sum(is_correct) >= 0.97 * max(
        len(predictions), len(families) - families.count("unknown")
    )
    assert sum(row.probability for row in predictions) == pytest.approx(
        sum(is_correct), rel=0.03
    )


def test_handles_edge_case_rows_and_multiple_notices(spark, model):
    multi_notice_text = (
        "word " * 200_000
        + "end.\nReleased under the MIT License.\n\nAll rights reserved\n\nAll rights reserved"
    )
    rows = [
        (1, multi_notice_text),
        (1, multi_notice_text),
        (2, None),
        (3, ""),
        (None, "All rights reserved."),
    ]
    licences_df = scan_licences(
        with_conflicting_columns(make_df(spark, rows, DOCUMENTS_SCHEMA)), model
    )
    assert collect_sorted_rows(licences_df, "doc_id", "families", "n_notices") == [
        (1, ["MIT", "proprietary"], 3),
        (2, [], 0),
        (3, [], 0),
    ]
    assert scan_licences(make_documents_df(spark, []), model).count() == 0


def test_custom_family_is_learned_but_not_confirmed_by_template(spark):
    examples = [
        (f"Use is bound by the house rules of branch {i}", "house") for i in range(40)
    ]
    model = train_licence_model(
        spark,
        make_df(spark, [*examples, (None, "house")], "text string, family string"),
    )
    result_df = classify_paragraphs(
        make_documents_df(spark, ["Use is bound by the house rules"]), model
    )
    assert collect_sorted_rows(result_df, "family", "confirmed") == [("house", False)]


def test_sample_families_match_notices_and_plan_has_no_python_udfs(
    spark, sample, model, settings, capsys
):
    phrases = {
        "Apache": "Apache License",
        "CC-BY-NC": "CC BY-NC",
        "GPL": "GNU General",
        "MIT": "MIT License",
    }
    phrases["proprietary"] = "rights reserved"
    docs = read_table(spark, sample, "documents")
    texts = collect_sorted_rows(docs, "doc_id", "text")
    licences_df = scan_licences(docs, model)
    assert collect_sorted_rows(licences_df, "doc_id", "families") == [
        (doc_id, [family for family, phrase in phrases.items() if phrase in text])
        for doc_id, text in texts
    ]
    settings({"spark.sql.maxPlanStringLength": "1000000"})
    licences_df.explain()
    plan = capsys.readouterr().out
    assert "FileScan" in plan and not any(
        keyword in plan for keyword in ("Python", "Arrow", "ExistingRDD")
    )
