"""Test the pipeline on a synthetic corpus with one seeded case per stage."""

import random

import pytest

import corpus_pipeline
from callstrata.sources.scratch import materialise
from tests.llm.support import generate_random_words, with_conflicting_columns
from tests.support import make_df, collect_sorted_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
RNG = random.Random(0)
CLEAN_TEXTS = [" ".join(generate_random_words(RNG, 120)) for _ in range(14)]
PASSAGE = " ".join(generate_random_words(RNG, 55))
ITEM = " ".join(generate_random_words(RNG, 20))
TEXTS = dict(enumerate(CLEAN_TEXTS[:10])) | {
    20: None,
    21: "12 34 !!",
    22: "",
    30: CLEAN_TEXTS[0],
    31: f"{CLEAN_TEXTS[1]} extra",
    40: f"{CLEAN_TEXTS[10]}({PASSAGE})",
    41: f"{CLEAN_TEXTS[11]}[{PASSAGE}]",
    50: f"{CLEAN_TEXTS[12]} {ITEM}",
    60: " ".join(generate_random_words(RNG, 30_000)),
}


def write_folder(spark, folder, rows):
    with_conflicting_columns(make_df(spark, rows, DOCUMENTS_SCHEMA)).write.parquet(
        f"{folder}/documents.parquet"
    )
    make_df(spark, [(1, ITEM)], "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rows = [
        (doc_id, text, "aa" if doc_id else None, None, None)
        for doc_id, text in TEXTS.items()
    ]
    return write_folder(
        spark,
        tmp_path_factory.mktemp("corpus"),
        [*rows, rows[2], (None, CLEAN_TEXTS[13], "aa", "x", 1)],
    )


def test_each_stage_handles_its_seeded_case_and_preserves_schema(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    removed_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialise(stage(spark, docs, folder))
        assert output_df.dtypes == docs.dtypes
        removed_ids.append(
            {
                doc_id
                for (doc_id,) in set(collect_sorted_rows(docs, "doc_id"))
                - set(collect_sorted_rows(output_df, "doc_id"))
            }
        )
        docs = output_df
    assert removed_ids == [{20, 21, 22}, {30, 31, None}, set(), {50}]
    expected = {doc_id: TEXTS[doc_id] for doc_id in [*range(10), 40]} | {
        41: f"{CLEAN_TEXTS[11]}[]",
        60: TEXTS[60],
    }
    assert collect_sorted_rows(docs, "doc_id", "text", "n_chars") == [
        (doc_id, text, len(text)) for doc_id, text in expected.items()
    ]


def test_blocks_contain_all_retained_words(spark, folder):
    blocks = corpus_pipeline.run(spark, folder).collect()
    retained_text = " ".join(
        [*CLEAN_TEXTS[:10], TEXTS[40], f"{CLEAN_TEXTS[11]}[]", TEXTS[60]]
    )
    assert sorted(word for block in blocks for word in block.text.split()) == sorted(
        retained_text.split()
    )


def test_empty_corpus_produces_no_blocks(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_folder(spark, tmp_path, [])).count() == 0
