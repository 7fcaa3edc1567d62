"""Tests for the corpus operator CLI."""

from callstrata.llm.__main__ import main
from callstrata.llm.corpus import read_table
from tests.support import collect_sorted_rows


def test_embedding_duplicates_writes_one_row_per_vector(spark, small_sample, tmp_path):
    main(
        [
            "embedding_duplicates",
            "--data",
            small_sample,
            "--output",
            str(tmp_path / "groups"),
        ]
    )
    output_df = spark.read.parquet(str(tmp_path / "groups"))
    assert output_df.columns == ["vec_id", "n_links", "component_id", "kept"]
    assert collect_sorted_rows(output_df, "vec_id") == collect_sorted_rows(
        read_table(spark, small_sample, "embeddings"), "vec_id"
    )
