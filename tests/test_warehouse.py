"""Tests for loading staged files from disk into typed warehouse tables."""

import gzip
import os

import pytest

from callstrata.layers.network import Network
from callstrata.plans.warehouse import (
    LoadAbortedError,
    LoadCounts,
    StagedFileLoader,
    publish,
)
from callstrata.plans.warehouse_history import QUARANTINE, merge_folder, tower_hours
from callstrata.sources.csv_files import export_csv
from callstrata.sources.files import Journal
from callstrata.sources.staged import read_staged_lines
from callstrata.sources.tables import Namespace
from tests.awkward import GOOD_LINE, GOOD_LINES
from tests.support import (
    assert_matches_sql,
    list_data_files,
    collect_sorted_rows,
    stopping,
)


@pytest.fixture
def stage(tmp_path):
    stage_dir = tmp_path / "the stage"
    stage_dir.mkdir()
    return stage_dir


def upload(stage, file_name, lines):
    content = "\n".join(["any header", *lines, ""]).encode()
    (stage / file_name).write_bytes(
        gzip.compress(content) if file_name.endswith(".gz") else content
    )


def test_each_file_is_loaded_once(namespace, stage):
    upload(stage, "first [1] 100%.csv", GOOD_LINES)
    upload(stage, "second.csv.gz", [GOOD_LINE])
    upload(stage, "notes.txt", ["not a table"])
    assert StagedFileLoader(namespace).load_folder(str(stage)) == LoadCounts(
        files=2, rows=6
    )
    assert StagedFileLoader(namespace).load_folder(str(stage)) == LoadCounts()
    upload(stage, "second.csv.gz", GOOD_LINES)
    upload(stage, "third.csv", [GOOD_LINE])
    assert StagedFileLoader(namespace).load_folder(str(stage)) == LoadCounts(
        files=1, rows=1
    )
    assert StagedFileLoader(namespace).rows().count() == 7


def test_invalid_file_commits_no_rows_until_corrected(namespace, stage):
    loader = StagedFileLoader(namespace)
    upload(stage, "good.csv", [GOOD_LINE])
    upload(stage, "bad.csv", [GOOD_LINE, "", GOOD_LINE])
    with pytest.raises(LoadAbortedError, match=r"bad.csv \(line 3\)"):
        loader.load_folder(str(stage), abort_all=True)
    assert loader.rows().count() == 0
    assert loader.load_folder(str(stage)) == LoadCounts(
        files=1, rows=1, aborted_files=1
    )
    upload(stage, "bad.csv", [GOOD_LINE, GOOD_LINE])
    assert loader.load_folder(str(stage)) == LoadCounts(files=1, rows=2)
    assert collect_sorted_rows(loader.history(), "file_name", "status") == [
        ("bad.csv", "aborted"),
        ("bad.csv", "loaded"),
        ("good.csv", "loaded"),
    ]


def test_load_interrupted_before_commit_is_retried_without_loss_or_duplicates(
    spark, namespace, stage
):
    loader = StagedFileLoader(namespace)
    upload(stage, "first.csv", GOOD_LINES)
    with stopping(Journal, "append"):
        loader.load_folder(str(stage))
    assert loader.rows().count() == 0
    upload(stage, "second.csv", [GOOD_LINE])
    assert loader.load_folder(str(stage)) == LoadCounts(files=2, rows=6)
    assert spark.table(f"{namespace.name}.warehouse_tower_hour").count() == 6


def test_line_numbers_are_preserved_across_input_splits(spark, settings, stage):
    settings({"spark.sql.files.maxPartitionBytes": "200"})
    upload(stage, "long.csv", map(str, range(2, 500)))
    lines_df = read_staged_lines(spark, [str(stage / "long.csv")])
    assert collect_sorted_rows(lines_df, "line_no", "line") == [
        (1, "any header"),
        *((n, str(n)) for n in range(2, 500)),
    ]


def test_publish_is_idempotent(spark, namespace, stage, tmp_path):
    upload(stage, "gold.csv", [GOOD_LINE])
    StagedFileLoader(namespace).load_folder(str(stage))
    target = (
        f"{namespace.name}_warehouse",
        str(tmp_path / "warehouse"),
        str(tmp_path / "outbox"),
    )
    for _ in range(2):
        assert publish(spark, StagedFileLoader(namespace).rows(), *target).first() == (
            1,
            4,
            1,
            25.0,
            1,
            0,
            1,
            0,
        )
    assert spark.table(f"{target[0]}.worst_hour").first().tower_id == "T1"


@pytest.mark.parametrize(("files", "written"), [(1, 1), (None, 3)])
def test_single_and_multi_file_exports_are_loaded_once(
    spark, namespace, awkward, stage, files, written
):
    row_count = export_csv(
        Network(spark, awkward).gold.repartition(3), str(stage), files
    )
    assert len(list_data_files(stage)) == written
    assert [StagedFileLoader(namespace).load_folder(str(stage)) for _ in range(2)] == [
        LoadCounts(written, row_count),
        LoadCounts(),
    ]
    assert_matches_sql(StagedFileLoader(namespace).rows(), awkward, "export_gold_csv")


def test_history_keeps_latest_upload_despite_out_of_order_arrival_and_failure(
    namespace, stage, caplog
):
    def upload_with_mtime(mtime, file_name, call_count, *extra_lines):
        upload(
            stage,
            file_name,
            [GOOD_LINE.replace(",4,", f",{call_count},"), *extra_lines],
        )
        os.utime(stage / file_name, (mtime, mtime))

    upload_with_mtime(2, "newer.csv", 20, GOOD_LINE.replace("T1", ""))
    upload_with_mtime(3, "broken.csv", 30, "oops")
    with stopping(Namespace, "append", after=1):
        merge_folder(namespace, str(stage))
    assert (
        merge_folder(namespace, str(stage)) == LoadCounts(1, 2, 1)
        and "broken.csv (line 3)" in caplog.text
    )
    upload_with_mtime(1, "older.csv", 10, GOOD_LINE.replace("T1", "T2"))
    assert [merge_folder(namespace, str(stage)) for _ in range(2)] == [
        LoadCounts(1, 2),
        LoadCounts(),
    ]
    assert collect_sorted_rows(
        tower_hours(namespace), "tower_id", "calls", "upload_id"
    ) == [("T1", 20, 2000), ("T2", 4, 1000)]
    assert collect_sorted_rows(namespace.read(QUARANTINE), "file_name", "line_no") == [
        ("newer.csv", 3)
    ]
