"""Test the CLI end to end over the lifecycle of a small deployment."""

import os
from datetime import UTC, datetime
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from callstrata.cli import main
from callstrata.layers.checks import CountMismatchError
from callstrata.plans import silver_store
from callstrata.schemas import CALL_TEXT, TOWER_CHANGES, TOWER_TEXT
from tests.support import make_arrow_table, call, collect_sorted_rows, stopping, tower

REBUILD_COMMAND = "rebuild {tables} --landing {folder}/landing --export {folder}/export"


class CliRunner:
    """Runs CLI commands against a single deployment in a local directory."""

    def __init__(self, spark, folder, capsys):
        self.spark = spark
        self.folder = folder
        self.capsys = capsys
        self.namespace = f"shell_{uuid4().hex}"

    def run(self, command):
        table_args = f"--tables {self.folder}/tables --namespace {self.namespace}"
        main(command.format(folder=self.folder, tables=table_args).split())
        return self.capsys.readouterr().out

    def result(self, command, *columns):
        output_dir = self.folder / uuid4().hex
        self.run(f"{command} {{tables}} --output {output_dir}")
        return collect_sorted_rows(self.spark.read.parquet(str(output_dir)), *columns)

    def table(self, name, *columns):
        return collect_sorted_rows(
            self.spark.table(f"{self.namespace}.{name}"), *columns
        )

    def write(self, relative_path, schema, *rows):
        path = self.folder / relative_path
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(
            "".join(
                f"{','.join(row[: len(schema)])}\n" for row in [schema.names, *rows]
            )
        )
        return path


@pytest.fixture
def shell(spark, tmp_path, capsys):
    return CliRunner(spark, tmp_path, capsys)


@pytest.fixture
def deployed(shell):
    """Build a deployment with one tower in the city "North" and one call."""
    shell.write("landing/towers/all.csv", TOWER_TEXT, tower("TA"))
    shell.write("landing/calls/first.csv", CALL_TEXT, call("landed"))
    shell.run(REBUILD_COMMAND)
    return shell


def test_generate_rebuild_merge_recover_stream_report_and_score(shell):
    shell.run(
        "generate --landing {folder}/landing --cities North --towers 3 --first-day 2025-06-01 --last-day 2025-06-01 "
        "--calls-per-channel 1 1 1 --subscribers 50"
    )
    shell.run(f"{REBUILD_COMMAND} --expect silver_calls 525")

    shell.write(
        "delivery/new.csv",
        CALL_TEXT,
        call("c1", "T001", "2025-06-02 09:00:00", cause="DROPPED"),
    )
    assert "valid=1" in shell.run("merge {tables} --calls {folder}/delivery")
    shell.write("landing/towers/new.csv", TOWER_TEXT, tower("T999", "South"))
    assert "valid=1" in shell.run("recover {tables} --register {folder}/landing/towers")
    shell.write("inbox/new.csv", CALL_TEXT, call("c2", "T002", "2025-06-01 09:00:00"))
    shell.run("stream {tables} --inbox {folder}/inbox")

    assert shell.result("report overall_totals", "total_calls") == [(528,)]
    assert "aborted_files=0" in shell.run("load {tables} --staging {folder}/export")
    assert (
        sum(calls for (calls,) in shell.table("warehouse_tower_hour", "calls")) == 525
    )
    shell.run("sync {tables} --staging {folder}/export")
    assert sum(calls for (calls,) in shell.table("warehouse_history", "calls")) == 528
    dashboard_output = shell.run("dashboard {tables} --cities South")
    assert "T999" in dashboard_output and "T001" not in dashboard_output
    assert shell.result("report list_towers --cities South") == [("T999",)]
    assert (
        shell.result(
            "report gold_preview --cities North --towers T003 T999", "tower_id"
        )
        == [("T003",)] * 24
    )

    shell.run("train {tables} --model {folder}/model")
    risks = shell.result("score --model {folder}/model", "risk")
    assert len(risks) == 528 and 0 < risks[0][0] < risks[-1][0] < 1


def test_updated_tower_is_not_duplicated(deployed):
    deployed.write("register/all.csv", TOWER_TEXT, tower("TA", "South", capacity="4"))
    deployed.run("recover {tables} --register {folder}/register")
    deployed.write(
        "delivery/new.csv", CALL_TEXT, call("merged", start="2025-01-02 09:00:00")
    )
    deployed.run("merge {tables} --calls {folder}/delivery")
    assert deployed.result("report top_towers", "tower_id", "city", "calls") == [
        ("TA", "South", 2)
    ]
    assert deployed.table("gold_tower_hour", "utilisation") == [(0.25,)] * 2

    deployed.write("register/all.csv", TOWER_TEXT, tower("TB"))
    with pytest.raises(CountMismatchError, match="missing from the register"):
        deployed.run("recover {tables} --register {folder}/register")


def test_rebuild_preserves_streamed_calls_merged_calls_and_tower_changes(deployed):
    deployed.write(
        "inbox/new.csv", CALL_TEXT, call("streamed"), call("landed", cause="DROPPED")
    )
    deployed.run("stream {tables} --inbox {folder}/inbox")
    deployed.write("delivery/new.csv", CALL_TEXT, call("merged", "TB"))
    pq.write_table(
        make_arrow_table([(1, *tower("TB"), datetime(2025, 1, 1))], TOWER_CHANGES),
        deployed.folder / "changes",
    )
    input_args = "--calls {folder}/delivery --tower-changes {folder}/changes"
    deployed.run("increment {tables} --export {folder}/export " + input_args)
    gold_before_rebuild = deployed.table("gold_tower_hour")

    deployed.run(REBUILD_COMMAND)
    deployed.run("stream {tables} --inbox {folder}/inbox")
    assert deployed.table("silver_calls", "call_id", "is_dropped") == [
        ("landed", 0),
        ("merged", 0),
        ("streamed", 0),
    ]
    assert deployed.table("gold_tower_hour") == gold_before_rebuild
    assert "valid=0" in deployed.run("merge {tables} --calls {folder}/delivery")
    assert deployed.result("report tower_history", "tower_id", "version") == [
        ("TA", 1),
        ("TB", 1),
    ]


def test_report_counts_call_once_after_interrupted_retraction(deployed):
    os.utime(
        deployed.write("inbox/early.csv", CALL_TEXT, call("landed", cause="DROPPED")),
        (1e9, 1e9),
    )
    with pytest.raises(StreamingQueryException), stopping(silver_store, "_remove"):
        deployed.run("stream {tables} --inbox {folder}/inbox")
    assert len(deployed.table("silver_calls")) == 2
    assert deployed.result("report rate_by_load_at_start", "calls", "drops") == [(1, 1)]


@pytest.mark.parametrize("session_zone", ["America/New_York", "Asia/Tokyo"])
def test_ingestion_time_uses_network_time_zone_not_session_time_zone(
    deployed, settings, session_zone
):
    settings({"spark.sql.session.timeZone": session_zone})
    arrival_ts = datetime(2026, 3, 7, 21, tzinfo=UTC).timestamp()
    os.utime(
        deployed.write("inbox/new.csv", CALL_TEXT, call("streamed")),
        (arrival_ts, arrival_ts),
    )
    deployed.run("stream {tables} --inbox {folder}/inbox --time-zone Asia/Kathmandu")
    assert deployed.table("silver_calls", "call_id", "_ingested_at")[1] == (
        "streamed",
        datetime(2026, 3, 8, 2, 45),
    )


def test_query_runs_against_data_directory(spark, awkward, capsys):
    main(["query", "warehouse_load_report", "--data", awkward])
    assert "fixed.csv.gz" in capsys.readouterr().out


def test_report_raises_when_tables_are_missing(shell):
    with pytest.raises(FileNotFoundError, match="gold_tower_hour"):
        shell.run("report watchlist {tables}")
