"""Tests for the landing zone, bronze ingestion, CSV export and daily rebuild job."""

import csv
import hashlib
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from callstrata.layers.bronze import cast_columns_to_string
from callstrata.layers.checks import CountMismatchError
from callstrata.plans import queries, stages
from callstrata.plans.rebuild import RebuildSettings, daily_rebuild
from callstrata.plans.stages import Landing
from callstrata.plans.tables import BRONZE_CALLS, GOLD_TOWER_HOUR, SILVER_REJECTS
from callstrata.reports.reliability import overall_totals, watchlist
from callstrata.schemas import CALL_TEXT, GOLD, RAW_CALLS, TOWER_TEXT
from callstrata.sources.csv_files import read_export, read_raw_csv
from callstrata.standins.calls import (
    LOAD_TEST_PATTERN,
    CallPattern,
    generate_calls,
    plan_traffic,
)
from callstrata.standins.faults import render_raw_calls, inject_standard_faults
from callstrata.standins.queries import inject_call_faults, stand_in_towers
from callstrata.standins.towers import generate_towers
from tests.awkward import generate_edge_case_feeds
from tests.support import (
    assert_same_rows,
    call,
    list_data_files,
    make_df,
    collect_sorted_rows,
    stopping,
    tower,
)


@pytest.fixture
def job(namespace, tmp_path):
    return RebuildSettings(
        namespace.name,
        namespace.location,
        str(tmp_path / "landing"),
        str(tmp_path / "export"),
    )


def write_landing_data(spark, job, calls, towers=("TA",)):
    landing = Landing(job.landing_folder)
    landing.land_calls(make_df(spark, calls, RAW_CALLS))
    landing.land_towers(make_df(spark, map(tower, towers), TOWER_TEXT))


@pytest.mark.parametrize(
    ("query", "feed", "fields"),
    [
        (queries.bronze_calls, "raw_calls", CALL_TEXT.names),
        (queries.bronze_towers, "raw_towers", TOWER_TEXT.names),
    ],
)
def test_bronze_preserves_all_rows_and_raw_values(spark, awkward, query, feed, fields):
    raw_rows = [
        [value or None for value in row[: len(fields)]]
        for row in generate_edge_case_feeds()[feed]
    ]
    expected_rows = [
        (*row, hashlib.sha256("||".join(filter(None, row)).encode()).hexdigest())
        for row in raw_rows
    ]
    bronze_df = query(spark, awkward)
    assert_same_rows(
        collect_sorted_rows(bronze_df, *fields, "_row_hash"), expected_rows
    )
    paths, ingestion_times = zip(
        *collect_sorted_rows(bronze_df, "_source_file", "_ingested_at"), strict=True
    )
    assert (
        all(path.endswith(".csv") for path in paths) and len(set(ingestion_times)) == 1
    )


def test_embedded_line_break_does_not_split_record(spark, namespace, job):
    write_landing_data(
        spark, job, [call("#1", cause='two\r\n"lines"'), call(None, *[None] * 7)]
    )
    assert (
        stages.ingest(
            namespace, BRONZE_CALLS, Landing(job.landing_folder).calls, landed=2
        ).size
        == 2
    )
    assert collect_sorted_rows(
        namespace.read(BRONZE_CALLS), "call_id", "end_cause"
    ) == [(None, None), ("#1", 'two  "lines"')]


def test_ingest_maps_columns_per_file_and_reports_invalid_headers(
    spark, namespace, settings, tmp_path, caplog
):
    settings({"spark.sql.files.maxPartitionBytes": "150"})
    columns = CALL_TEXT.names
    values = ["c1", "S1", "TA", "soon", " 60", "NORMAL", "MO", "4G"]
    files = {
        "plain.csv": [columns, *[values] * 9, [], columns],
        "reversed 100%.csv": [
            [],
            [column.upper() for column in columns[::-1]],
            values[::-1],
        ],
        "wider.csv": [['"Note, a.b"', *columns], ["x", *values]],
        "short.csv": [columns[1:], values[1:]],
        "twice.csv": [[*columns, "Tower_ID"], [*values, "TB"]],
        "headless.csv": [values, columns],
    }
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    for file_name, lines in files.items():
        (input_dir / file_name).write_text(
            "".join(f"{','.join(line)}\n" for line in lines)
        )
    with pytest.raises(stages.HeaderMismatchError, match="refused in all: 3"):
        stages.ingest(namespace, BRONZE_CALLS, str(input_dir))

    bronze_df = stages.ingest(
        namespace, BRONZE_CALLS, str(input_dir), skip_refused=True
    ).rows
    assert collect_sorted_rows(bronze_df, *columns, "`note, a.b`") == [
        *[(*values, None)] * 10,
        (*values, "x"),
        (*columns, None),
    ]
    assert bronze_df.select("_row_hash").distinct().count() == 2
    assert "short.csv lacks ['call_id'] and repeats []" in caplog.text
    assert "twice.csv lacks [] and repeats ['tower_id']" in caplog.text


def test_daily_rebuild_maps_reordered_columns_and_rejects_unknown_header(spark, job):
    write_landing_data(spark, job, [])
    csv_path = Path(job.landing_folder, "calls", "delivered.csv")
    header = "tower_id,subscriber_id,call_id,start_ts,duration_seconds,end_cause,direction,technology"
    csv_path.write_text(f"{header}\nTA,S1,c1,2025-01-01 09:00:00,60,NORMAL,MO,4G\n")
    assert daily_rebuild(spark, job)["silver_calls"] == 1
    csv_path.write_text("h\nc1,S1,TA,2025-01-01 09:00:00,60,NORMAL,MO,4G\n")
    with pytest.raises(stages.HeaderMismatchError, match="delivered.csv"):
        daily_rebuild(spark, job)


def test_export_writes_standard_csv_and_replaces_previous_export(spark, namespace, job):
    row = (
        "T1",
        ' Silo "B", c:\\ ',
        None,
        "",
        2,
        date(2025, 1, 1),
        9,
        3,
        None,
        None,
        1,
        0.5,
        1e-5,
    )
    namespace.overwrite(GOLD_TOWER_HOUR, make_df(spark, [row] * 6, GOLD))
    stages.export_gold(namespace, job.export_folder, files=3)
    stages.export_gold(namespace, job.export_folder, files=1)
    (path,) = list_data_files(job.export_folder)
    expected_fields = [
        "T1",
        ' Silo "B", c:\\ ',
        "",
        "",
        "2",
        "2025-01-01",
        "9",
        "3",
        "",
        "",
        "1",
        "0.5",
        "1.0E-5",
    ]
    assert list(csv.reader(path.read_text().splitlines())) == [
        GOLD.names,
        *[expected_fields] * 6,
    ]


def test_export_does_not_overwrite_directory_with_unrelated_files(namespace, tmp_path):
    (tmp_path / "notes.csv").write_text("precious")
    with pytest.raises(FileExistsError):
        stages.export_gold(namespace, str(tmp_path))
    assert (tmp_path / "notes.csv").read_text() == "precious"


def test_rebuild_resumes_from_failed_stage_and_restarts_after_success(
    spark, namespace, job
):
    write_landing_data(spark, job, [call("c1"), call("c1"), call("c2", seconds="NA")])
    with stopping(stages, "build_gold"):
        daily_rebuild(spark, job)
    bronze_files = list_data_files(namespace.path(BRONZE_CALLS))
    counts = daily_rebuild(spark, job)
    assert list_data_files(namespace.path(BRONZE_CALLS)) == bronze_files
    assert (
        counts["bronze_calls"],
        counts["silver_calls"],
        counts["silver_rejects"],
        counts["export"],
    ) == (3, 1, 1, 1)

    assert daily_rebuild(spark, job) == counts
    assert list_data_files(namespace.path(BRONZE_CALLS)) != bronze_files
    assert collect_sorted_rows(
        read_export(spark, job.export_folder, GOLD), "tower_id", "calls"
    ) == [("TA", 1)]


def test_duplicate_tower_fails_rebuild_and_retry_reingests_corrected_files(spark, job):
    write_landing_data(spark, job, [call("c1")], towers=("TA", "TA"))
    with pytest.raises(CountMismatchError, match="silver_towers"):
        daily_rebuild(spark, job)
    write_landing_data(spark, job, [call("c1"), call("c2")])
    assert daily_rebuild(spark, job)["silver_calls"] == 2


@pytest.mark.parametrize("layer", ["bronze_calls", "silver_calls", "gold_tower_hour"])
def test_row_count_mismatch_fails_rebuild_before_export(spark, job, layer):
    write_landing_data(spark, job, [call("c1")])
    with pytest.raises(CountMismatchError, match=f"{layer}: found 1, expected 2"):
        daily_rebuild(spark, replace(job, expected={layer: 2}))
    assert not Path(job.export_folder).exists()


def test_synthetic_network_of_120_towers_produces_expected_metrics(
    spark, namespace, job
):
    cities_df = make_df(
        spark, [("North", 1), ("South", 2)], "city string, ordinal long"
    )
    towers_df = generate_towers(cities_df, 120)
    hourly_calls = LOAD_TEST_PATTERN.by_tier_and_band(
        {"large": (6, 12, 18), "small": (1, 2, 3)}
    )
    traffic_df = plan_traffic(
        towers_df, date(2025, 6, 1), date(2025, 6, 15), hourly_calls
    )
    calls_df = generate_calls(
        traffic_df, subscriber_id=lit("S1"), direction=lit("MO"), technology=lit("4G")
    )
    raw_calls_df = inject_standard_faults(render_raw_calls(calls_df, "end_cause"))
    assert collect_sorted_rows(raw_calls_df.filter("ordinal <= 3")) == [
        (
            1,
            "T001-2025-06-01-0-1",
            "S1",
            "T001",
            "2025-06-01 00:00:00",
            "60",
            " busy ",
            "MO",
            "4G",
        ),
        (
            2,
            "T001-2025-06-01-0-2",
            "S1",
            "T999",
            "2025-06-01 00:10:00",
            "75",
            "NO_ANSWER",
            "MO",
            "4G",
        ),
        (
            3,
            "T001-2025-06-01-0-3",
            "S1",
            "T001",
            "2025-06-01 00:20:00",
            "-1",
            "NORMAL",
            "MO",
            "4G",
        ),
    ]
    landing = Landing(job.landing_folder)
    landing.land_towers(towers_df)
    landing.land_calls(raw_calls_df)
    expected_counts = {
        "bronze_towers": 120,
        "bronze_calls": 376_200,
        "silver_calls": 372_150,
        "gold_tower_hour": 43_142,
    }
    assert daily_rebuild(spark, job).items() >= expected_counts.items()

    gold_df = namespace.read(GOLD_TOWER_HOUR)
    assert overall_totals(gold_df).select(
        "total_drops", "overall_drop_rate"
    ).first() == (6792, 1.83)
    assert watchlist(gold_df).collect() == [(f"T{i:03}", 15) for i in range(81, 121)]
    assert collect_sorted_rows(
        namespace.read(SILVER_REJECTS).groupBy("reason").count()
    ) == [
        ("duration_not_numeric", 1200),
        ("duration_out_of_range", 450),
        ("unknown_tower", 600),
    ]


def test_generate_calls_uses_custom_bands_and_tiers(spark):
    pattern = CallPattern(
        {2: [23]},
        {"huge": 50, "mid": 5},
        (10, 20),
        (1, 2),
        2,
        {"mid": (9, 2), "huge": (1, 1)},
        {},
    )
    towers_df = make_df(spark, [("T", 5)], "tower_id string, capacity_channels int")
    traffic_df = plan_traffic(
        towers_df, date(2025, 1, 1), date(2025, 1, 1), pattern.by_band((0, 3))
    )
    calls_df = generate_calls(
        traffic_df, col("k").cast("string"), lit("MT"), lit("3G"), pattern
    )
    assert collect_sorted_rows(
        calls_df, "hour_of_day", "subscriber_id", "duration_int", "end_cause"
    ) == [
        (23, "1", 22, "NORMAL"),
        (23, "2", 20, "DROPPED"),
        (23, "3", 22, "NORMAL"),
    ]


@pytest.mark.parametrize(
    ("query", "subfolder", "fields"),
    [(stand_in_towers, "towers", TOWER_TEXT), (inject_call_faults, "calls", CALL_TEXT)],
)
def test_landed_synthetic_rows_match_returned_rows(
    spark, awkward, tmp_path, query, subfolder, fields
):
    returned_rows = collect_sorted_rows(
        cast_columns_to_string(query(spark, awkward, str(tmp_path))).replace("", None),
        *fields.names,
    )
    assert (
        returned_rows
        and collect_sorted_rows(
            read_raw_csv(spark, str(tmp_path / subfolder)), *fields.names
        )
        == returned_rows
    )
