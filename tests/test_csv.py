"""Test every CSV reader on text containing quotes, delimiters and other special characters."""

import csv
import io
from itertools import product

import pytest

from callstrata.layers.bronze import to_bronze
from callstrata.schemas import STAGED_LINES, TEXT, schema
from callstrata.sources.csv_files import export_csv, read_raw_csv
from callstrata.sources.staged import parse_lines, read_staged_lines
from tests.support import (
    assert_same_rows,
    list_data_files,
    make_df,
    collect_sorted_rows,
)

SCHEMA = schema(first=TEXT, middle=TEXT, last=TEXT)
SPECIAL_CHARS = '",\\ \t#\0\N{BYTE ORDER MARK}\N{LINE SEPARATOR}é'
EDGE_CASE_STRINGS = [
    "".join(chars)
    for length in (1, 2, 3)
    for chars in product(SPECIAL_CHARS, repeat=length)
]
ROWS = [(text, text, text) for text in [None, *EDGE_CASE_STRINGS]]


@pytest.mark.parametrize("files", [None, 1])
def test_csv_round_trip_preserves_text(spark, tmp_path, files):
    output_dir = str(tmp_path / "files")
    assert export_csv(make_df(spark, ROWS, SCHEMA), output_dir, files) == len(ROWS)
    assert_same_rows(
        collect_sorted_rows(to_bronze(read_raw_csv(spark, output_dir)), *SCHEMA.names),
        ROWS,
    )
    lines_df = read_staged_lines(
        spark, [str(path) for path in list_data_files(output_dir)]
    ).filter("line_no > 1")
    assert_same_rows(
        collect_sorted_rows(parse_lines(lines_df, SCHEMA), "record.*", "is_bad"),
        [(*row, False) for row in ROWS],
    )


def test_parses_staged_lines_from_python_csv_writer(spark):
    buffer = io.StringIO()
    for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL):
        csv.writer(buffer, quoting=quoting).writerows(ROWS)
    lines_df = make_df(
        spark,
        [(1, "a.csv", 2, line) for line in buffer.getvalue().split("\r\n")[:-1]],
        STAGED_LINES,
    )
    assert_same_rows(
        collect_sorted_rows(parse_lines(lines_df, SCHEMA), "record.*", "is_bad"),
        [(*row, False) for row in ROWS] * 2,
    )
