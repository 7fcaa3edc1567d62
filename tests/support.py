"""Helpers for building small tables and for comparing results."""

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from callstrata import schemas
from callstrata.layers.bronze import bronze_from_feed
from callstrata.layers.silver import (
    filter_valid_calls,
    deduplicate_and_validate_calls,
    silver_towers,
)
from callstrata.sources.feeds import FEED_SCHEMAS
from callstrata.sqltext import load_sql

LANDED_AT = datetime(2025, 1, 2, 1, 0)


def make_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    """Build an Arrow table from tuples and a Spark schema."""
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def make_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Build a DataFrame from tuples."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def call(
    call_id,
    tower="TA",
    start="2025-01-01 09:00:00",
    seconds="60",
    cause="NORMAL",
    subscriber="S1",
    direction="MO",
    technology="4G",
    file="first.csv",
    landed=LANDED_AT,
) -> tuple:
    """Build a call feed row."""
    return (
        call_id,
        subscriber,
        tower,
        start,
        seconds,
        cause,
        direction,
        technology,
        file,
        landed,
    )


def tower(tower_id, city="North", capacity="2", commissioned="2020-01-01") -> tuple:
    """Build a raw tower register row."""
    return tower_id, f"Site {tower_id}", city, "D1", capacity, commissioned


def make_tower_hour(
    tower_id, calls, drops, day_offset=0, hour_of_day=9, city="North", peak=1
):
    """Build a gold tower-hour row."""
    call_date = date(2025, 1, 1) + timedelta(day_offset)
    return (
        tower_id,
        "Site",
        city,
        "D1",
        2,
        call_date,
        hour_of_day,
        calls,
        drops,
        drops / calls,
        peak,
        peak / 2,
        60.0,
    )


def make_silver_towers(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a silver towers DataFrame from raw register rows."""
    return silver_towers(make_df(spark, rows, schemas.TOWER_TEXT))


def make_bronze_calls(spark: SparkSession, calls: Iterable[tuple]) -> DataFrame:
    """Build a bronze calls DataFrame from call feed rows."""
    return bronze_from_feed(make_df(spark, calls, schemas.RAW_CALLS))


def make_silver_calls(
    spark: SparkSession, calls: Iterable[tuple], towers: DataFrame
) -> DataFrame:
    """Build a silver calls DataFrame from call feed rows."""
    return filter_valid_calls(
        deduplicate_and_validate_calls(make_bronze_calls(spark, calls), towers)
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    return _sort_rows(_to_tuples((df.select(*columns) if columns else df).toArrow()))


def run_sql(data_dir: str, query_name: str) -> pa.Table:
    """Run one of the library's SQL queries against a data directory in DuckDB."""
    with duckdb.connect() as connection:
        for feed in FEED_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{feed}.parquet").create_view(feed)
        return connection.sql(load_sql(query_name)).to_arrow_table()


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal, ignoring order and floating-point rounding error."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows != {len(expected)} rows"


def assert_matches_sql(df: DataFrame, data_dir: str, query_name: str) -> int:
    """Assert that a DataFrame matches a SQL query's column names, types and rows, and return the row count."""
    actual = df.toArrow()
    expected = run_sql(data_dir, query_name)
    dtypes = [
        list(zip(table.schema.names, table.schema.types, strict=True))
        for table in (actual, expected)
    ]
    assert dtypes[0] == dtypes[1], f"{dtypes[0]} != {dtypes[1]}"
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))
    return actual.num_rows


def list_data_files(directory: str | Path) -> set[Path]:
    """Return the Spark part files under a local directory, asserting that at least one exists."""
    files = set(Path(str(directory).removeprefix("file:")).rglob("part-*"))
    assert files, f"no data files under {directory}"
    return files


@contextmanager
def stopping(target: object, function_name: str, after: int = 0) -> Iterator[None]:
    """Inject an ``InterruptedError`` into a function once it has run ``after`` times, and expect the block to raise it."""
    original = getattr(target, function_name)
    call_counter = count()

    def call_or_interrupt(*args, **kwargs):
        if next(call_counter) == after:
            raise InterruptedError
        return original(*args, **kwargs)

    with patch.object(target, function_name, call_or_interrupt), pytest.raises(
        InterruptedError
    ):
        yield


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row):
        return [
            (value is not None, round(value, 7) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-11)
    return actual == expected
