"""Inject faults into raw call records to test the cleaning job at full scale against known counts."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_repeat, col, concat, explode, lit, lower, when

from callstrata.operators.ordinals import global_ordinal, group_ordinal
from callstrata.schemas import CALL_TEXT


@dataclass(frozen=True)
class Fault:
    """A rule that corrupts one field in rows where ``ordinal % modulus == remainder``."""

    modulus: int
    remainder: int
    field: str
    spoil: Callable[[Column], Column]


# Standard faults and duplicates. All moduli are multiples of 104 and the remainders differ, so no rules overlap.
FAULTS = (
    Fault(312, 0, "duration_seconds", lambda _: lit("NA")),
    Fault(416, 1, "end_cause", lambda cause: concat(lit(" "), lower(cause), lit(" "))),
    Fault(624, 2, "tower_id", lambda _: lit("T999")),
    Fault(832, 3, "duration_seconds", lambda _: lit("-1")),
)
REPEAT_MODULUS, REPEAT_REMAINDER = 208, 5


def number_calls(calls: DataFrame) -> DataFrame:
    """Assign gapless row numbers: ``ordinal`` by lexicographic call ID, ``tower_ordinal`` by start time per tower."""
    keys = calls.select("call_id", "tower_id", "start_time")
    tower_ordinals = group_ordinal(
        keys, ["tower_id"], ["start_time", "call_id"], "tower_ordinal"
    ).drop("start_time")
    return global_ordinal(tower_ordinals, ["call_id"]).select(
        "call_id", "tower_id", "ordinal", "tower_ordinal"
    )


def render_raw_calls(
    calls: DataFrame, cause_column: str = "end_cause_clean"
) -> DataFrame:
    """Convert typed calls to the eight string fields of a raw call file."""
    string_columns = {
        "start_ts": col("start_time").cast("string"),
        "duration_seconds": col("duration_int").cast("string"),
        "end_cause": col(cause_column),
    }
    return calls.withColumns(string_columns).select(*CALL_TEXT.names)


def inject_faults(
    records: DataFrame, ordinal: Column, faults: Sequence[Fault] = FAULTS
) -> DataFrame:
    """Apply each fault to the rows whose ordinal matches its rule."""
    for fault in faults:
        value = col(fault.field)
        corrupted = when(
            ordinal % fault.modulus == fault.remainder, fault.spoil(value)
        ).otherwise(value)
        records = records.withColumn(fault.field, corrupted)
    return records


def inject_duplicates(records: DataFrame, condition: Column) -> DataFrame:
    """Duplicate the rows that match ``condition`` in a single pass."""
    copies = array_repeat(lit(True), when(condition, 2).otherwise(1))
    return records.withColumn("_copy", explode(copies)).drop("_copy")


def inject_standard_faults(records: DataFrame) -> DataFrame:
    """Add ``ordinal`` in lexicographic ``call_id`` order, then inject the standard faults and duplicates."""
    ordinal = col("ordinal")
    numbered = global_ordinal(records, ["call_id"]).select(ordinal, *records.columns)
    return inject_duplicates(
        inject_faults(numbered, ordinal), ordinal % REPEAT_MODULUS == REPEAT_REMAINDER
    )
