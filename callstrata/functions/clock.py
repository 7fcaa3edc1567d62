"""Arithmetic on the network's local time, in epoch seconds (whole seconds since local 1970-01-01 00:00:00).

``unix_timestamp``, ``timestamp_diff`` and ``date_trunc`` convert TIMESTAMP_NTZ values through the
session time zone, which shifts times that fall in a daylight-saving gap. These expressions avoid that.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    convert_timezone,
    date_from_unix_date,
    expr,
    lit,
    pmod,
    sequence,
    timestamp_add,
    unix_date,
    unix_micros,
    weekday,
)

from callstrata.functions import ColumnLike, to_column

HOUR = 3600
HOURS_PER_DAY = 24
DAY = HOURS_PER_DAY * HOUR
SATURDAY = 5
DEFAULT_ZONE = "UTC"


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def to_seconds(timestamp: ColumnLike) -> Column:
    """Convert a local timestamp to epoch seconds, truncating fractional seconds."""
    return (to_column(timestamp) - _epoch()).cast("long")


def from_seconds(seconds: ColumnLike) -> Column:
    """Convert epoch seconds to a local timestamp."""
    return timestamp_add("SECOND", to_column(seconds), _epoch())


def to_local_time(instant: ColumnLike, time_zone: str) -> Column:
    """Convert an instant to a local timestamp in ``time_zone``."""
    utc_timestamp = timestamp_add("MICROSECOND", unix_micros(instant), _epoch())
    return convert_timezone(lit("UTC"), lit(time_zone), utc_timestamp)


def floor_to_slot(seconds: ColumnLike, slot_seconds: int) -> Column:
    """Round ``seconds`` down to a multiple of ``slot_seconds``."""
    return to_column(seconds) - pmod(seconds, lit(slot_seconds))


def slots_between(start: ColumnLike, end: ColumnLike, slot_seconds: int) -> Column:
    """Return the slot start times from the slot containing ``start`` to the one containing ``end``, inclusive."""
    return sequence(
        floor_to_slot(start, slot_seconds),
        floor_to_slot(end, slot_seconds),
        lit(slot_seconds),
    )


def date_of(seconds: ColumnLike) -> Column:
    """Convert epoch seconds to a date."""
    return date_from_unix_date((floor_to_slot(seconds, DAY) / DAY).cast("int"))


def hour_of(seconds: ColumnLike) -> Column:
    """Extract the hour of day (0 to 23) from epoch seconds."""
    return (pmod(seconds, lit(DAY)) / HOUR).cast("int")


def hour_start(
    date: ColumnLike = "call_date", hour: ColumnLike = "hour_of_day"
) -> Column:
    """Return the start of ``hour`` on ``date`` in epoch seconds."""
    return unix_date(date).cast("long") * DAY + to_column(hour) * HOUR


def is_weekend(date: ColumnLike) -> Column:
    """Return whether the date is a Saturday or a Sunday."""
    return weekday(date) >= SATURDAY
