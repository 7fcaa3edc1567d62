"""Generate synthetic calls from hourly counts."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    element_at,
    floor,
    lit,
    pmod,
    when,
    xxhash64,
)

from callstrata.functions.bands import BANDS, TIERS, Bands, Tiers, hour_band, tower_tier
from callstrata.functions.clock import HOUR, from_seconds, hour_start
from callstrata.operators.grid import expand_counts, expand_time_grid
from callstrata.schemas import TOWER_HOUR


@dataclass(frozen=True)
class CallPattern:
    """Duration and end-cause settings for synthetic calls. Each sequence has one value per band, starting at band 1.

    Durations cycle through ``lengths_per_band`` values, increasing from the shortest. ``other_causes`` maps each
    failure cause other than a drop to the (modulus, remainder) pair that selects its ordinals.
    """

    bands: Bands
    tiers: Tiers
    shortest_seconds: Sequence[int]
    step_seconds: Sequence[int]
    lengths_per_band: int
    calls_per_drop: Mapping[str, Sequence[int]]
    other_causes: Mapping[str, tuple[int, int]]

    def by_band(self, values: Sequence[int]) -> Column:
        """Look up the value for the band of each row's ``hour_of_day``."""
        return element_at(lit(list(values)), hour_band(bands=self.bands))

    def by_tier_and_band(self, values: Mapping[str, Sequence[int]]) -> Column:
        """Look up the value for each row's tier (``capacity_channels``) and band (``hour_of_day``)."""
        tier = tower_tier(tiers=self.tiers)
        return coalesce(
            *[
                when(tier == name, self.by_band(band_values))
                for name, band_values in values.items()
            ]
        )


# Standard load test pattern: longer calls in busier hours, and more drops in busier hours and on smaller towers.
LOAD_TEST_PATTERN = CallPattern(
    bands=BANDS,
    tiers=TIERS,
    shortest_seconds=(45, 240, 420),
    step_seconds=(15, 120, 120),
    lengths_per_band=4,
    calls_per_drop={"large": (360, 180, 72), "small": (20, 10, 6)},
    other_causes={"BUSY": (17, 1), "NO_ANSWER": (23, 2)},
)


def plan_traffic(
    towers: DataFrame, first_day: date | None, last_day: date | None, call_count: Column
) -> DataFrame:
    """Return one row per tower, date and hour, with ``calls`` computed from the ``call_count`` expression."""
    return expand_time_grid(towers, first_day, last_day).withColumn("calls", call_count)


def label_by_ordinal(
    ordinal: Column, rules: Mapping[str, tuple[Column | int, int]], default: str
) -> Column:
    """Return the first label for which ``ordinal % modulus == remainder``, or ``default`` if none matches."""
    cases = [
        when(ordinal % modulus == remainder, label)
        for label, (modulus, remainder) in rules.items()
    ]
    return coalesce(*cases, lit(default))


def expand_hourly_counts(
    hourly_counts: DataFrame, pattern: CallPattern = LOAD_TEST_PATTERN
) -> DataFrame:
    """Expand each tower-hour into evenly spaced calls, indexed by ``k``, with cyclic durations and end causes.

    ``ordinal`` numbers the calls within each tower and band. It is derived from a running sum of the hourly counts
    to avoid sorting the much larger set of calls.
    """
    running_window = Window.partitionBy(
        "tower_id", hour_band(bands=pattern.bands)
    ).orderBy("call_date", "hour_of_day")
    with_offsets = hourly_counts.withColumn(
        "calls_before", F.sum("calls").over(running_window) - col("calls")
    )
    k = col("k")
    ordinal = col("calls_before") + k
    cause_rules = {
        "DROPPED": (pattern.by_tier_and_band(pattern.calls_per_drop), 0),
        **pattern.other_causes,
    }
    extra_seconds = k % pattern.lengths_per_band * pattern.by_band(pattern.step_seconds)
    call_columns = {
        "call_id": concat_ws("-", *TOWER_HOUR, k),
        "start_time": from_seconds(hour_start() + (k - 1) * floor(HOUR / col("calls"))),
        "duration_int": (
            pattern.by_band(pattern.shortest_seconds) + extra_seconds
        ).cast("int"),
        "ordinal": ordinal,
        "end_cause": label_by_ordinal(ordinal, cause_rules, "NORMAL"),
    }
    return (
        expand_counts(with_offsets, "calls", "k")
        .withColumns(call_columns)
        .drop("calls_before")
    )


def generate_calls(
    hourly_counts: DataFrame,
    subscriber_id: Column,
    direction: Column,
    technology: Column,
    pattern: CallPattern = LOAD_TEST_PATTERN,
) -> DataFrame:
    """Generate complete typed calls. The three expressions may use any column of ``expand_hourly_counts``."""
    detail_columns = {
        "subscriber_id": subscriber_id,
        "direction": direction,
        "technology": technology,
    }
    return expand_hourly_counts(hourly_counts, pattern).withColumns(detail_columns)


def pseudorandom_int(field: str, upper_bound: int) -> Column:
    """Return a deterministic integer in ``[0, upper_bound)`` by hashing the field name and ``call_id``."""
    return pmod(xxhash64(lit(field), "call_id"), lit(upper_bound))


def pseudorandom_choice(field: str, values: Sequence[str]) -> Column:
    """Choose one of ``values`` deterministically using ``pseudorandom_int``."""
    return lit(list(values))[pseudorandom_int(field, len(values))]
