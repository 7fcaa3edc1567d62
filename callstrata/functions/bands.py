"""Capacity planning categories: traffic bands for hours and capacity tiers for towers."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

from callstrata.functions import ColumnLike, to_column

# Hours of day in the shoulder (2) and peak (3) bands. All other hours are off-peak (1).
BANDS = {2: (6, 7, 8, 13, 14, 15, 16, 21), 3: (9, 10, 11, 12, 17, 18, 19, 20)}
# Minimum channel count for each tier above "small".
TIERS = {"large": 10}

Bands = Mapping[int, Collection[int]]
Tiers = Mapping[str, int]


def hour_band(hour: ColumnLike = "hour_of_day", bands: Bands = BANDS) -> Column:
    """Return the first band in ``bands`` that contains the hour, defaulting to 1."""
    return coalesce(
        *[when(to_column(hour).isin(*hours), band) for band, hours in bands.items()],
        lit(1)
    )


def tower_tier(
    capacity: ColumnLike = "capacity_channels", tiers: Tiers = TIERS
) -> Column:
    """Return the highest tier whose minimum the capacity meets, or ``small`` if none matches or capacity is null."""
    tiers_desc = sorted(tiers, key=tiers.get, reverse=True)
    return coalesce(
        *[when(to_column(capacity) >= tiers[tier], tier) for tier in tiers_desc],
        lit("small")
    )
