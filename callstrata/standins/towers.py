"""Generate synthetic tower registers."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, date_add, format_string, lit, when

from callstrata.operators.joins import join_dimension
from callstrata.operators.ordinals import global_ordinal

# Synthetic register settings: channels per tier, districts per city, and the cycle of commissioning dates.
LARGE_CHANNELS = 10
SMALL_CHANNELS = 2
DISTRICTS = 4
FIRST_COMMISSIONED = date(2019, 1, 1)
DAYS_BETWEEN_SITES = 11
SITES_PER_CYCLE = 120


def generate_towers(cities: DataFrame, num_towers: int) -> DataFrame:
    """Generate ``num_towers`` typed towers with a zero-based ``tower_no``. The first two thirds are large.

    Towers are assigned round-robin to ``cities``, which must have one ``city`` per ``ordinal``, starting at 1.
    """
    tower_no = col("tower_no")
    city_ordinal = (tower_no % max(cities.count(), 1) + 1).alias("ordinal")
    sites = (
        cities.sparkSession.range(num_towers)
        .toDF("tower_no")
        .select(tower_no, city_ordinal)
    )
    padded_number = format_string("%03d", tower_no + 1)
    offset_days = (tower_no % SITES_PER_CYCLE * DAYS_BETWEEN_SITES).cast("int")
    return join_dimension(sites, cities, "ordinal").select(
        tower_no,
        concat(lit("T"), padded_number).alias("tower_id"),
        concat("city", lit(" Site "), padded_number).alias("site_name"),
        "city",
        format_string("D%d", tower_no % DISTRICTS + 1).alias("district"),
        when(3 * tower_no < 2 * num_towers, LARGE_CHANNELS)
        .otherwise(SMALL_CHANNELS)
        .alias("capacity_channels"),
        date_add(lit(FIRST_COMMISSIONED), offset_days).alias("commissioned_on"),
    )


def generate_towers_like(towers: DataFrame) -> DataFrame:
    """Generate a register with the same row count as ``towers``, using the same cities in sorted order."""
    cities = global_ordinal(towers.select("city").dropna().distinct(), ["city"])
    return generate_towers(cities, towers.count())
