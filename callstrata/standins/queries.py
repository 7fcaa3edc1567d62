"""Generate synthetic data that matches the size and shape of a directory of input feeds."""

from pyspark.sql import DataFrame, SparkSession

from callstrata.layers.network import Network
from callstrata.plans.stages import Landing
from callstrata.schemas import SILVER_TOWERS, TOWER_HOUR
from callstrata.sources.scratch import create_scratch_folder
from callstrata.standins import calls, faults, towers


def stand_in_towers(
    spark: SparkSession, data_dir: str, landing_folder: str | None = None
) -> DataFrame:
    """Write a synthetic tower register of the same size as the real one to the landing zone and return it."""
    synthetic_towers = towers.generate_towers_like(
        Network(spark, data_dir).towers
    ).select(*SILVER_TOWERS.names)
    _make_landing_zone(spark, landing_folder).land_towers(synthetic_towers)
    return synthetic_towers


def expand_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate synthetic calls that match the real call count of each tower-hour."""
    hourly_counts = Network(spark, data_dir).traffic.select(
        *TOWER_HOUR, "capacity_channels", "calls"
    )
    columns = [
        "call_id",
        "tower_id",
        "start_time",
        "duration_int",
        "ordinal",
        "end_cause",
    ]
    return calls.expand_hourly_counts(hourly_counts).select(*columns)


def number_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each valid call a gapless row number, both globally and within its tower."""
    return faults.number_calls(Network(spark, data_dir).calls)


def inject_call_faults(
    spark: SparkSession, data_dir: str, landing_folder: str | None = None
) -> DataFrame:
    """Inject faults and duplicates into valid calls, land them as gzipped raw records and return those records."""
    records = faults.inject_standard_faults(
        faults.render_raw_calls(Network(spark, data_dir).calls)
    )
    _make_landing_zone(spark, landing_folder).land_calls(records, gzip=True)
    return records


def _make_landing_zone(spark: SparkSession, folder: str | None) -> Landing:
    return Landing(folder or create_scratch_folder(spark, "landing"))
