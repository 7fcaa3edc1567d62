"""Layer queries that run directly on a directory of input feeds. No results are stored permanently."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col

from callstrata.layers import checks, gold, register, silver
from callstrata.layers.network import Network
from callstrata.operators import intervals
from callstrata.schemas import TOWER_HOUR
from callstrata.session import small_splits
from callstrata.sources.scratch import materialise
from callstrata.sources.tables import FILE_OPTIONS


def first_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze records deduplicated by call ID, before validation."""
    bronze_calls = Network(spark, data_dir).bronze_calls
    return silver.deduplicate_calls(bronze_calls).select(*bronze_calls.columns)


def quarantined_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated calls that failed validation, with raw values and comma-separated reject reasons."""
    network = Network(spark, data_dir)
    with small_splits(spark):
        candidates = materialise(
            silver.find_quarantine_candidates(network.bronze_calls, network.towers),
            FILE_OPTIONS,
        )
    reasons = array_join("reasons", ",").alias("reasons")
    return (
        silver.deduplicate_and_validate_calls(candidates, network.towers)
        .filter(~col("is_valid"))
        .select(*candidates.columns, reasons)
    )


def hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate calls, drops, drop rate and mean call duration per tower-hour."""
    return gold.hourly_traffic(Network(spark, data_dir).calls)


def peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum number of concurrent calls per tower-hour."""
    calls = gold.bucket_by_start_hour(Network(spark, data_dir).calls)
    return intervals.peak_concurrency(calls, TOWER_HOUR, "start_time", "end_ts")


def utilisation_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute hourly utilisation using each tower's point-in-time capacity."""
    network = Network(spark, data_dir)
    return register.utilisation_as_of(network.gold, network.tower_changes)


def layer_count_check(
    spark: SparkSession,
    data_dir: str,
    expected: Mapping[str, int] | None = None,
    strict: bool = False,
) -> DataFrame:
    """Check each layer's row count against the count derived from its input, or an override in ``expected``."""
    network = Network(spark, data_dir)
    columns = [
        "call_id",
        "tower_id",
        "start_time",
        "end_ts",
        "duration_int",
        "is_dropped",
        "is_valid",
        "reasons",
    ]
    validated = materialise(network.screened.select(*columns))
    calls = validated.filter("is_valid")
    raw_towers = network.feed("raw_towers")
    layers = {
        "bronze_towers": raw_towers,
        "bronze_calls": network.bronze_calls,
        "silver_calls": calls,
        "gold_tower_hour": gold.gold_tower_hour(calls, network.towers),
    }
    derived_counts = checks.derive_expected_counts(
        raw_towers,
        network.feed("raw_calls"),
        calls,
        silver.explode_reject_reasons(validated),
    )
    return checks.check_row_counts(
        layers, {**derived_counts, **(expected or {})}, strict
    )
