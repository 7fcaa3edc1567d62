"""Entry points that fit each model from a directory of input feeds."""

from pyspark.sql import DataFrame, SparkSession

from callstrata.layers.network import Network
from callstrata.models import anomalies, clusters, forecasts, rates, risk
from callstrata.schemas import TOWER_HOUR
from callstrata.session import small_splits
from callstrata.sources.scratch import materialise, create_scratch_folder


def hour_adjusted_drop_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tower's drop rate, adjusted for hour-of-day effects."""
    return rates.hour_adjusted_drop_rate(Network(spark, data_dir).traffic)


def load_drop_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the network-wide curve of drop probability against channel utilisation."""
    return rates.load_drop_curve(Network(spark, data_dir).gold)


def drop_risk_model(
    spark: SparkSession, data_dir: str, model_folder: str | None = None
) -> DataFrame:
    """Train and save the drop risk model, and score the holdout week's calls that have an end cause."""
    network = Network(spark, data_dir)
    columns = [
        "call_id",
        "tower_id",
        "start_time",
        "duration_int",
        "technology",
        "is_dropped",
    ]
    with small_splits(spark):
        model, scored = risk.fit_and_score_last_week(
            materialise(network.calls.select(*columns)), network.towers
        )
        model.save(model_folder or create_scratch_folder(spark, "model"))
        return materialise(scored.select("call_id", "tower_id", "is_dropped", "risk"))


def next_day_breach_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the day-ahead probability that each tower drops over 5% of its calls."""
    return forecasts.next_day_breach_forecast(Network(spark, data_dir).traffic)


def traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tower's week-ahead hourly call forecast alongside actuals."""
    return expected_traffic(spark, data_dir).drop("expected_calls")


def expected_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the traffic forecast with unrounded hourly means, which are additive across hours and towers."""
    network = Network(spark, data_dir)
    return forecasts.traffic_forecast(
        materialise(network.traffic.select(*TOWER_HOUR, "calls")), network.towers
    )


def tower_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group towers into four clusters by their hourly traffic profile."""
    return clusters.tower_profile_clusters(Network(spark, data_dir).traffic)


def unusual_tower_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each tower-day against the tower's baseline for anomalies in traffic, call duration and end causes."""
    return anomalies.score_tower_day_anomalies(Network(spark, data_dir).calls)
