"""Predict a call's drop probability from features available at call start."""

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    greatest,
    least,
    lit,
    log1p,
    to_date,
    when,
)

from callstrata.functions.parsing import radio_generation
from callstrata.functions.rates import sum_or_zero
from callstrata.models.fitting import Period, fit_logistic, log_odds, with_weak_prior
from callstrata.operators.joins import join_null_safe, join_dimension
from callstrata.reports.load import load_at_starts
from callstrata.sources.scratch import materialise_with_metrics

FEATURES = ("tower_log_odds", "pressure", "unrated_load", "is_3g", "is_5g")

# Prior strength: a tower's history outweighs the network rate once it has enough calls to expect this many drops.
PRIOR_DROPS = 3.0
MAX_PRESSURE = 2.0
MIN_RISK = 1e-6


def add_call_context(calls: DataFrame, towers: DataFrame) -> DataFrame:
    """Add the inputs known at call start: ``call_date``, radio ``generation``, ``load_at_start`` and tower capacity."""
    loads = load_at_starts(calls).select("tower_id", "start_time", "load_at_start")
    capacities = towers.select("tower_id", "capacity_channels")
    enriched = join_dimension(
        calls.join(loads, ["tower_id", "start_time"]), capacities, "tower_id"
    )
    return enriched.withColumns(
        {"call_date": to_date("start_time"), "generation": radio_generation()}
    )


@dataclass(frozen=True)
class DropRiskModel:
    """A logistic regression on a tower's historical drop rate, its utilisation and the radio generation."""

    regression: PipelineModel
    tower_records: DataFrame
    network_rate: float

    @classmethod
    def fit(cls, calls: DataFrame) -> "DropRiskModel":
        """Train on the rows from ``add_call_context`` that have an end cause.

        Calls with identical inputs are pre-aggregated into counts. The tower's drop rate excludes the call's own date
        to prevent target leakage, which would inflate that feature's weight.
        """
        counts, metrics = materialise_with_metrics(
            calls.filter(col("is_dropped").isNotNull())
            .groupBy(
                "tower_id",
                "call_date",
                "generation",
                "load_at_start",
                "capacity_channels",
            )
            .agg(count("*").alias("trials"), F.sum("is_dropped").alias("successes")),
            rate=(sum_or_zero("successes") + 1) / (sum_or_zero("trials") + 2),
        )
        tower_days = counts.groupBy("tower_id", "call_date").agg(
            F.sum("trials").alias("past_calls"), F.sum("successes").alias("past_drops")
        )
        history_cols = ("past_calls", "past_drops")
        window = Window.partitionBy("tower_id")
        leave_one_out = tower_days.withColumns(
            {name: F.sum(name).over(window) - col(name) for name in history_cols}
        )
        with_history = join_null_safe(counts, leave_one_out, ["tower_id", "call_date"])
        examples = with_weak_prior(
            _with_features(with_history, metrics["rate"]), FEATURES
        )
        tower_totals = tower_days.groupBy("tower_id").agg(
            *[F.sum(name).alias(name) for name in history_cols]
        )
        return cls(fit_logistic(examples, FEATURES), tower_totals, metrics["rate"])

    def score(self, calls: DataFrame) -> DataFrame:
        """Add ``risk``, strictly between 0 and 1, to ``add_call_context`` rows. Unseen towers use the network rate."""
        with_history = join_dimension(calls, self.tower_records, "tower_id").fillna(
            0, ["past_calls", "past_drops"]
        )
        risk = least(greatest("probability", lit(MIN_RISK)), lit(1 - MIN_RISK))
        scored = self.regression.transform(
            _with_features(with_history, self.network_rate)
        )
        return scored.select(*calls.columns, risk.alias("risk"))

    def save(self, folder: str) -> None:
        """Save the model to ``folder``, which must not already contain one."""
        self.regression.save(f"{folder}/regression")
        self.tower_records.write.parquet(f"{folder}/tower_records")
        one_row = self.tower_records.sparkSession.range(1, numPartitions=1)
        one_row.select(lit(self.network_rate).alias("rate")).write.parquet(
            f"{folder}/network"
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "DropRiskModel":
        """Load a saved model."""
        return cls(
            PipelineModel.load(f"{folder}/regression"),
            spark.read.parquet(f"{folder}/tower_records"),
            spark.read.parquet(f"{folder}/network").first().rate,
        )


def fit_and_score_last_week(
    calls: DataFrame, towers: DataFrame
) -> tuple[DropRiskModel, DataFrame]:
    """Train on calls before the holdout week; return the model and the scored holdout calls that have an end cause."""
    calls = calls.withColumn("call_date", to_date("start_time"))
    period = Period.of(calls)
    model = DropRiskModel.fit(
        add_call_context(calls.filter(~period.is_held_out()), towers)
    )
    # Include the previous day, whose calls may still be in progress when the holdout week begins.
    recent_calls = calls.filter(date_add("call_date", 1) >= lit(period.held_out_from))
    holdout = add_call_context(recent_calls, towers).filter(
        period.is_held_out() & col("is_dropped").isNotNull()
    )
    return model, model.score(holdout)


def _with_features(df: DataFrame, network_rate: float) -> DataFrame:
    tower_rate = (col("past_drops") + PRIOR_DROPS) / (
        col("past_calls") + PRIOR_DROPS / network_rate
    )
    load = col("load_at_start")
    capacity = col("capacity_channels")
    features = {
        "tower_log_odds": log_odds(tower_rate),
        "pressure": when(
            capacity > 0, least(load / capacity, lit(MAX_PRESSURE))
        ).otherwise(0.0),
        "unrated_load": when(capacity > 0, 0.0).otherwise(log1p(load)),
        "is_3g": (col("generation") == "3G").cast("double"),
        "is_5g": (col("generation") == "5G").cast("double"),
    }
    return df.withColumns(features)
