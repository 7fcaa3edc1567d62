"""Shared training utilities: the holdout split and logistic regression on aggregated binomial counts."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, log

from callstrata.operators.grid import date_span
from callstrata.sources.scratch import materialise

PRIOR_TRIALS = 0.1


@dataclass(frozen=True)
class Period:
    """A table's date range, with the last seven days held out from training. Fields are ``None`` for an empty table."""

    first_day: date | None
    held_out_from: date | None
    last_day: date | None

    @classmethod
    def of(cls, df: DataFrame) -> "Period":
        """Build the period from a DataFrame's ``call_date`` range."""
        first_day, last_day = date_span(df)
        return cls(first_day, last_day and last_day - timedelta(days=6), last_day)

    def history(self) -> list[date]:
        """Return the training dates, which precede the holdout week."""
        num_days = (self.held_out_from - self.first_day).days if self.first_day else 0
        return [self.first_day + timedelta(offset) for offset in range(num_days)]

    def is_held_out(self) -> Column:
        """Return a predicate that is true when ``call_date`` is in the holdout week."""
        return col("call_date") >= lit(self.held_out_from)


def log_odds(probability: Column) -> Column:
    """Return the logit of a probability strictly between 0 and 1."""
    return log(probability / (1 - probability))


def fit_logistic(
    counts: DataFrame, features: Sequence[str], tolerance: float = 1e-4
) -> PipelineModel:
    """Fit a maximum-likelihood logistic regression on ``trials`` and ``successes`` to predict ``probability``."""
    regression = GeneralizedLinearRegression(
        family="binomial",
        labelCol="share",
        weightCol="trials",
        predictionCol="probability",
        tol=tolerance,
        maxIter=100,
    )
    success_rate = (col("successes") / col("trials")).alias("share")
    stages = [
        VectorAssembler(inputCols=list(features), outputCol="features"),
        regression,
    ]
    return Pipeline(stages=stages).fit(
        materialise(counts.select(*features, "trials", success_rate))
    )


def with_weak_prior(counts: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add low-weight pseudo-observations with a 50% success rate at the origin and at each feature's unit vector.

    Their weight is negligible compared with real data, but they keep the coefficients finite when the training set
    is empty, a feature is constant or only one class is present.
    """
    feature_index = col("id")
    prior = counts.sparkSession.range(len(features) + 1, numPartitions=1).select(
        *[
            (feature_index == index).cast("double").alias(name)
            for index, name in enumerate(features)
        ],
        lit(PRIOR_TRIALS).alias("trials"),
        lit(PRIOR_TRIALS / 2).alias("successes"),
    )
    return counts.select(*prior.columns).unionByName(prior)
