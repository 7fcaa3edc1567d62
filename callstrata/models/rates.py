"""Hour-adjusted drop rates and drop probability as a function of load, both computed from the gold table."""

import logging

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    exp,
    lit,
    posexplode,
    when,
    zip_with,
)

from callstrata.functions import array_sum
from callstrata.functions.clock import HOURS_PER_DAY
from callstrata.layers.gold import build_hourly_profiles
from callstrata.models.fitting import fit_logistic
from callstrata.sources.scratch import materialise_with_metrics

log = logging.getLogger(__name__)

_HOURS = range(HOURS_PER_DAY)


def hour_adjusted_drop_rate(
    gold: DataFrame, tolerance: float = 1e-11, max_iter: int = 100
) -> DataFrame:
    """Compute each tower's drop rate, standardised to the network's hourly call distribution.

    Fits ``drops = calls * tower rate * hour factor`` to match the marginal totals per tower and per hour. Tower rates
    have a closed form given the factors, so only the 24 factors are solved for, using Newton's method. Each iteration
    runs one aggregation over one row per tower.
    """
    valid_hours = gold.filter(col("dropped_calls").isNotNull()).withColumnRenamed(
        "dropped_calls", "drops"
    )
    towers, metrics = materialise_with_metrics(
        build_hourly_profiles(valid_hours, "calls", "drops"),
        calls=_weighted_array_sum(col("calls_by_hour")),
        drops=_weighted_array_sum(col("drops_by_hour")),
    )
    calls, drops = (
        np.array([value or 0 for value in metrics[name]], dtype=float)
        for name in ("calls", "drops")
    )
    factors = drops / np.maximum(calls, 1)
    for _ in range(max_iter):
        gram = _fitted_overlap(towers, factors)
        residuals = drops - gram.sum(axis=1)
        if np.all(np.abs(residuals) <= tolerance * drops):
            break
        step = np.linalg.lstsq(
            np.diag(gram.sum(axis=1)) - gram, residuals, rcond=1e-13
        )[0]
        # Damp large steps so every iteration improves the fit; small steps near convergence are barely affected.
        factors *= np.exp(step / (1 + np.ptp(step) / 2))
    else:
        log.warning(
            "the hour factors did not settle in %s steps; the data may admit no single fit",
            max_iter,
        )
    if drops.any():
        factors *= calls.sum() / (calls @ factors)

    adjusted_rate = when(col("drops") > 0, col("drops") / col("exposure")).otherwise(
        0.0
    )
    raw_rate = col("drops") / col("calls")
    return _with_exposure(towers, factors).select(
        "tower_id",
        "calls",
        "drops",
        raw_rate.alias("raw_rate"),
        adjusted_rate.alias("adjusted_rate"),
    )


def load_drop_curve(gold: DataFrame) -> DataFrame:
    """Fit a network-wide logistic curve of drop probability on utilisation by maximum likelihood; return one row.

    The fitted values are null if a utilisation threshold separates dropped calls from the rest, since no finite
    maximum-likelihood estimate exists under complete or quasi-complete separation.
    """
    utilisation = col("utilisation")
    trials = col("trials")
    drops = col("successes")
    valid_hours = gold.filter(
        (col("capacity_channels") > 0) & col("dropped_calls").isNotNull()
    )
    drop_util = when(drops > 0, utilisation)
    non_drop_util = when(drops < trials, utilisation)
    counts, metrics = materialise_with_metrics(
        valid_hours.groupBy(utilisation).agg(
            count("*").alias("hours"),
            F.sum("calls").alias("trials"),
            F.sum("dropped_calls").alias("successes"),
        ),
        overlapping=(F.min(drop_util) < F.max(non_drop_util))
        & (F.min(non_drop_util) < F.max(drop_util)),
    )
    intercept = slope = lit(None).cast("double")
    if metrics["overlapping"]:
        model = fit_logistic(counts, ["utilisation"], tolerance=1e-9).stages[-1]
        intercept = lit(model.intercept)
        slope = lit(float(model.coefficients[0]))
    return counts.agg(
        coalesce(F.sum("hours"), lit(0)).alias("tower_hours"),
        F.sum(trials).alias("calls"),
        F.sum(drops).alias("drops"),
        intercept.alias("intercept"),
        slope.alias("slope"),
        (1 / (1 + exp(-intercept - slope / 2))).alias("rate_at_half"),
        (1 / (1 + exp(-intercept - slope))).alias("rate_at_full"),
    )


def _weighted_array_sum(hourly_values: Column, weight: Column | int = 1) -> Column:
    """Aggregate hourly arrays across rows into an element-wise weighted sum."""
    return array(*[F.sum(weight * hourly_values[hour]) for hour in _HOURS])


def _with_exposure(towers: DataFrame, factors: np.ndarray) -> DataFrame:
    """Add ``weighted`` (hourly calls times the hour factors) and its per-tower sum, ``exposure``."""
    weighted_calls = zip_with(
        "calls_by_hour", lit(factors.tolist()), lambda calls, factor: calls * factor
    )
    return towers.withColumn("weighted", weighted_calls).withColumn(
        "exposure", array_sum("weighted")
    )


def _fitted_overlap(towers: DataFrame, factors: np.ndarray) -> np.ndarray:
    """Compute the drop-weighted Gram matrix of towers' fitted hourly shares. Rows sum to each hour's fitted drops."""
    tower_hours = _with_exposure(towers.filter(col("drops") > 0), factors).select(
        "*", posexplode("weighted")
    )
    weight = col("drops") * col("col") / col("exposure") ** 2
    gram = np.zeros((HOURS_PER_DAY, HOURS_PER_DAY))
    for hour, row in (
        tower_hours.groupBy("pos")
        .agg(_weighted_array_sum(col("weighted"), weight))
        .collect()
    ):
        gram[hour] = row
    return gram
