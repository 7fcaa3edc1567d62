"""Tests for the models: NumPy reference fits, holdout accuracy and detection of injected anomalies."""

from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, to_timestamp_ntz, when

from callstrata.catalogue import get_module_queries
from callstrata.layers.network import Network
from callstrata.models import clusters, forecasts, queries, rates
from callstrata.models.anomalies import score_tower_day_anomalies
from callstrata.models.risk import DropRiskModel, add_call_context
from callstrata.reports.queries import tower_importance
from callstrata.sources.scratch import materialise
from tests.support import (
    assert_same_rows,
    call,
    make_df,
    collect_sorted_rows,
    run_sql,
    make_silver_calls,
    tower,
    make_silver_towers,
)

HOLDOUT_START_DATE = date(2026, 3, 16)


@pytest.fixture(scope="module")
def hours(sample):
    return run_sql(sample, "gold_tower_hour").to_pandas()


@pytest.fixture(scope="module")
def small_gold(spark, small_sample):
    return materialise(Network(spark, small_sample).gold)


def log_loss(label, probability):
    return -np.mean(label * np.log(probability) + (1 - label) * np.log(1 - probability))


def test_adjusted_rates_match_iterative_proportional_fitting(spark, awkward):
    traffic_pdf = (
        run_sql(awkward, "hourly_traffic").to_pandas().dropna(subset="dropped_calls")
    )
    calls, drops = (
        traffic_pdf.pivot_table(column, "tower_id", "hour_of_day", "sum", 0)
        for column in ("calls", "dropped_calls")
    )
    hour_factors = pd.Series(1.0, calls.columns)
    for _ in range(500):
        tower_rates = drops.sum(axis=1) / (calls @ hour_factors)
        hour_factors = drops.sum() / (tower_rates @ calls)
    tower_rates *= np.average(hour_factors, weights=calls.sum())
    actual_df = queries.hour_adjusted_drop_rate(spark, awkward)
    assert_same_rows(
        collect_sorted_rows(actual_df, "tower_id", "adjusted_rate"), tower_rates.items()
    )


def test_adjusted_rates_remove_hour_of_day_confounding(spark):
    rows = [
        ("day", 9, 100_000, 1000),
        ("day", 21, 100, 10),
        ("night", 9, 100, 1),
        ("night", 21, 100_000, 10_000),
    ]
    schema = "tower_id string, hour_of_day int, calls long, dropped_calls long"
    gold_df = make_df(spark, [*rows, ("spotless", 3, 50, 0)], schema)
    overall_rate = 11_011 / 200_250
    actual = collect_sorted_rows(
        rates.hour_adjusted_drop_rate(gold_df), "tower_id", "adjusted_rate"
    )
    assert_same_rows(
        actual, [("day", overall_rate), ("night", overall_rate), ("spotless", 0.0)]
    )


@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_load_curve_solves_likelihood_equations(spark, request, data):
    data_dir = request.getfixturevalue(data)
    gold_pdf = run_sql(data_dir, "gold_tower_hour").to_pandas()
    train_pdf = gold_pdf.query("capacity_channels > 0").dropna(subset="dropped_calls")
    curve = queries.load_drop_curve(spark, data_dir).first()
    residual = train_pdf.dropped_calls - train_pdf.calls / (
        1 + np.exp(-curve.intercept - curve.slope * train_pdf.utilisation)
    )
    assert (curve.tower_hours, curve.calls, curve.drops) == (
        len(train_pdf),
        train_pdf.calls.sum(),
        train_pdf.dropped_calls.sum(),
    )
    assert [residual.sum(), residual @ train_pdf.utilisation] == pytest.approx(
        [0, 0], abs=1e-6
    )
    assert curve.rate_at_half == pytest.approx(
        1 / (1 + np.exp(-curve.intercept - curve.slope / 2))
    )


def test_load_curve_is_null_under_perfect_separation(spark):
    schema = "capacity_channels int, utilisation double, calls long, dropped_calls long"
    curve_df = rates.load_drop_curve(
        make_df(spark, [(2, 0.5, 9, 0), (2, 1.0, 3, 3)], schema)
    )
    assert curve_df.first() == (2, 12, 3, None, None, None, None)


def test_risk_model_beats_base_rate_and_can_be_reloaded(spark, sample, tmp_path):
    scored_pdf = queries.drop_risk_model(spark, sample, str(tmp_path)).toPandas()
    calls_pdf = run_sql(sample, "silver_calls").to_pandas().dropna(subset="is_dropped")
    is_holdout = calls_pdf.start_time.dt.date >= HOLDOUT_START_DATE
    assert (
        set(scored_pdf.call_id) == set(calls_pdf.call_id[is_holdout])
        and len(scored_pdf) == is_holdout.sum()
    )
    drop_count = scored_pdf.is_dropped.sum()
    auc = (
        scored_pdf.risk.rank()[scored_pdf.is_dropped == 1].mean() - (drop_count + 1) / 2
    ) / (len(scored_pdf) - drop_count)
    assert auc > 0.75
    base_rate = calls_pdf.is_dropped[~is_holdout].mean()
    assert log_loss(scored_pdf.is_dropped, scored_pdf.risk) < 0.9 * log_loss(
        scored_pdf.is_dropped, base_rate
    )

    # No target leakage: at an unseen tower, two calls that differ only in outcome get the same risk score.
    towers_df = make_silver_towers(spark, [tower("TA", capacity=None)])
    new_calls = [
        call("short", seconds="0", cause="DROPPED", technology=None),
        call("long", seconds="7200", technology=None),
    ]
    model = DropRiskModel.load(spark, str(tmp_path))
    (first_risk,), (second_risk,) = collect_sorted_rows(
        model.score(
            add_call_context(make_silver_calls(spark, new_calls, towers_df), towers_df)
        ),
        "risk",
    )
    assert 0.005 < first_risk == second_risk < 0.2


def test_breach_forecast_beats_base_rate(spark, sample):
    forecast_pdf = queries.next_day_breach_forecast(spark, sample).toPandas()
    daily_rates_pdf = run_sql(sample, "rate_by_tower_day").to_pandas()
    is_holdout = daily_rates_pdf.call_date >= HOLDOUT_START_DATE
    columns = ["tower_id", "call_date", "above_5_pct"]
    assert_same_rows(
        forecast_pdf[columns].values, daily_rates_pdf[is_holdout][columns].values
    )
    base_rate = daily_rates_pdf.above_5_pct[~is_holdout].mean()
    model_brier, baseline_brier = (
        ((prediction - forecast_pdf.above_5_pct) ** 2).mean()
        for prediction in (forecast_pdf.probability, base_rate)
    )
    assert model_brier < 0.75 * baseline_brier


def test_traffic_forecast_beats_seasonal_naive_baseline(spark, sample, hours):
    forecast_pdf = (
        queries.traffic_forecast(spark, sample)
        .toPandas()
        .set_index(["tower_id", "call_date", "hour_of_day"])
    )
    assert (
        len(forecast_pdf) == run_sql(sample, "silver_towers").num_rows * 7 * 24
        and forecast_pdf.forecast_calls.min() == 0
    )

    def get_lagged_calls(lag_days):
        lagged_pdf = hours.assign(call_date=hours.call_date + timedelta(lag_days))
        return lagged_pdf.set_index(forecast_pdf.index.names).calls.reindex(
            forecast_pdf.index, fill_value=0
        )

    assert forecast_pdf.calls.equals(get_lagged_calls(0))
    baseline_error = (get_lagged_calls(7) - forecast_pdf.calls).abs().sum()
    assert (
        forecast_pdf.forecast_calls - forecast_pdf.calls
    ).abs().sum() < 0.8 * baseline_error


def test_forecasts_do_not_leak_future_data(spark, small_sample, small_gold):
    towers_df = Network(spark, small_sample).towers
    is_holdout = col("call_date") >= HOLDOUT_START_DATE
    perturbed_columns = {
        column: when(is_holdout, 999).otherwise(col(column))
        for column in ("calls", "dropped_calls")
    }
    perturbed_df = small_gold.withColumns(perturbed_columns)
    traffic_forecasts = [
        collect_sorted_rows(
            forecasts.traffic_forecast(gold_df, towers_df).drop("calls")
        )
        for gold_df in (small_gold, perturbed_df)
    ]
    assert_same_rows(*traffic_forecasts)
    is_first_holdout_day = col("call_date") == HOLDOUT_START_DATE
    breach_forecasts = [
        forecasts.next_day_breach_forecast(gold_df).where(is_first_holdout_day)
        for gold_df in (small_gold, perturbed_df)
    ]
    assert_same_rows(
        *[
            collect_sorted_rows(forecast_df, "tower_id", "probability")
            for forecast_df in breach_forecasts
        ]
    )


def test_clusters_are_compact_and_towers_are_assigned_to_nearest_centroid(
    spark, sample, hours
):
    clusters_pdf = (
        queries.tower_profile_clusters(spark, sample)
        .toPandas()
        .set_index("tower_id")
        .sort_index()
    )
    counts = hours.pivot_table("calls", "tower_id", "hour_of_day", "sum", 0).loc[
        lambda pdf: pdf.sum(axis=1) >= 100
    ]
    profiles = counts.div(counts.sum(axis=1), axis=0)
    centroids = profiles.groupby(clusters_pdf.cluster).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert list(distances.argmin(axis=1)) == list(clusters_pdf.cluster)
    assert list(clusters_pdf.distance) == pytest.approx(distances.min(axis=1))
    assert (clusters_pdf.distance**2).sum() < 0.2 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()


def test_identical_profiles_form_one_cluster(spark):
    gold_df = make_df(
        spark,
        [("A", 9, 100), ("B", 9, 300), ("few", 3, 99)],
        "tower_id string, hour_of_day int, calls long",
    )
    assert collect_sorted_rows(clusters.tower_profile_clusters(gold_df)) == [
        ("A", 100, 0, 0.0),
        ("B", 300, 0, 0.0),
    ]


def test_tower_importance_matches_page_rank_of_tower_moves(spark, awkward):
    tower_ids = sorted(run_sql(awkward, "silver_towers")["tower_id"].to_pylist())
    moves = (
        run_sql(awkward, "tower_moves")
        .to_pandas()
        .pivot(index="from_tower", columns="to_tower", values="moves")
    )
    weights = moves.reindex(index=tower_ids, columns=tower_ids).fillna(0)
    transition_matrix = 0.85 * weights.div(weights.sum(axis=1), axis=0).fillna(
        1 / len(tower_ids)
    ) + 0.15 / len(tower_ids)
    watchlist_ids = run_sql(awkward, "watchlist")["tower_id"].to_pylist()
    assert collect_sorted_rows(tower_importance(spark, awkward)) == [
        (tower_id, pytest.approx(rank, rel=1e-8), tower_id in watchlist_ids)
        for tower_id, rank in zip(
            tower_ids, np.linalg.matrix_power(transition_matrix, 512)[0], strict=True
        )
    ]


@pytest.fixture(scope="module")
def planted(spark):
    """Generate three weeks of synthetic calls for twelve stable towers, with anomalies injected on known days."""
    rng, num_calls = np.random.default_rng(3), 75_000
    tower_index = rng.integers(12, size=num_calls)
    day = rng.integers(1, 22, size=num_calls)
    hour = rng.integers(24, size=num_calls)
    technology = rng.choice(["4G", "5G"], num_calls)
    drop_probability = np.select(
        [
            (tower_index == 0) & (day == 5) & (hour >= 8) & (hour <= 13),
            (tower_index >= 6) & (day == 9) & (technology == "5G"),
            (tower_index == 1) & (day == 9) & (hour >= 18),
            tower_index == 5,
        ],
        [0.7, 0.15, 0.5, 0.2],
        0.02,
    )
    busy_probability = np.where((tower_index == 2) & (day == 12), 0.3, 0.05)
    failure_masks = [
        rng.random(num_calls) < drop_probability,
        rng.random(num_calls) < busy_probability,
    ]
    cause = np.select(failure_masks, ["DROPPED", "BUSY"], "NORMAL")
    calls_pdf = pd.DataFrame(
        {
            "tower_id": [f"T{i}" for i in tower_index],
            "start_time": [
                str(datetime(2026, 3, *day_hour))
                for day_hour in zip(day, hour, strict=True)
            ],
            "duration_int": rng.lognormal(
                np.where((tower_index == 3) & (day == 15), 4.2, 5), 0.8
            ).astype(int),
            "end_cause_clean": cause,
            "is_dropped": (cause == "DROPPED").astype(int),
            "technology": technology,
        }
    )[~((tower_index == 4) & (day == 18))]
    towers_df = make_silver_towers(
        spark, [tower(f"T{i}", "North" if i < 6 else None) for i in range(12)]
    )
    return (
        materialise(
            spark.createDataFrame(calls_pdf).withColumn(
                "start_time", to_timestamp_ntz("start_time")
            )
        ),
        towers_df,
    )


def test_injected_anomalies_are_flagged(planted):
    scored_rows = score_tower_day_anomalies(planted[0]).collect()
    flagged = {
        (row.tower_id, row.call_date.day): (row.main_signal, row.above_5_pct)
        for row in scored_rows
        if row.unusual
    }
    assert len(scored_rows) == 12 * 21
    assert flagged.pop(("T0", 5)) == ("drops", True)
    assert flagged.pop(("T2", 12)) == ("busy", False)
    assert flagged.pop(("T3", 15)) == ("length", False)
    assert flagged.pop(("T4", 18)) == ("traffic", False)
    assert len([day for _, day in flagged if day != 9]) <= 1


def test_outlier_date_is_flagged_without_affecting_other_scores(planted):
    calls_df = planted[0]
    outlier_df = (
        calls_df.where("tower_id = 'T7'")
        .limit(1)
        .withColumn("start_time", to_timestamp_ntz(lit("1999-01-01")))
    )
    scored_df = score_tower_day_anomalies(calls_df.union(outlier_df))
    assert_same_rows(
        collect_sorted_rows(scored_df.where("call_date > '2000'")),
        collect_sorted_rows(score_tower_day_anomalies(calls_df)),
    )
    assert collect_sorted_rows(
        scored_df.where("call_date < '2000'"), "tower_id", "unusual"
    ) == [("T7", True)]


def test_long_outage_is_flagged_but_newly_active_tower_is_not(planted):
    inactive_predicate = "tower_id = 'T5' AND day(start_time) > 8 OR tower_id = 'T7' AND day(start_time) < 14"
    scored_df = score_tower_day_anomalies(
        planted[0].where(~expr(inactive_predicate))
    ).where("tower_id IN ('T5', 'T7')")
    assert collect_sorted_rows(
        scored_df.select("tower_id", F.day("call_date"), "unusual")
    ) == [
        *(("T5", day, day > 8) for day in range(1, 22)),
        *(("T7", day, False) for day in range(14, 22)),
    ]


@pytest.mark.parametrize("name", get_module_queries(queries))
def test_models_handle_empty_input(spark, no_calls, name):
    assert getattr(queries, name)(spark, no_calls).count() == (
        1 if name == "load_drop_curve" else 0
    )
