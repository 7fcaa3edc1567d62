"""Forecasts for the holdout week of the gold table, returned alongside actuals."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    greatest,
    lit,
    sqrt,
    try_divide,
    unix_date,
    when,
)

from callstrata.functions.clock import HOURS_PER_DAY, SATURDAY, is_weekend
from callstrata.functions.rates import BREACH_RATE, sum_or_zero
from callstrata.layers.gold import build_hourly_profiles
from callstrata.models.fitting import Period, fit_logistic, log_odds, with_weak_prior
from callstrata.operators.grid import expand_time_grid
from callstrata.reports.reliability import rate_by_tower_day
from callstrata.schemas import TOWER_HOUR
from callstrata.sources.scratch import materialise

# Rolling sums are averaged over these overlapping lookback windows, so the most recent days get the most weight.
LOOKBACK_DAYS = (2, 7, 21)
PRIOR_DAYS = 2

# Call count above which a tower's weekday or weekend hourly profile outweighs its smoothed overall profile.
SHAPE_PRIOR_CALLS = 2000


def next_day_breach_forecast(gold: DataFrame) -> DataFrame:
    """Predict the breach ``probability`` for each holdout tower-day, using only data from earlier days.

    The main feature is the margin between expected drops and the breach threshold on a variance-stabilised scale.
    This distinguishes a high-volume tower at 4%, which is unlikely to breach, from a low-volume one, which is at risk.
    """
    tower_days = materialise(rate_by_tower_day(gold).fillna({"drops": 0}))
    period = Period.of(tower_days)
    breach = col("above_5_pct").cast("int")
    base_drop_rate, base_breach_rate = (
        tower_days.filter(~period.is_held_out())
        .agg(
            (sum_or_zero("drops") + 1) / (sum_or_zero("calls") + 2),
            (sum_or_zero(breach) + 1) / (count("*") + 2),
        )
        .first()
    )

    def average_rolling_sums(value: Column) -> Column:
        window = Window.partitionBy("tower_id").orderBy("day")
        sums = [
            coalesce(F.sum(value).over(window.rangeBetween(-days, -1)), lit(0))
            for days in LOOKBACK_DAYS
        ]
        return sum(sums) / len(sums)

    history = {
        "seen": lit(1),
        "past_calls": col("calls"),
        "past_drops": col("drops"),
        "past_breaches": breach,
    }
    with_history = tower_days.withColumn("day", unix_date("call_date")).withColumns(
        {n: average_rolling_sums(v) for n, v in history.items()}
    )
    effective_sample_size = col("past_calls") + 1 / base_drop_rate
    expected_calls = coalesce(try_divide("past_calls", "seen"), lit(1.0))
    expected_drops = expected_calls * (col("past_drops") + 1) / effective_sample_size
    breach_threshold = greatest(BREACH_RATE * expected_calls + 0.5, lit(1.0))
    # Variance components: sampling noise, uncertainty in the tower's estimated rate, and day-to-day rate drift.
    variance = 1 + expected_calls / effective_sample_size + expected_drops / 20
    features = {
        "margin": 2 * (sqrt(expected_drops) - sqrt(breach_threshold)) / sqrt(variance),
        "habit": log_odds(
            (col("past_breaches") + PRIOR_DAYS * base_breach_rate)
            / (col("seen") + PRIOR_DAYS)
        ),
    }
    examples = with_history.withColumns(
        {**features, "trials": lit(1), "successes": breach}
    )
    model = fit_logistic(
        with_weak_prior(examples.filter(~period.is_held_out()), list(features)),
        list(features),
    )
    forecast = model.transform(examples.filter(period.is_held_out()))
    return forecast.select("tower_id", "call_date", "above_5_pct", "probability")


def traffic_forecast(gold: DataFrame, towers: DataFrame) -> DataFrame:
    """Predict ``forecast_calls`` per tower and hour of the holdout week, using only data from before that week.

    ``expected_calls`` is the tower's mean daily volume for the day type (weekday or weekend) times the hour's share
    of it. Sum this column for capacity planning. The forecast is the median of a Poisson distribution with that mean,
    which minimises the absolute error per hour but underestimates traffic when summed.
    """
    period = Period.of(gold)
    train_dates = period.history()
    num_weekend_days = sum(day.weekday() >= SATURDAY for day in train_dates)
    weekend = is_weekend("call_date")
    hour = col("hour_of_day")
    history = gold.filter(~period.is_held_out()).withColumn(
        "weekend_calls", col("calls") * weekend.cast("int")
    )
    profiles = build_hourly_profiles(history, "calls", "weekend_calls")

    def select_by_day_type(total: Column, weekend_total: Column) -> Column:
        return when(weekend, weekend_total).otherwise(total - weekend_total)

    volume = col("calls")
    hourly_calls = col("calls_by_hour")
    neighbours = (
        hourly_calls[(hour + 1) % HOURS_PER_DAY]
        + hourly_calls[(hour + HOURS_PER_DAY - 1) % HOURS_PER_DAY]
    )
    smoothed_share = (2 * hourly_calls[hour] + neighbours) / (4 * volume)
    day_type_volume = select_by_day_type(volume, col("weekend_calls"))
    day_type_hour_calls = select_by_day_type(
        hourly_calls[hour], col("weekend_calls_by_hour")[hour]
    )
    share = (day_type_hour_calls + SHAPE_PRIOR_CALLS * smoothed_share) / (
        day_type_volume + SHAPE_PRIOR_CALLS
    )
    num_days = select_by_day_type(lit(len(train_dates)), lit(num_weekend_days))
    mean = share * coalesce(
        try_divide(day_type_volume, num_days), try_divide(volume, lit(len(train_dates)))
    )
    median = floor(mean + 1 / 3).cast("double")

    tower_profiles = towers.select("tower_id").join(profiles, "tower_id", "left")
    holdout_grid = expand_time_grid(
        tower_profiles, period.held_out_from, period.last_day
    )
    forecast = holdout_grid.select(
        *TOWER_HOUR, median.alias("forecast_calls"), mean.alias("expected_calls")
    )
    actuals = gold.filter(period.is_held_out()).select(*TOWER_HOUR, "calls")
    with_actuals = forecast.join(actuals, TOWER_HOUR, "left").fillna(0)
    return with_actuals.select(*TOWER_HOUR, "calls", "forecast_calls", "expected_calls")
