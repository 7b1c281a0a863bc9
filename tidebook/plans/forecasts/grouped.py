"""Linear forecasts with a separate model per city or per user.

Each group's series is gap-filled to cover every calendar day, with 0 on days without records.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, datediff, expr, lit

from tidebook import defaults
from tidebook.functions.flows import FLOWS, sum_flows, sum_columns
from tidebook.models import daily
from tidebook.operators.least_squares import fit_least_squares
from tidebook.operators.series import fill_gaps, full_series_window, with_lags
from tidebook.periods import Period
from tidebook.plans.analysis.by_city import aggregate_city_daily_flows
from tidebook.plans.analysis.grains import user_days
from tidebook.sources.readers import read_ledger, read_rates, read_yields
from tidebook.sources.records import StarSchema
from tidebook.storage.scratch import materialize

_FIT_COLUMNS = [f"{flow}_fit" for flow in FLOWS]


def _build_eligible_series(
    flows: DataFrame, group_key: str, period: Period, training: Period, min_days: int
) -> DataFrame:
    """Build gap-filled, lagged series for groups with purchases on at least ``min_days`` training days."""
    is_purchase_day = training.contains() & (col("purchase") != 0)
    eligible_flows = (
        flows.withColumn(
            "purchase_days",
            count_if(is_purchase_day).over(full_series_window(group_key)),
        )
        .filter(col("purchase_days") >= min_days)
        .drop("purchase_days")
    )
    return with_lags(
        fill_gaps(eligible_flows, period, [group_key]), ["purchase"], [group_key]
    )


def forecast_by_city(
    star: StarSchema, training: Period, prediction: Period, min_days: int
) -> DataFrame:
    """Return actual totals and one-step-ahead predictions per city and day in ``prediction``."""
    period = training.spanning(prediction).reaching_back(daily.MAX_LAG)
    flows = aggregate_city_daily_flows(star.ledger, star.profiles, period)
    series = _build_eligible_series(flows, "city", period, training, min_days)
    features = materialize(daily.with_market_rates(series, star.yields, star.rates))
    models = fit_least_squares(
        features.filter(training.contains()),
        ["city"],
        daily.DAILY_FEATURES,
        list(FLOWS),
    ).withColumnRenamed("city", "model_city")
    scoring_df = features.filter(prediction.contains()).join(
        models, expr("city <=> model_city")
    )
    return daily.with_predictions(scoring_df).select(
        "city", "report_date", *FLOWS, *_FIT_COLUMNS
    )


def run_city_forecast_linear(
    spark: SparkSession,
    data_dir: str,
    *,
    training: Period = defaults.DAILY_TRAINING,
    prediction: Period = defaults.HORIZON,
    min_days: int = defaults.MIN_PURCHASE_DAYS,
) -> DataFrame:
    """Fit linear models per city and return one-step-ahead predictions for a period."""
    return forecast_by_city(
        StarSchema.read(spark, data_dir), training, prediction, min_days
    )


def forecast_by_user(
    ledger: DataFrame,
    yields: DataFrame,
    rates: DataFrame,
    training: Period,
    horizon: Period,
    min_days: int,
) -> DataFrame:
    """Forecast total flows over the horizon for each user with at least ``min_days`` purchase days in training.

    Once the user-days are partitioned by user, the lags, model fitting, recursive forecast and
    final aggregation need no further shuffle.
    """
    daily.validate_horizon_start(training, horizon)
    period = training.reaching_back(daily.MAX_LAG)
    flows = user_days(ledger, *sum_flows(), period=period)
    series = _build_eligible_series(
        flows, "user_id", period, training, min_days
    ).filter(training.contains())
    features = daily.with_market_rates(series, yields, rates).withColumn(
        "days_from_end", datediff(lit(training.end), "report_date")
    )
    state_aggs = daily.initial_state_aggregates("days_from_end", training)
    models = fit_least_squares(
        features, ["user_id"], daily.DAILY_FEATURES, list(FLOWS), **state_aggs
    )
    return (
        daily.forecast_recursively(models, horizon)
        .groupBy("user_id")
        .agg(*sum_columns(*_FIT_COLUMNS))
    )


def run_user_forecast_horizon(
    spark: SparkSession,
    data_dir: str,
    *,
    training: Period = defaults.DAILY_TRAINING,
    horizon: Period = defaults.HORIZON,
    min_days: int = defaults.MIN_PURCHASE_DAYS,
) -> DataFrame:
    """Fit linear models for each user with enough purchase days, and forecast their horizon totals."""
    tables = [read(spark, data_dir) for read in (read_ledger, read_yields, read_rates)]
    return forecast_by_user(*tables, training, horizon, min_days)
