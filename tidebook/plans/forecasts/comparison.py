"""Compare the forecast models over the same horizon and publish the best forecast."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count,
    lit,
    row_number,
    try_divide,
    zeroifnull,
)

from tidebook import defaults
from tidebook.concurrency import run_concurrently
from tidebook.functions.flows import FLOWS
from tidebook.functions.numbers import root_mean_square
from tidebook.models.cells import roll_up_cells, aggregate_to_cells
from tidebook.models.daily import build_daily_series, validate_horizon_start
from tidebook.models.encoding import ONE_HOT_FEATURES, PROFILE_FEATURES, FeatureSet
from tidebook.models.learners import TrainingSet
from tidebook.periods import Period
from tidebook.plans.forecasts.forests import forecast_with_forests
from tidebook.plans.forecasts.fund_wide import linear_horizon_forecast, weekday_forecast
from tidebook.plans.forecasts.publishing import publish_file
from tidebook.sources.records import StarSchema
from tidebook.sources.schemas import PROFILE_COLUMNS
from tidebook.storage.files import join_path
from tidebook.storage.scratch import materialize, resolve_output_dir


def build_all_forecasts(
    star: StarSchema, series: DataFrame, training: Period, horizon: Period, seed: int
) -> DataFrame:
    """Forecast both flows per ``model`` and horizon day, using only data up to the end of ``training``.

    The daily models train on the ``training`` period of the daily ``series``. The random forests
    train on all history up to the end of that period, and share one scan of the records.
    """
    records = star.profiled(PROFILE_COLUMNS, Period.through(training.end))
    cells = materialize(aggregate_to_cells(star, records, PROFILE_COLUMNS, list(FLOWS)))

    def build_forest_forecast(features: FeatureSet) -> DataFrame:
        return forecast_with_forests(
            TrainingSet(materialize(roll_up_cells(cells, features)), features),
            horizon,
            seed,
        )

    daily_ledger = series.withColumnsRenamed(FLOWS)
    forecasters = {
        "linear": partial(
            linear_horizon_forecast,
            daily_ledger,
            star.yields,
            star.rates,
            training,
            horizon,
        ),
        "weekday": partial(weekday_forecast, daily_ledger, training, horizon),
        "forest": partial(build_forest_forecast, PROFILE_FEATURES),
        "forest_encoded": partial(build_forest_forecast, ONE_HOT_FEATURES),
    }
    forecasts = run_concurrently(series.sparkSession, *forecasters.values())
    tagged_forecasts = [
        forecast.select(lit(name).alias("model"), "report_date", *FLOWS)
        for name, forecast in zip(forecasters, forecasts)
    ]
    return reduce(DataFrame.unionByName, tagged_forecasts)


def score_forecasts(forecasts: DataFrame, actuals: DataFrame) -> DataFrame:
    """Compute each model's error metrics on the days with actuals, and flag the best model.

    ``relative_error`` is the weighted absolute percentage error (WAPE) over both flows, as a fraction.
    The model with the lowest is ``chosen``, with ties broken by name. Without actuals, none is chosen.
    """
    actuals = actuals.withColumnsRenamed({flow: f"actual_{flow}" for flow in FLOWS})
    errors = {flow: col(flow) - col(f"actual_{flow}") for flow in FLOWS}
    total_abs_error = sum(
        F.sum(F.abs(zeroifnull(flow) - col(f"actual_{flow}"))) for flow in FLOWS
    )
    total_abs_actual = sum(F.sum(F.abs(f"actual_{flow}")) for flow in FLOWS)
    rank = row_number().over(Window.orderBy(asc_nulls_last("relative_error"), "model"))
    return (
        forecasts.join(actuals, "report_date", "left")
        .groupBy("model")
        .agg(
            count(coalesce(*errors.values())).alias("n_days"),
            *[
                root_mean_square(error).alias(f"{flow}_rmse")
                for flow, error in errors.items()
            ],
            *[avg(error).alias(f"{flow}_bias") for flow, error in errors.items()],
            try_divide(total_abs_error, total_abs_actual).alias("relative_error"),
        )
        .withColumn("chosen", (rank == 1) & col("relative_error").isNotNull())
    )


def run_forecast_model_comparison(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    training: Period = defaults.DAILY_TRAINING,
    horizon: Period = defaults.HORIZON,
    seed: int = defaults.SEED,
) -> DataFrame:
    """Evaluate four forecasts against the actual totals, and publish the best as a single CSV file."""
    validate_horizon_start(training, horizon)
    star = StarSchema.read(spark, data_dir)
    series = materialize(build_daily_series(star.ledger, Period.through(horizon.end)))
    forecasts = materialize(build_all_forecasts(star, series, training, horizon, seed))
    scores = materialize(score_forecasts(forecasts, series))
    if best := scores.filter("chosen").first():
        path = join_path(resolve_output_dir(spark, out_dir), "forecast_best.csv")
        publish_file(forecasts.filter(col("model") == best.model), path, header=False)
    return scores
