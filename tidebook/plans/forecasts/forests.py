"""Daily forecasts aggregated from record-level random forest predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, struct

from tidebook import defaults
from tidebook.concurrency import map_concurrently
from tidebook.functions.flows import FLOWS
from tidebook.functions.numbers import truncate
from tidebook.models.cells import record_rmse
from tidebook.models.encoding import ONE_HOT_FEATURES, PROFILE_FEATURES, FeatureSet
from tidebook.models.learners import TrainingSet
from tidebook.periods import Period
from tidebook.plans.features.record_level import build_horizon_grid
from tidebook.plans.forecasts.publishing import publish_folder
from tidebook.sources.records import StarSchema
from tidebook.sources.writers import require_paths_absent
from tidebook.storage.files import join_path
from tidebook.storage.scratch import materialize, resolve_output_dir


def forecast_with_forests(
    training: TrainingSet, horizon: Period, seed: int
) -> DataFrame:
    """Forecast each horizon day with one random forest per flow, adding the purchase model's training metrics.

    A daily total sums each profile group's per-record prediction, weighted by its mean daily record count.
    """
    cells = training.cells
    fitted_models = map_concurrently(
        cells.sparkSession, lambda flow: training.fit_forest(flow, seed), FLOWS
    )
    forests = dict(zip(FLOWS, fitted_models))
    grid = training.encode(
        build_horizon_grid(cells, training.features.categorical, horizon)
    )
    for flow, forest in forests.items():
        grid = forest.transform(grid).withColumnRenamed("prediction", flow)
    # Decimal sums are order-independent, so days with identical features get identical totals.
    totals = [
        truncate(expr(f"sum(CAST({flow} * weight AS DECIMAL(38, 9)))")).alias(flow)
        for flow in FLOWS
    ]
    train_metrics = struct(
        training.baseline_rmse("purchase").alias("label_sd"),
        record_rmse("purchase").alias("train_rmse"),
    )
    return (
        grid.groupBy("report_date")
        .agg(*totals)
        .withColumn(
            "errors", forests["purchase"].transform(cells).agg(train_metrics).scalar()
        )
        .select("report_date", *FLOWS, training.size("n_train"), "errors.*")
    )


def _publish_forecast(
    star: StarSchema,
    features: FeatureSet,
    path: str,
    training: Period,
    horizon: Period,
    seed: int,
) -> DataFrame:
    require_paths_absent(star.ledger.sparkSession, path)
    training_set = TrainingSet.of_records(star, features, list(FLOWS), training)
    forecast = materialize(forecast_with_forests(training_set, horizon, seed))
    publish_folder(forecast, path)
    return forecast


def run_forecast_forest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    training: Period = defaults.RECORD_TRAINING,
    horizon: Period = defaults.HORIZON,
    seed: int = defaults.SEED,
) -> DataFrame:
    """Forecast daily flows with random forests on sex, city, zodiac sign, calendar and rate features."""
    path = join_path(resolve_output_dir(spark, out_dir), "forecast_forest")
    star = StarSchema.read(spark, data_dir)
    return _publish_forecast(star, PROFILE_FEATURES, path, training, horizon, seed)


def run_forecast_forest_encoded(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    training: Period = defaults.RECORD_TRAINING,
    horizon: Period = defaults.HORIZON,
    seed: int = defaults.SEED,
) -> DataFrame:
    """Forecast daily flows with random forests on one-hot sex and zodiac sign, calendar and rate features."""
    path = join_path(resolve_output_dir(spark, out_dir), "forecast_forest_encoded")
    star = StarSchema.read(spark, data_dir)
    return _publish_forecast(star, ONE_HOT_FEATURES, path, training, horizon, seed)


def run_forecast_forest_all_days(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    training: Period = defaults.DAILY_TRAINING,
    horizon: Period = defaults.HORIZON,
    seed: int = defaults.SEED,
) -> DataFrame:
    """Forecast daily flows with random forests trained on recent days, including weekends and holidays.

    An exact-date join to the rates would drop records on non-business days, so quotes are forward-filled
    instead. Training only on recent days keeps the forecast in line with a growing fund's current volume.
    """
    path = join_path(resolve_output_dir(spark, out_dir), "forecast_forest_all_days")
    star = StarSchema.read(spark, data_dir).quoted_daily(training.end)
    return _publish_forecast(star, PROFILE_FEATURES, path, training, horizon, seed)
