"""Holdout evaluation of a record-level random forest."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, rand, stddev_pop, zeroifnull

from tidebook import defaults
from tidebook.concurrency import run_concurrently
from tidebook.functions.flows import FLOWS
from tidebook.models.cells import (
    record_rmse,
    build_single_record_cells,
    aggregate_to_cells,
)
from tidebook.models.encoding import RATE_FEATURES, FeatureSet
from tidebook.models.learners import TrainingSet
from tidebook.operators.splits import TEST, TRAIN, assign_holdout_split
from tidebook.periods import Period
from tidebook.plans.forecasts.forests import forecast_with_forests
from tidebook.plans.forecasts.publishing import publish_folder
from tidebook.sources.records import StarSchema
from tidebook.sources.schemas import MONEY_COLUMNS, RATE_COLUMNS
from tidebook.sources.writers import require_paths_absent
from tidebook.storage.files import join_path
from tidebook.storage.scratch import materialize, resolve_output_dir

HOLDOUT_FEATURES = (FLOWS["redeem"], *RATE_COLUMNS)


def split_records(
    star: StarSchema, features: FeatureSet, weights: Sequence[float], seed: int
) -> DataFrame:
    """Return the date, amounts and random train/test ``side`` of each business-day record with a profile.

    The result is materialized so that the random split is not recomputed on each read.
    """
    if FLOWS["purchase"] in features.names:
        raise ValueError(
            f"the label {FLOWS['purchase']} must not be one of the features"
        )
    amount_cols = [
        name for name in MONEY_COLUMNS if name in (*FLOWS.values(), *features.names)
    ]
    ledger = star.ledger.withColumn("side", assign_holdout_split(rand(seed), weights))
    return materialize(
        star._replace(ledger=ledger)
        .profiled(columns=())
        .select("report_date", "side", *amount_cols)
    )


def evaluate_holdout(records: DataFrame, features: FeatureSet, seed: int) -> DataFrame:
    """Return one row with the split sizes and the test RMSE of the forest and a training-mean baseline.

    The forest trains on unaggregated records with their exact amounts. A record is dropped only
    if its label or a feature is null.
    """
    cells = build_single_record_cells(records, features, "purchase")
    training_set = TrainingSet(
        cells.filter(col("side") == TRAIN), features, as_stored=True
    )
    n_rows, label_sd = cells.agg(count("*"), stddev_pop("purchase")).first()
    test_df = training_set.encode(cells.filter(col("side") == TEST))
    predictions = training_set.fit_forest("purchase", seed).transform(test_df)
    return predictions.agg(
        lit(n_rows).cast("bigint").alias("n_rows"),
        lit(label_sd).alias("label_sd"),
        training_set.size("n_train"),
        zeroifnull(F.sum("n_rows")).alias("n_test"),
        record_rmse("purchase").alias("rmse"),
        training_set.baseline_rmse("purchase").alias("baseline_rmse"),
    )


def run_forest_holdout(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    features: Sequence[str] = HOLDOUT_FEATURES,
    weights: Sequence[float] = defaults.HOLDOUT_WEIGHTS,
    training: Period = defaults.RECORD_TRAINING,
    horizon: Period = defaults.HORIZON,
    seed: int = defaults.SEED,
) -> DataFrame:
    """Run a holdout evaluation of a random forest that predicts purchases from redemptions and rates.

    ``features`` may name amount, rate or calendar columns. Also writes a forecast of ``horizon`` to a
    new CSV directory. Future redemptions are unknown, so the forecast models use only the rate
    features, and are fitted on the ``training`` period only.
    """
    path = join_path(resolve_output_dir(spark, out_dir), "forecast_from_rates")
    require_paths_absent(spark, path)
    star = StarSchema.read(spark, data_dir)
    feature_set = FeatureSet(numeric=tuple(features))
    records = split_records(star, feature_set, weights, seed)

    def compute_metrics() -> DataFrame:
        return evaluate_holdout(
            materialize(star.with_day_features(records)), feature_set, seed
        )

    def publish_forecast() -> None:
        cells = aggregate_to_cells(
            star, records.filter(training.contains()), [], list(FLOWS)
        ).dropna(subset=RATE_COLUMNS)
        publish_folder(
            forecast_with_forests(
                TrainingSet(materialize(cells), RATE_FEATURES), horizon, seed
            ),
            path,
        )

    metrics, _ = run_concurrently(spark, compute_metrics, publish_forecast)
    return metrics
