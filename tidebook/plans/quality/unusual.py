"""Purchase anomaly detection based on the residuals of two different models."""

from collections.abc import Mapping
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tidebook import defaults
from tidebook.concurrency import map_concurrently
from tidebook.functions.flows import FLOWS
from tidebook.functions.numbers import root_mean_square
from tidebook.models.cells import build_single_record_cells
from tidebook.models.encoding import DAY_FEATURES, ONE_HOT_FEATURES, FeatureSet
from tidebook.models.learners import TrainingSet
from tidebook.periods import Period
from tidebook.sources.records import StarSchema
from tidebook.sources.writers import require_paths_absent
from tidebook.storage.files import join_path
from tidebook.storage.scratch import materialize, resolve_output_dir

FEATURES = FeatureSet(
    numeric=(FLOWS["redeem"], *DAY_FEATURES), one_hot=ONE_HOT_FEATURES.one_hot
)
MODELS = ("linear", "forest")

_LABEL_COLUMN = FLOWS["purchase"]


def train_and_save_models(
    records: DataFrame, paths: Mapping[str, str], seed: int
) -> None:
    """Fit both models on individual records and save each as a pipeline with its categorical encoder."""
    training = TrainingSet(
        build_single_record_cells(records, FEATURES, "purchase"),
        FEATURES,
        as_stored=True,
    )
    trainers = {
        "linear": partial(training.fit_linear, "purchase"),
        "forest": lambda: training.with_encoder(training.fit_forest("purchase", seed)),
    }
    map_concurrently(
        records.sparkSession, lambda name: trainers[name]().save(paths[name]), MODELS
    )


def with_predictions(
    records: DataFrame, models: Mapping[str, PipelineModel]
) -> DataFrame:
    """Add each model's prediction as ``NAME_fit``. Records with a category unseen in training are dropped."""
    for name, model in models.items():
        records = model.transform(records).select(
            *records.columns, col("prediction").alias(f"{name}_fit")
        )
    return records


def run_unusual_purchases(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    training: Period = defaults.RECORD_TRAINING,
    scoring: Period = defaults.HORIZON,
    tolerance: float = 3.0,
    seed: int = defaults.SEED,
) -> DataFrame:
    """Flag purchases that are outliers under both a saved linear model and a saved random forest.

    Both use profile, calendar and rate features plus the record's redemption amount. A purchase is
    flagged if each model's absolute residual exceeds ``tolerance`` times that model's training RMSE.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    paths = {name: join_path(out_dir, f"expected_purchase_{name}") for name in MODELS}
    require_paths_absent(spark, *paths.values())
    star = StarSchema.read(spark, data_dir)
    joined_df = star.with_day_features(
        star.profiled(FEATURES.categorical, training.spanning(scoring))
    )
    records = materialize(
        joined_df.select(
            "user_id", "report_date", _LABEL_COLUMN, *FEATURES.names
        ).dropna()
    )
    train_and_save_models(records.filter(training.contains()), paths, seed)

    models = dict(
        zip(MODELS, map_concurrently(spark, PipelineModel.load, paths.values()))
    )
    residuals = {
        f"{name}_rmse": F.abs(col(_LABEL_COLUMN) - col(f"{name}_fit"))
        for name in MODELS
    }
    training_rmses = (
        with_predictions(records.filter(training.contains()), models)
        .agg(*map(root_mean_square, residuals.values()))
        .first()
    )
    is_linear_outlier, is_forest_outlier = (
        residual > tolerance * rmse
        for residual, rmse in zip(residuals.values(), training_rmses)
    )
    return with_predictions(records.filter(scoring.contains()), models).select(
        "user_id",
        "report_date",
        *FLOWS.values(),
        *[f"{name}_fit" for name in MODELS],
        *[lit(rmse).alias(name) for name, rmse in zip(residuals, training_rmses)],
        (is_linear_outlier & is_forest_outlier).alias("unusual"),
    )
