"""Batch scoring, feature importance and hyperparameter tuning for record-level purchase models."""

from collections.abc import Sequence
from itertools import product

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    inline,
    lit,
    map_from_arrays,
    row_number,
    struct,
    zeroifnull,
)

from tidebook import defaults
from tidebook.concurrency import map_concurrently
from tidebook.functions.flows import FLOWS
from tidebook.models.cells import record_rmse, build_training_cells
from tidebook.models.encoding import ONE_HOT_FEATURES, PROFILE_FEATURES
from tidebook.models.learners import TrainingSet, score_all_rows
from tidebook.periods import Period
from tidebook.sources.records import StarSchema
from tidebook.sources.writers import require_paths_absent
from tidebook.storage.files import join_path
from tidebook.storage.scratch import materialize, resolve_output_dir

LABEL = "purchase"


def fit_linear_baseline(star: StarSchema, period: Period) -> DataFrame:
    """Fit a record-level linear model and return actual purchases, fitted purchases and RMSE per training date."""
    training_set = TrainingSet.of_records(star, ONE_HOT_FEATURES, [LABEL], period)
    return (
        training_set.fit_linear(LABEL)
        .transform(training_set.plain_cells)
        .groupBy("report_date")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("purchase_sum").alias("purchase"),
            expr("sum(prediction * n_rows) AS purchase_fit"),
            record_rmse(LABEL).alias("rmse"),
        )
    )


def run_row_linear_model(
    spark: SparkSession, data_dir: str, *, training: Period = defaults.RECORD_TRAINING
) -> DataFrame:
    """Fit a pipeline of encoders and a linear model on all records, as a baseline for the random forests."""
    return fit_linear_baseline(StarSchema.read(spark, data_dir), training)


def train_and_save_purchase_forest(
    star: StarSchema, path: str, training_period: Period, seed: int
) -> None:
    """Train the purchase random forest and save it with its categorical encoder to a new directory."""
    require_paths_absent(star.ledger.sparkSession, path)
    training_set = TrainingSet.of_records(
        star, PROFILE_FEATURES, [LABEL], training_period
    )
    training_set.with_encoder(training_set.fit_forest(LABEL, seed)).save(str(path))


def score_records(star: StarSchema, model_path: str, period: Period) -> DataFrame:
    """Return every joined record in ``period`` with the saved model's prediction, where available."""
    scored_df = score_all_rows(
        PipelineModel.load(str(model_path)), star.records(period)
    )
    return scored_df.select(
        "user_id", "report_date", FLOWS[LABEL], "scored", "prediction"
    )


def run_forest_batch_scoring(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    training: Period = defaults.RECORD_TRAINING,
    scoring: Period = defaults.HORIZON,
    seed: int = defaults.SEED,
) -> DataFrame:
    """Train, save and reload the purchase random forest, then score every record in the scoring period."""
    star = StarSchema.read(spark, data_dir)
    model_path = join_path(resolve_output_dir(spark, out_dir), "purchase_forest")
    train_and_save_purchase_forest(star, model_path, training, seed)
    return score_records(star, model_path, scoring)


def compute_feature_importance(
    star: StarSchema, period: Period, seed: int
) -> DataFrame:
    """Return each feature's share of the squared error reduction in the purchase random forest."""
    training_set = TrainingSet.of_records(star, PROFILE_FEATURES, [LABEL], period)
    importances = (
        training_set.fit_forest(LABEL, seed).featureImportances.toArray().tolist()
    )
    importance_map = map_from_arrays(
        lit(list(PROFILE_FEATURES.names)), lit(importances)
    )
    return star.ledger.sparkSession.range(0, 1, 1, 1).select(
        explode(importance_map).alias("feature", "importance"),
        training_set.size("n_train"),
    )


def run_forest_feature_importance(
    spark: SparkSession,
    data_dir: str,
    *,
    training: Period = defaults.RECORD_TRAINING,
    seed: int = defaults.SEED,
) -> DataFrame:
    """Report the importance of the profile, calendar and rate features in the purchase random forest."""
    return compute_feature_importance(StarSchema.read(spark, data_dir), training, seed)


def tune_forest(
    star: StarSchema,
    period: Period,
    validation_period: Period,
    max_depths: Sequence[int],
    tree_counts: Sequence[int],
    seed: int,
) -> DataFrame:
    """Grid search max depth and tree count by validation RMSE, breaking ties in favor of the simplest model.

    Validation records with a category unseen in training are excluded. The ledger is scanned once
    for all candidates, which are then scored in a single pass over the aggregated validation data.
    """
    if validation_period.start <= period.end:
        raise ValueError(
            f"validation {validation_period} must come after training {period}"
        )
    cells_df = materialize(
        build_training_cells(
            star, PROFILE_FEATURES, [LABEL], period.spanning(validation_period)
        )
    )
    training_set = TrainingSet(cells_df.filter(period.contains()), PROFILE_FEATURES)
    param_grid = sorted(set(product(max_depths, tree_counts)))
    models = map_concurrently(
        cells_df.sparkSession,
        lambda params: training_set.fit_forest(LABEL, seed, *params),
        param_grid,
    )
    scored_df = training_set.encode(cells_df.filter(validation_period.contains()))
    metric_structs = []
    for (max_depth, n_trees), model in zip(param_grid, models):
        prediction_col = f"prediction_{max_depth}_{n_trees}"
        scored_df = model.transform(scored_df).withColumnRenamed(
            "prediction", prediction_col
        )
        metric_structs.append(
            struct(
                lit(max_depth).alias("max_depth"),
                lit(n_trees).alias("n_trees"),
                training_set.size("n_train"),
                zeroifnull(F.sum("n_rows")).alias("n_valid"),
                training_set.baseline_rmse(LABEL).alias("baseline_rmse"),
                record_rmse(LABEL, col(prediction_col)).alias("rmse"),
            )
        )
    rank_window = Window.orderBy("rmse", "max_depth", "n_trees")
    return (
        scored_df.agg(array(*metric_structs).alias("results"))
        .select(inline("results"))
        .withColumn("chosen", row_number().over(rank_window) == 1)
    )


def run_forest_tuning(
    spark: SparkSession,
    data_dir: str,
    *,
    training: Period = defaults.TUNING_TRAINING,
    validation: Period = defaults.TUNING_VALIDATION,
    depths: Sequence[int] = (3, 5, 8),
    sizes: Sequence[int] = (10, 20),
    seed: int = defaults.SEED,
) -> DataFrame:
    """Tune the purchase random forest's max depth and tree count on an out-of-time validation period."""
    return tune_forest(
        StarSchema.read(spark, data_dir), training, validation, depths, sizes, seed
    )
