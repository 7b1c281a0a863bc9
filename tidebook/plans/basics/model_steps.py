"""Individual steps for feature encoding, model fitting, scoring and evaluation."""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit, map_from_arrays, when

from tidebook import defaults
from tidebook.functions.flows import FLOWS
from tidebook.functions.numbers import root_mean_square
from tidebook.models import daily
from tidebook.models.cells import record_mean, record_rmse
from tidebook.models.encoding import (
    ONE_HOT_FEATURES,
    PROFILE_FEATURES,
    RATE_FEATURES,
    FeatureSet,
    fit_encoder,
    index_categories,
    with_one_hot_vectors,
)
from tidebook.models.learners import TrainingSet
from tidebook.operators.least_squares import fit_least_squares, model_column_name
from tidebook.periods import Period
from tidebook.plans.forecasts.fund_wide import COEFFICIENTS, read_daily_features
from tidebook.sources.readers import read_profiles
from tidebook.sources.records import StarSchema
from tidebook.sources.schemas import PROFILE_COLUMNS


def _features_as_array() -> Column:
    return vector_to_array("features").alias("features")


def run_assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble the linear models' feature vector for every day. A null feature raises an error."""
    assembler = VectorAssembler(
        inputCols=list(daily.DAILY_FEATURES), outputCol="features"
    )
    assembled = assembler.transform(read_daily_features(spark, data_dir))
    return assembled.select("report_date", _features_as_array())


def run_assemble_skip_invalid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble the rate feature vector for every joined record, skipping records with a missing rate."""
    records = StarSchema.read(spark, data_dir).records()
    encoded = fit_encoder(records, RATE_FEATURES).transform(records)
    return encoded.select("user_id", "report_date", _features_as_array())


def run_index_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the profile categories by their frequency among registered users."""
    users = read_profiles(spark, data_dir).withColumn("n_rows", lit(1))
    return index_categories(users, PROFILE_COLUMNS).withColumnRenamed(
        "n_rows", "n_users"
    )


def run_one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode every category in the profiles table."""
    return with_one_hot_vectors(run_index_categories(spark, data_dir)).drop("n_users")


def run_fit_linear(
    spark: SparkSession, data_dir: str, *, training: Period = defaults.DAILY_TRAINING
) -> DataFrame:
    """Fit both daily linear models and list their coefficients."""
    training_data = daily.unpivot_targets(
        read_daily_features(spark, data_dir).filter(training.contains())
    )
    coefficient_map = map_from_arrays(
        lit(list(COEFFICIENTS)), model_column_name("actual")
    )
    models = fit_least_squares(
        training_data, ["target"], daily.DAILY_FEATURES, ["actual"]
    )
    return models.select(
        "target", explode(coefficient_map).alias("term", "coefficient")
    )


def run_score_batch(
    spark: SparkSession, data_dir: str, *, training: Period = defaults.DAILY_TRAINING
) -> DataFrame:
    """Return the actual daily totals with the linear models' predictions."""
    features = read_daily_features(spark, data_dir)
    scored = daily.with_predictions(
        daily.with_models(features, daily.fit_daily_models(features, training))
    )
    return scored.select("report_date", *FLOWS, *[f"{flow}_fit" for flow in FLOWS])


def run_evaluate_rmse(
    spark: SparkSession, data_dir: str, *, training: Period = defaults.DAILY_TRAINING
) -> DataFrame:
    """Report the linear models' RMSE before, during and after the training period."""
    report_date = col("report_date")
    period_label = when(report_date < training.start, "before").when(
        report_date > training.end, "after"
    )
    residuals = {f"{flow}_rmse": col(flow) - col(f"{flow}_fit") for flow in FLOWS}
    return (
        run_score_batch(spark, data_dir, training=training)
        .groupBy(period_label.otherwise("training").alias("stretch"))
        .agg(
            count("*").alias("n_days"),
            *[
                root_mean_square(residual).alias(name)
                for name, residual in residuals.items()
            ],
        )
    )


def _build_purchase_training_set(
    spark: SparkSession, data_dir: str, features: FeatureSet, period: Period
) -> TrainingSet:
    return TrainingSet.of_records(
        StarSchema.read(spark, data_dir), features, ["purchase"], period
    )


def _summarise_fit_by(predictions: DataFrame, *group_keys: str) -> DataFrame:
    return predictions.groupBy(*group_keys).agg(
        F.sum("n_rows").alias("n_rows"),
        record_mean("purchase").alias("mean_purchase"),
        expr("sum(prediction * n_rows) / sum(n_rows) AS mean_prediction"),
        record_rmse("purchase").alias("rmse"),
    )


def run_fit_stages(
    spark: SparkSession, data_dir: str, *, training: Period = defaults.RECORD_TRAINING
) -> DataFrame:
    """Fit a pipeline of encoders and a linear model, and report training metrics by sex and constellation."""
    training_set = _build_purchase_training_set(
        spark, data_dir, ONE_HOT_FEATURES, training
    )
    return _summarise_fit_by(
        training_set.fit_linear("purchase").transform(training_set.plain_cells),
        *ONE_HOT_FEATURES.one_hot,
    )


def run_fit_forest(
    spark: SparkSession,
    data_dir: str,
    *,
    training: Period = defaults.RECORD_TRAINING,
    seed: int = defaults.SEED,
) -> DataFrame:
    """Fit a random forest to predict purchases, and report training metrics by city."""
    training_set = _build_purchase_training_set(
        spark, data_dir, PROFILE_FEATURES, training
    )
    return _summarise_fit_by(
        training_set.fit_forest("purchase", seed).transform(training_set.cells), "city"
    )
