"""Linear regression and weekday-mean forecasts of fund-wide daily totals."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    coalesce,
    col,
    count,
    dayofweek,
    desc,
    explode,
    expr,
    lit,
    row_number,
    sequence,
    when,
)

from tidebook import defaults
from tidebook.functions.dates import month_start
from tidebook.functions.flows import FLOWS
from tidebook.functions.numbers import root_mean_square, truncate
from tidebook.models import daily
from tidebook.operators.least_squares import (
    fit_least_squares,
    linear_prediction,
    model_column_name,
)
from tidebook.operators.series import build_date_spine, build_month_spine
from tidebook.periods import Period
from tidebook.plans.forecasts.publishing import publish_file, publish_folder
from tidebook.sources.readers import read_ledger, read_rates, read_yields
from tidebook.sources.writers import require_paths_absent, write_table
from tidebook.storage.files import join_path
from tidebook.storage.scratch import materialize, resolve_output_dir
from tidebook.validation import require_positive

COEFFICIENTS = ("intercept", "coef_lag_1", "coef_lag_7", "coef_yield", "coef_overnight")


def read_daily_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and materialize the daily features so that reusing them does not rescan the ledger."""
    tables = [read(spark, data_dir) for read in (read_ledger, read_yields, read_rates)]
    return materialize(daily.build_daily_features(*tables))


def _format_forecast(predictions: DataFrame) -> DataFrame:
    truncated_cols = [truncate(col(f"{flow}_fit")).alias(flow) for flow in FLOWS]
    return predictions.select(
        "report_date", *truncated_cols, *[f"{flow}_fit" for flow in FLOWS]
    )


def score_days(
    features: DataFrame, models: daily.DailyModels, period: Period
) -> DataFrame:
    """Return one-step-ahead predictions from observed features for each day in ``period`` with records."""
    return _format_forecast(
        daily.with_predictions(
            daily.with_models(features.filter(period.contains()), models)
        )
    )


def run_forecast_linear(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    training: Period = defaults.DAILY_TRAINING,
    prediction: Period = defaults.HORIZON,
) -> DataFrame:
    """Forecast one step ahead with linear models, and write the result as a single CSV file."""
    features = read_daily_features(spark, data_dir)
    forecast = score_days(
        features, daily.fit_daily_models(features, training), prediction
    )
    publish_file(
        forecast,
        join_path(resolve_output_dir(spark, out_dir), "forecast_linear.csv"),
        header=True,
    )
    return forecast


def linear_horizon_forecast(
    ledger: DataFrame,
    yields: DataFrame,
    rates: DataFrame,
    training: Period,
    horizon: Period,
) -> DataFrame:
    """Forecast the horizon recursively from data up to the end of ``training``, using predictions as lags."""
    daily.validate_horizon_start(training, horizon)
    features = materialize(
        daily.build_daily_features(ledger, yields, rates, Period.through(training.end))
    )
    models = daily.fit_daily_models(features, training)
    newest_first = Window.orderBy(desc("report_date"))
    initial_state = features.withColumn(
        "rows_from_end", row_number().over(newest_first) - 1
    ).agg(
        *[
            agg.alias(name)
            for name, agg in daily.initial_state_aggregates(
                "rows_from_end", training
            ).items()
        ]
    )
    return _format_forecast(
        daily.forecast_recursively(daily.with_models(initial_state, models), horizon)
    )


def run_forecast_linear_horizon(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    training: Period = defaults.DAILY_TRAINING,
    horizon: Period = defaults.HORIZON,
) -> DataFrame:
    """Forecast the full horizon with linear models, and write the result to a new CSV directory."""
    path = join_path(resolve_output_dir(spark, out_dir), "forecast_linear_horizon")
    require_paths_absent(spark, path)
    tables = [read(spark, data_dir) for read in (read_ledger, read_yields, read_rates)]
    forecast = materialize(linear_horizon_forecast(*tables, training, horizon))
    publish_folder(forecast, path)
    return forecast


def weekday_forecast(ledger: DataFrame, training: Period, horizon: Period) -> DataFrame:
    """Predict every horizon day as the mean of the training days on the same weekday."""
    return (
        build_date_spine(ledger.sparkSession, horizon)
        .withColumn("weekday", dayofweek("report_date"))
        .join(
            daily.compute_weekday_means(daily.build_daily_series(ledger, training)),
            "weekday",
            "left",
        )
        .drop("weekday")
    )


def run_forecast_weekday_profile(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    training: Period = defaults.DAILY_TRAINING,
    horizon: Period = defaults.HORIZON,
) -> DataFrame:
    """Forecast each day as its weekday's mean, and write a single CSV file without a header."""
    forecast = materialize(
        weekday_forecast(read_ledger(spark, data_dir), training, horizon)
    )
    publish_file(
        forecast,
        join_path(resolve_output_dir(spark, out_dir), "forecast_weekday.csv"),
        header=False,
    )
    return forecast


def summarise_models(features: DataFrame, training: Period) -> DataFrame:
    """Return the training day count, coefficients and training RMSE of each flow's linear model."""
    models = daily.fit_daily_models(features, training)
    coefficients = coalesce(
        *[when(col("target") == flow, lit(list(models[flow]))) for flow in FLOWS]
    )
    residual = col("actual") - linear_prediction("actual", daily.DAILY_FEATURES)
    model_col = model_column_name("actual")
    return (
        daily.unpivot_targets(features.filter(training.contains()))
        .withColumn(model_col, coefficients)
        .groupBy("target")
        .agg(
            count("*").alias("n_days"),
            *[
                expr(f"first({model_col}[{i}]) AS {name}")
                for i, name in enumerate(COEFFICIENTS)
            ],
            root_mean_square(residual).alias("train_rmse"),
        )
    )


def load_models(spark: SparkSession, out_dir: str) -> daily.DailyModels:
    """Load the two models saved by :func:`run_linear_model_summary` for use with :func:`score_days`."""
    summary = spark.read.parquet(join_path(out_dir, "linear_models"))
    return dict(summary.select("target", array(*COEFFICIENTS)).take(len(FLOWS)))


def run_linear_model_summary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    training: Period = defaults.DAILY_TRAINING,
) -> DataFrame:
    """Save and return the coefficients and training RMSE of both linear models."""
    summary = summarise_models(read_daily_features(spark, data_dir), training)
    return write_table(
        summary, join_path(resolve_output_dir(spark, out_dir), "linear_models")
    )


def backtest_models(
    features: DataFrame, months: Period, training_months: int
) -> DataFrame:
    """Run a rolling-window backtest and return the RMSE per month, flow and model.

    Each fold trains on the ``training_months`` months before its test month. Days are exploded
    into every fold they belong to, so all folds are fitted in one aggregation.
    """
    require_positive(training_months=training_months)
    fold_keys = ["month_start", "target"]
    fold_days = (
        daily.unpivot_targets(features)
        .withColumn("months_ahead", explode(sequence(lit(0), lit(training_months))))
        .withColumn("month_start", add_months(month_start(), "months_ahead"))
        .withColumn("weekday", dayofweek("report_date"))
    )
    train_df = fold_days.filter("months_ahead > 0")
    linear_models = fit_least_squares(
        train_df, fold_keys, daily.DAILY_FEATURES, ["actual"]
    )
    weekday_means = train_df.groupBy(*fold_keys, "weekday").agg(
        avg("actual").alias("weekday_mean")
    )
    predictions = {
        "linear": linear_prediction("actual", daily.DAILY_FEATURES),
        "weekday": col("weekday_mean"),
    }
    errors = [
        (col("actual") - prediction).alias(name)
        for name, prediction in predictions.items()
    ]
    return (
        build_month_spine(features.sparkSession, months)
        .withColumn("target", explode(lit(list(FLOWS))))
        .join(fold_days.filter("months_ahead = 0"), fold_keys, "left")
        .join(linear_models, fold_keys, "left")
        .join(weekday_means, [*fold_keys, "weekday"], "left")
        .unpivot(fold_keys, errors, "model", "error")
        .groupBy(*fold_keys, "model")
        .agg(
            count("error").alias("n_days"), root_mean_square(col("error")).alias("rmse")
        )
    )


def run_forecast_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    months: Period = defaults.BACKTEST_MONTHS,
    training_months: int = 2,
) -> DataFrame:
    """Backtest the linear and weekday forecasts, retraining before each month."""
    return backtest_models(
        read_daily_features(spark, data_dir), months, training_months
    )
