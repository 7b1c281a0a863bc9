"""Lag features for the fund-wide and per-user time series."""

from pyspark.sql import DataFrame, SparkSession

from tidebook.functions.flows import FLOWS, sum_flows
from tidebook.models.daily import MARKET_FEATURES, build_daily_features
from tidebook.operators.series import LAG_OFFSETS, lag_column_name, with_imputed_lags
from tidebook.plans.analysis.grains import user_days
from tidebook.sources.readers import read_ledger, read_rates, read_yields


def build_daily_feature_table(
    ledger: DataFrame, yields: DataFrame, rates: DataFrame
) -> DataFrame:
    """Return the flow totals, market rates and lagged totals as doubles for each date with records."""
    return build_daily_features(ledger, yields, rates).selectExpr(
        "report_date",
        *[f"double({flow}) AS daily_{flow}" for flow in FLOWS],
        *MARKET_FEATURES,
        *[
            f"double({lag_column_name(n, flow)}) AS {lag_column_name(n, flow)}"
            for flow in FLOWS
            for n in LAG_OFFSETS
        ],
    )


def run_daily_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily table of totals, rates and lags used to train the linear forecast."""
    return build_daily_feature_table(
        read_ledger(spark, data_dir),
        read_yields(spark, data_dir),
        read_rates(spark, data_dir),
    )


def user_lag_features(ledger: DataFrame) -> DataFrame:
    """Return flow totals for each user-day with records, plus mean-imputed lags over that user's rows."""
    return with_imputed_lags(user_days(ledger, *sum_flows()), list(FLOWS), ["user_id"])


def run_user_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the forecast's lag features for each user's time series."""
    return user_lag_features(read_ledger(spark, data_dir))
