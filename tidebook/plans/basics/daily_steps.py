"""Individual steps for building the daily feature table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, zeroifnull

from tidebook import defaults
from tidebook.functions.flows import FLOWS
from tidebook.models.daily import MARKET_FEATURES, build_daily_series, with_market_rates
from tidebook.operators.series import build_date_spine, with_imputed_lags, with_lags
from tidebook.periods import Period
from tidebook.plans.reports import delivered, standard
from tidebook.sources.readers import read_raw_feed, read_ledger, read_rates, read_yields
from tidebook.sources.records import dated, with_quotes
from tidebook.sources.schemas import LEDGER_LINES


def _read_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_daily_series(read_ledger(spark, data_dir))


def run_sort_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the daily totals in date order."""
    return _read_daily_series(spark, data_dir).orderBy("report_date")


def run_date_spine(
    spark: SparkSession, data_dir: str, *, period: Period = defaults.HISTORY
) -> DataFrame:
    """Count records for every day in ``period``, including days with no records."""
    daily_counts = standard.daily_flow(dated(read_ledger(spark, data_dir), period))
    all_days = build_date_spine(spark, period).join(daily_counts, "report_date", "left")
    return all_days.select("report_date", zeroifnull("n_rows").alias("n_rows"))


def run_global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the mean daily purchase and redemption totals, which are used to impute missing lags."""
    return _read_daily_series(spark, data_dir).agg(
        *[avg(flow).alias(f"mean_{flow}") for flow in FLOWS]
    )


def run_join_rates_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the daily totals with the yield and all tenors, leaving nulls on days without a quote."""
    yields = read_yields(spark, data_dir)
    rates = read_rates(spark, data_dir)
    return with_quotes(_read_daily_series(spark, data_dir), yields, rates, "left")


def run_fill_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the daily totals with the two rates used by the linear models, filling missing rates with 0."""
    yields = read_yields(spark, data_dir)
    rates = read_rates(spark, data_dir)
    series_with_rates = with_market_rates(
        _read_daily_series(spark, data_dir), yields, rates
    )
    return series_with_rates.select("report_date", *FLOWS, *MARKET_FEATURES)


def run_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add 1-row and 7-row lag features to the daily totals, without imputation."""
    return with_lags(_read_daily_series(spark, data_dir), list(FLOWS))


def run_fill_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add lag features to the daily totals, imputing missing lags with the series mean."""
    return with_imputed_lags(_read_daily_series(spark, data_dir), list(FLOWS))


def run_join_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join the loaded daily totals with the totals from the raw feed files, by date."""
    raw_totals = delivered.daily_fund_flow(
        read_raw_feed(spark, data_dir, LEDGER_LINES)
    ).rows
    renamed_cols = [col(f"daily_{flow}").alias(f"delivered_{flow}") for flow in FLOWS]
    return _read_daily_series(spark, data_dir).join(
        raw_totals.select("report_date", *renamed_cols), "report_date"
    )
