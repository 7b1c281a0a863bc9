"""Approximate dashboard metrics that accept a bounded error in exchange for fixed-size sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    struct,
)

from tidebook import defaults
from tidebook.functions.dates import month_start
from tidebook.functions.flows import sum_columns, volume
from tidebook.functions.grouping import grouping_label
from tidebook.functions.numbers import deterministic_rand
from tidebook.operators.joins import SMALL_TABLE_BYTES, lookup_join
from tidebook.operators.series import build_date_spine, build_month_spine
from tidebook.periods import Period
from tidebook.plans.analysis.grains import user_months
from tidebook.sources.readers import read_ledger, read_profiles
from tidebook.sources.records import (
    get_user_cities,
    join_ledger_with_cities,
    user_records,
)
from tidebook.sources.writers import write_table
from tidebook.storage.files import join_path
from tidebook.storage.scratch import materialize, resolve_output_dir
from tidebook.validation import require_positive, require_fraction

# HyperLogLog with 2^14 registers: at most 16 KiB per sketch and a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# The rank error of each quantile is at most 1/2000 of the group's row count.
_QUANTILE_ACCURACY = 2000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def _user_sketch() -> Column:
    return hll_sketch_agg("user_id", _HLL_LG_CONFIG_K).alias("users")


def _merged_estimate() -> Column:
    return hll_sketch_estimate(hll_union_agg("users")).alias("users_estimate")


def estimate_distinct_users(ledger: DataFrame, profiles: DataFrame) -> DataFrame:
    """Count records and estimate distinct users per month and city, merging sketches for subtotals."""
    return (
        join_ledger_with_cities(ledger, profiles)
        .groupBy(month_start(), "city")
        .agg(count("*").alias("n_rows"), _user_sketch())
        .cube("month_start", "city")
        .agg(
            grouping_label({"month_start": "month", "city": "city"}),
            *sum_columns("n_rows"),
            _merged_estimate(),
        )
        .select("grouped_by", "month_start", "city", "n_rows", "users_estimate")
    )


def run_approx_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per month and city, with subtotals."""
    return estimate_distinct_users(
        read_ledger(spark, data_dir), read_profiles(spark, data_dir)
    )


def daily_user_sketches(ledger: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of user IDs per day."""
    return user_records(ledger).groupBy("report_date").agg(_user_sketch())


def estimate_users_in_period(sketches: DataFrame, period: Period) -> DataFrame:
    """Return a single row with the estimated distinct users in ``period``, using only the daily sketches."""
    return sketches.filter(period.contains()).agg(_merged_estimate())


def estimate_rolling_users(
    sketches: DataFrame, period: Period, window_lengths: Sequence[int]
) -> DataFrame:
    """Estimate distinct users in the trailing window ending on each day, for each window length."""
    require_positive(shortest_length=min(window_lengths))
    exploded_lengths = explode(lit(sorted(set(window_lengths))))
    window_end_dates = expr(
        "explode(sequence(report_date, date_add(report_date, period_days - 1)))"
    )
    estimates = (
        sketches.filter(period.reaching_back(max(window_lengths) - 1).contains())
        .withColumn("period_days", exploded_lengths)
        .withColumn("report_date", window_end_dates)
        .groupBy("report_date", "period_days")
        .agg(_merged_estimate())
    )
    window_spine = build_date_spine(sketches.sparkSession, period).withColumn(
        "period_days", exploded_lengths
    )
    return window_spine.join(estimates, window_spine.columns, "left").fillna(0)


def run_approx_rolling_users(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    period: Period = defaults.HISTORY,
    lengths: Sequence[int] = (1, 7, 30),
) -> DataFrame:
    """Write daily user sketches and use them to estimate rolling distinct users (1, 7 and 30 days by default)."""
    path = join_path(resolve_output_dir(spark, out_dir), "daily_user_sketches")
    sketches = write_table(daily_user_sketches(read_ledger(spark, data_dir)), path)
    return estimate_rolling_users(sketches, period, lengths)


def estimate_balance_quantiles(ledger: DataFrame, profiles: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of non-null balances per month and city."""
    quantiles = percentile_approx(
        "balance", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        join_ledger_with_cities(ledger.filter("balance IS NOT NULL"), profiles)
        .groupBy(month_start(), "city")
        .agg(
            count("*").alias("n_balances"),
            *[quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)],
        )
    )


def run_approx_balance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate balance percentiles per month and city, since large accounts skew the mean."""
    return estimate_balance_quantiles(
        read_ledger(spark, data_dir), read_profiles(spark, data_dir)
    )


def find_heavy_hitters(
    ledger: DataFrame, profiles: DataFrame, min_share: float
) -> DataFrame:
    """Return the users who account for at least ``min_share`` of their city's monthly volume.

    The city join already requires a shuffle by user. Pre-aggregating reduces that shuffle enough
    that a sketch would add no benefit, so the result is exact.
    """
    require_fraction(min_share=min_share)
    group_key = struct("month_start", "city").alias("city_month")
    user_volumes = materialize(
        user_months(ledger, F.sum(volume()).alias("volume_estimate"))
        .filter("volume_estimate > 0")
        .join(get_user_cities(profiles), "user_id")
        .select(group_key, "user_id", "volume_estimate")
    )
    city_volumes = user_volumes.groupBy("city_month").agg(
        F.sum("volume_estimate").alias("city_volume")
    )
    return (
        lookup_join(
            user_volumes, city_volumes, "city_month", allowance=SMALL_TABLE_BYTES
        )
        .filter(col("volume_estimate") / col("city_volume") >= min_share)
        .select("city_month.*", "user_id", "volume_estimate", "city_volume")
    )


def run_approx_heavy_users(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.01
) -> DataFrame:
    """Find the users with a large share of their city's monthly turnover."""
    return find_heavy_hitters(
        read_ledger(spark, data_dir), read_profiles(spark, data_dir), min_share
    )


def estimate_active_users(
    ledger: DataFrame, period: Period, min_days: int, fraction: float, seed: int
) -> DataFrame:
    """Estimate monthly active users by scaling up the count from a deterministic user-level sample."""
    require_fraction(fraction=fraction)
    sampled_ledger = ledger.filter(deterministic_rand(seed, "user_id") < fraction)
    active_counts = (
        user_months(sampled_ledger)
        .groupBy("month_start")
        .agg(count_if(col("active_days") >= min_days).alias("sampled_active"))
    )
    return (
        build_month_spine(ledger.sparkSession, period)
        .join(active_counts, "month_start", "left")
        .fillna(0)
        .withColumn(
            "active_estimate", F.round(col("sampled_active") / fraction).cast("bigint")
        )
    )


def run_approx_active_user_count(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = defaults.HISTORY,
    min_days: int = defaults.MIN_ACTIVE_DAYS,
    fraction: float = 0.1,
    seed: int = defaults.SEED,
) -> DataFrame:
    """Estimate monthly active users quickly from a sample of users."""
    return estimate_active_users(
        read_ledger(spark, data_dir), period, min_days, fraction, seed
    )
