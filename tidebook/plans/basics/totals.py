"""The aggregations, joins and rankings used by the standard reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc_nulls_last, lit

from tidebook import defaults
from tidebook.functions.flows import FLOWS, sum_flows, gross_flow, sum_flows_nullable
from tidebook.operators.ranking import with_dense_rank
from tidebook.operators.splits import TEST, TRAIN
from tidebook.plans.analysis.grains import get_distinct_user_dates, user_months
from tidebook.plans.basics.views import CORE_COLUMNS
from tidebook.plans.features.record_level import split_ledger
from tidebook.plans.reports import standard
from tidebook.plans.reports.adhoc import query_tables
from tidebook.sources.readers import read_ledger, read_profiles
from tidebook.sources.records import (
    StarSchema,
    get_user_cities,
    join_ledger_with_cities,
    user_records,
)
from tidebook.sources.schemas import OVERNIGHT_RATE_COLUMN, YIELD_COLUMN
from tidebook.storage.scratch import materialize

CITY_ACCOUNT_SIZES_SQL = """
WITH accounts AS (
    SELECT l.user_id, max(l.balance) AS peak_balance FROM ledger l
    WHERE l.report_date IS NOT NULL GROUP BY l.user_id
),
located AS (
    SELECT p.city, a.peak_balance FROM accounts a JOIN user_profiles p ON p.user_id = a.user_id
)
SELECT city, count(*) AS n_users, avg(peak_balance) AS mean_peak_balance FROM located GROUP BY city
"""


def _read_user_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    return standard.compute_user_turnover(user_records(read_ledger(spark, data_dir)))


def run_sql_over_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each city's user count and mean peak balance, using SQL over the named tables."""
    return query_tables(StarSchema.read(spark, data_dir), CITY_ACCOUNT_SIZES_SQL)


def run_join_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each record with its user's city, dropping users without a profile."""
    records = join_ledger_with_cities(
        read_ledger(spark, data_dir), read_profiles(spark, data_dir)
    )
    return records.select(*CORE_COLUMNS, "city")


def run_join_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the records that match all three dimension tables by day and city, with the day's rates."""
    records = StarSchema.read(spark, data_dir).records()
    return records.groupBy(
        "report_date", "city", YIELD_COLUMN, OVERNIGHT_RATE_COLUMN
    ).agg(count("*").alias("n_rows"), *sum_flows())


def run_count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records that have a user ID and a valid date."""
    return user_records(read_ledger(spark, data_dir)).agg(count("*").alias("n_rows"))


def run_distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct (user, date) pairs."""
    return (
        user_records(read_ledger(spark, data_dir))
        .select("user_id", "report_date")
        .distinct()
    )


def run_count_distinct_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact number of distinct active days per user."""
    user_dates = get_distinct_user_dates(read_ledger(spark, data_dir))
    return user_dates.groupBy("user_id").agg(count("*").alias("active_days"))


def run_filter_aggregate(
    spark: SparkSession, data_dir: str, *, min_days: int = defaults.MIN_ACTIVE_DAYS
) -> DataFrame:
    """List the users with at least ``min_days`` active days in each month, with their day counts."""
    return user_months(read_ledger(spark, data_dir)).filter(
        col("active_days") >= min_days
    )


def run_sum_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each user's purchases and redemptions; a total is null if all its values are null."""
    return (
        user_records(read_ledger(spark, data_dir))
        .groupBy("user_id")
        .agg(*sum_flows_nullable())
    )


def run_avg_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each city's mean balance over all its records, ignoring nulls."""
    records = run_join_profile(spark, data_dir)
    return records.groupBy("city").agg(avg("balance").alias("average_balance"))


def run_sum_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each user's turnover per month."""
    monthly_turnover = user_months(
        read_ledger(spark, data_dir), F.sum(gross_flow()).alias("flow_total")
    )
    return monthly_turnover.drop("active_days")


def run_sort_descending(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all users in descending order of lifetime turnover."""
    return _read_user_turnover(spark, data_dir).orderBy(
        desc_nulls_last("flow_total"), "user_id"
    )


def run_limit_rows(
    spark: SparkSession, data_dir: str, *, n_users: int = 20
) -> DataFrame:
    """List the top ``n_users`` users by lifetime turnover."""
    return run_sort_descending(spark, data_dir).limit(n_users)


def run_dense_rank_in_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense-rank every user with a profile within their city by lifetime turnover."""
    totals = _read_user_turnover(spark, data_dir).join(
        get_user_cities(read_profiles(spark, data_dir)), "user_id"
    )
    return with_dense_rank(materialize(totals), ["city"], "flow_total")


def run_top_k_per_group(
    spark: SparkSession, data_dir: str, *, ranks: int = defaults.TOP_RANKS
) -> DataFrame:
    """List each city's top users by lifetime turnover, including ties."""
    user_cities = standard.get_unique_user_cities(read_profiles(spark, data_dir))
    return standard.city_top_users(
        _read_user_turnover(spark, data_dir), user_cities, ranks
    )


def run_sort_multi_key(
    spark: SparkSession, data_dir: str, *, ranks: int = defaults.TOP_RANKS
) -> DataFrame:
    """Sort the top users by city and lifetime rank, as the city report does, then drop the rank column."""
    top_users = run_top_k_per_group(spark, data_dir, ranks=ranks)
    return top_users.orderBy("city", "user_rank", "user_id").drop("user_rank")


def run_split_train_test(
    spark: SparkSession,
    data_dir: str,
    *,
    weights: Sequence[float] = defaults.HOLDOUT_WEIGHTS,
    seed: int = defaults.SEED,
) -> DataFrame:
    """List every record with its train/test split assignment."""
    train, test = split_ledger(read_ledger(spark, data_dir), weights, seed)
    combined = train.withColumn("side", lit(TRAIN)).unionByName(
        test.withColumn("side", lit(TEST))
    )
    return combined.select("user_id", "report_date", *FLOWS.values(), "side")
