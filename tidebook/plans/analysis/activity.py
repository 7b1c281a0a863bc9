"""Active user, retention and streak metrics. Any record counts as activity, regardless of its amounts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    datediff,
    expr,
    lag,
    lead,
    least,
    months_between,
    when,
    zeroifnull,
)

from tidebook import defaults
from tidebook.functions.flows import sum_flows, sum_columns
from tidebook.operators.series import (
    date_ordered_window,
    build_date_spine,
    build_month_spine,
    cumulative_window,
)
from tidebook.periods import Period
from tidebook.plans.analysis.grains import get_distinct_user_dates, user_months
from tidebook.sources.readers import read_ledger, read_profiles
from tidebook.sources.records import get_user_cities
from tidebook.validation import require_positive


def count_monthly_active_users(
    ledger: DataFrame, profiles: DataFrame, min_days: int
) -> DataFrame:
    """Count users, active users and user-days per month and city. Users without a profile have a null city."""
    return (
        user_months(ledger)
        .join(get_user_cities(profiles), "user_id", "left")
        .groupBy("month_start", "city")
        .agg(
            count("*").alias("n_users"),
            count_if(col("active_days") >= min_days).alias("active_users"),
            F.sum("active_days").alias("user_days"),
        )
    )


def run_monthly_active_users(
    spark: SparkSession, data_dir: str, *, min_days: int = defaults.MIN_ACTIVE_DAYS
) -> DataFrame:
    """Count users and active users for every month and city."""
    ledger = read_ledger(spark, data_dir)
    profiles = read_profiles(spark, data_dir)
    return count_monthly_active_users(ledger, profiles, min_days)


def rolling_active_users(
    ledger: DataFrame, period: Period, window_days: int, min_days: int
) -> DataFrame:
    """Compute exact daily counts of users and active users over a trailing window.

    A user is counted from each activity date until their next one, or until the earliest date they
    need to qualify leaves the window. Each interval emits +1 at its start and -1 at its end, and the
    counts are running sums of these deltas, so the cost does not grow with the window length.
    """
    require_positive(window_days=window_days, min_days=min_days)
    lookback_period = period.reaching_back(window_days - 1)
    min_days_by_metric = {"n_users": 1, "active_users": min_days}
    user_window = date_ordered_window("user_id")
    interval_ends = {}
    for name, n_dates in min_days_by_metric.items():
        expiry_date = date_add(
            lag("report_date", n_dates - 1).over(user_window), window_days
        )
        interval_end = least(expiry_date, lead("report_date").over(user_window))
        interval_ends[name] = when(expiry_date > col("report_date"), interval_end)
    deltas_df = (
        get_distinct_user_dates(ledger, lookback_period)
        .withColumns(interval_ends)
        .selectExpr(
            """stack(3, report_date, int(n_users IS NOT NULL), int(active_users IS NOT NULL),
                        n_users, -1, 0,
                        active_users, 0, -1) AS (report_date, n_users, active_users)"""
        )
        .groupBy("report_date")
        .agg(*sum_columns(*min_days_by_metric))
    )
    return (
        build_date_spine(ledger.sparkSession, lookback_period)
        .join(deltas_df, "report_date", "left")
        .withColumns(
            {
                name: zeroifnull(F.sum(name).over(cumulative_window()))
                for name in min_days_by_metric
            }
        )
        .filter(period.contains())
    )


def run_rolling_active_users(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = defaults.HISTORY,
    window_days: int = 30,
    min_days: int = defaults.MIN_ACTIVE_DAYS,
) -> DataFrame:
    """Count users and active users for every day over a trailing window."""
    return rolling_active_users(
        read_ledger(spark, data_dir), period, window_days, min_days
    )


def active_user_transitions(
    ledger: DataFrame, period: Period, min_days: int
) -> DataFrame:
    """Count each month's new, retained and returning active users, and the users who lapsed."""
    active_df = user_months(ledger).filter(col("active_days") >= min_days)
    previous_active_month = lag("month_start").over(
        Window.partitionBy("user_id").orderBy("month_start")
    )
    monthly_counts_df = (
        active_df.withColumn(
            "gap", months_between("month_start", previous_active_month)
        )
        .groupBy("month_start")
        .agg(
            count("*").alias("active_users"),
            expr("count_if(gap IS NULL) AS n_new"),
            expr("count_if(gap = 1) AS n_retained"),
            expr("count_if(gap > 1) AS n_returned"),
        )
    )
    first_month = period.start.replace(day=1)
    lookback_period = Period(first_month, period.end).reaching_back(1)
    previous_active_users = lag("active_users").over(Window.orderBy("month_start"))
    return (
        build_month_spine(ledger.sparkSession, lookback_period)
        .join(monthly_counts_df, "month_start", "left")
        .fillna(0)
        .withColumn("n_lapsed", previous_active_users - col("n_retained"))
        .filter(col("month_start") >= first_month)
    )


def run_active_user_transitions(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = defaults.HISTORY,
    min_days: int = defaults.MIN_ACTIVE_DAYS,
) -> DataFrame:
    """Break down each month's change in active users."""
    return active_user_transitions(read_ledger(spark, data_dir), period, min_days)


def compute_cohort_retention(ledger: DataFrame) -> DataFrame:
    """Compute retained users and their flows per cohort (month of first record) and months elapsed."""
    cohort_month = F.min("month_start").over(Window.partitionBy("user_id"))
    months_since = (
        months_between("month_start", "cohort_month").cast("int").alias("months_since")
    )
    # Every user in a cohort appears in its first month, so the maximum count is the cohort size.
    cohort_size = F.max("n_users").over(Window.partitionBy("cohort_month"))
    return (
        user_months(ledger, *sum_flows())
        .withColumn("cohort_month", cohort_month)
        .groupBy("cohort_month", months_since)
        .agg(count("*").alias("n_users"), *sum_columns("purchase", "redeem"))
        .withColumn("cohort_size", cohort_size)
        .selectExpr(
            "cohort_month",
            "months_since",
            "cohort_size",
            "n_users",
            "n_users / cohort_size AS retention",
            "purchase",
            "redeem",
        )
    )


def run_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each monthly cohort of new users."""
    return compute_cohort_retention(read_ledger(spark, data_dir))


def compute_activity_streaks(ledger: DataFrame) -> DataFrame:
    """Compute each user's active days, consecutive-day streaks, longest streak (earliest if tied) and longest gap."""
    gap_days = (
        datediff("report_date", lag("report_date").over(date_ordered_window("user_id")))
        - 1
    )
    is_streak_start = expr("pause IS NULL OR pause > 0")
    streak_start = F.max(when(is_streak_start, col("report_date"))).over(
        cumulative_window("user_id")
    )
    return (
        get_distinct_user_dates(ledger)
        .withColumn("pause", gap_days)
        .withColumn("streak_start", streak_start)
        .withColumn("length", datediff("report_date", "streak_start") + 1)
        .groupBy("user_id")
        .agg(
            count("*").cast("int").alias("active_days"),
            count_if(is_streak_start).cast("int").alias("n_streaks"),
            F.max("length").alias("longest_streak"),
            expr(
                "min_by(streak_start, struct(-length, streak_start)) AS longest_start"
            ),
            zeroifnull(F.max("pause")).alias("longest_pause"),
        )
    )


def run_user_activity_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each user's active days, streaks and inactivity gaps."""
    return compute_activity_streaks(read_ledger(spark, data_dir))
