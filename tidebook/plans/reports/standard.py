"""Source-independent transformations for the four standard reports over typed records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc_nulls_last, expr, lit

from tidebook.functions.dates import count_distinct_days_in_month
from tidebook.functions.flows import sum_flows, gross_flow
from tidebook.operators.ranking import get_top_ranked
from tidebook.sources.records import get_user_cities


def daily_flow(records: DataFrame) -> DataFrame:
    """Return the record count, ``daily_purchase`` and ``daily_redeem`` for each date."""
    return records.groupBy("report_date").agg(
        count("*").alias("n_rows"), *sum_flows("daily_")
    )


def active_days(month_records: DataFrame) -> DataFrame:
    """Count the distinct days of the month on which each user has a record, regardless of amounts."""
    return month_records.groupBy("user_id").agg(
        count_distinct_days_in_month().alias("active_days")
    )


def count_active(users: DataFrame, min_days: int) -> DataFrame:
    """Count users with at least ``min_days`` active days, as a single row."""
    return users.filter(col("active_days") >= min_days).agg(
        count("*").alias("active_users")
    )


def get_unique_user_cities(profiles: DataFrame) -> DataFrame:
    """Build the user-to-city lookup, with a weight of 1, from profiles that are unique per user."""
    return get_user_cities(profiles).withColumn("copies", lit(1))


def get_weighted_user_cities(profiles: DataFrame) -> DataFrame:
    """Build a weighted user-to-city lookup from profiles that may contain duplicate users.

    A record counts once per matching profile row. Using the ``copies`` count as a weight gives that
    result without join fan-out.
    """
    return profiles.groupBy("user_id", "city").agg(count("*").alias("copies"))


def city_average_balance(day_records: DataFrame, residents: DataFrame) -> DataFrame:
    """Return the average non-null balance per city, in descending order."""
    user_balances = day_records.groupBy("user_id").agg(
        expr("sum(double(balance)) AS held"), count("balance").alias("n_balances")
    )
    weighted_mean = expr("try_divide(sum(held * copies), sum(n_balances * copies))")
    return (
        user_balances.join(residents, "user_id")
        .groupBy("city")
        .agg(weighted_mean.alias("average_balance"))
        .orderBy(desc_nulls_last("average_balance"), "city")
    )


def compute_user_turnover(records: DataFrame) -> DataFrame:
    """Sum each user's purchases and redemptions as ``flow_total``; null if every gross flow is null."""
    return records.groupBy("user_id").agg(F.sum(gross_flow()).alias("flow_total"))


def city_top_users(turnover: DataFrame, residents: DataFrame, ranks: int) -> DataFrame:
    """Return the users with one of their city's top ``ranks`` distinct totals, including ties."""
    totals = turnover.join(residents, "user_id").selectExpr(
        "city", "user_id", "flow_total * copies AS flow_total"
    )
    return get_top_ranked(totals, ["city"], "flow_total", ranks)
