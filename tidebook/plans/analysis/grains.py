"""Ledger aggregations at user-day and user-month grain.

Aggregating to these grains removes key skew: a pooled account with a third of all records ends up
no larger than any other account, so downstream joins and windows by user are safe.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_set, explode

from tidebook.functions.dates import count_distinct_days_in_month, month_start
from tidebook.periods import Period
from tidebook.sources.records import user_records


def user_months(
    ledger: DataFrame, *agg_exprs: Column, period: Period | None = None
) -> DataFrame:
    """Compute ``active_days`` and the given aggregates per user and ``month_start``."""
    return (
        user_records(ledger, period)
        .groupBy("user_id", month_start())
        .agg(count_distinct_days_in_month().alias("active_days"), *agg_exprs)
    )


def user_days(
    ledger: DataFrame, *agg_exprs: Column, period: Period | None = None
) -> DataFrame:
    """Compute the given aggregates per user and ``report_date``."""
    return (
        user_records(ledger, period).groupBy("user_id", "report_date").agg(*agg_exprs)
    )


def get_distinct_user_dates(
    ledger: DataFrame, period: Period | None = None
) -> DataFrame:
    """Return distinct (user, date) pairs, partitioned by user after a single shuffle.

    Each user's set is bounded by the number of calendar days and is deduplicated on the map side.
    """
    return (
        user_records(ledger, period)
        .groupBy("user_id")
        .agg(collect_set("report_date").alias("dates"))
        .select("user_id", explode("dates").alias("report_date"))
    )
