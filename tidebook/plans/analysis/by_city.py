"""Balances, flows and top users by city. Only users with a profile are included; null cities form one group."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    expr,
    greatest,
    lag,
    lit,
    struct,
    try_divide,
)

from tidebook import defaults
from tidebook.functions.balances import latest_balance
from tidebook.functions.flows import FLOWS, sum_flows, gross_flow, sum_columns
from tidebook.functions.grouping import grouping_label
from tidebook.operators.ranking import rank_distinct_values, get_top_ranked
from tidebook.operators.series import date_ordered_window, fill_gaps, cumulative_window
from tidebook.periods import Period
from tidebook.plans.analysis.grains import user_days, user_months
from tidebook.sources.readers import read_ledger, read_profiles
from tidebook.sources.records import (
    StarSchema,
    combine_market_rates,
    get_user_cities,
    join_ledger_with_cities,
)
from tidebook.sources.schemas import RATE_COLUMNS
from tidebook.storage.scratch import materialize

_SEGMENT_COLUMNS = ("city", "sex", "constellation")
_MIN_CORRELATION_DAYS = 3


def aggregate_city_daily_flows(
    ledger: DataFrame, profiles: DataFrame, period: Period | None = None
) -> DataFrame:
    """Sum ``purchase`` and ``redeem`` for each city and date that has records."""
    return (
        join_ledger_with_cities(ledger, profiles, period)
        .groupBy("city", "report_date")
        .agg(*sum_flows())
    )


def city_daily_balance(ledger: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return the count and mean of non-null balances per date and city."""
    return (
        join_ledger_with_cities(ledger, profiles)
        .groupBy("report_date", "city")
        .agg(
            count("balance").alias("n_balances"),
            avg("balance").alias("average_balance"),
        )
    )


def run_city_daily_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the city mean-balance report for every day."""
    return city_daily_balance(
        read_ledger(spark, data_dir), read_profiles(spark, data_dir)
    )


def compute_city_holdings(
    ledger: DataFrame, profiles: DataFrame, period: Period
) -> DataFrame:
    """Return the user count and total and mean balance per day and city, using each user's latest balance.

    Instead of forward-filling each user's balance onto days without records, this computes a
    balance delta per user-day and takes a cumulative sum of the deltas per city.
    """
    closing_balance = latest_balance()["balance"].alias("balance")
    balances = user_days(
        ledger.filter("balance IS NOT NULL"),
        closing_balance,
        period=Period.through(period.end),
    )
    daily_deltas = (
        balances.withColumn(
            "before", lag("balance").over(date_ordered_window("user_id"))
        )
        .join(get_user_cities(profiles), "user_id")
        .groupBy(
            "city", greatest("report_date", lit(period.start)).alias("report_date")
        )
        .agg(
            expr("count_if(before IS NULL) AS n_users"),
            expr("sum(balance - coalesce(before, 0)) AS total_balance"),
        )
    )
    city_window = cumulative_window("city")
    return (
        fill_gaps(daily_deltas, period, ["city"])
        .withColumns(
            {
                name: F.sum(name).over(city_window)
                for name in ("n_users", "total_balance")
            }
        )
        .filter("n_users > 0")
        .select("report_date", "city", "n_users", "total_balance")
        .withColumn("average_balance", try_divide("total_balance", "n_users"))
    )


def run_city_holdings_daily(
    spark: SparkSession, data_dir: str, *, period: Period = defaults.HISTORY
) -> DataFrame:
    """Report daily holdings per city, carrying balances forward over days without records."""
    return compute_city_holdings(
        read_ledger(spark, data_dir), read_profiles(spark, data_dir), period
    )


def compute_city_flow_trend(
    ledger: DataFrame, profiles: DataFrame, period: Period
) -> DataFrame:
    """Return gap-filled daily flows per city, with the 7-day moving average and running total of net inflow."""
    net_inflow = col("purchase") - col("redeem")
    return fill_gaps(
        aggregate_city_daily_flows(ledger, profiles, period), period, ["city"]
    ).withColumns(
        {
            "net_mean_7": avg(net_inflow).over(
                date_ordered_window("city").rowsBetween(-6, 0)
            ),
            "net_to_date": F.sum(net_inflow).over(cumulative_window("city")),
        }
    )


def run_city_daily_flow_trend(
    spark: SparkSession, data_dir: str, *, period: Period = defaults.HISTORY
) -> DataFrame:
    """Report gap-filled daily flows per city, with the 7-day average and cumulative net inflow."""
    return compute_city_flow_trend(
        read_ledger(spark, data_dir), read_profiles(spark, data_dir), period
    )


def city_monthly_top_users(
    ledger: DataFrame, profiles: DataFrame, ranks: int
) -> DataFrame:
    """Return the top users by turnover per month and city, with their prior-month rank (not capped at ``ranks``)."""
    group_keys = ["month_start", "city"]
    totals = materialize(
        user_months(ledger, F.sum(gross_flow()).alias("flow_total"))
        .join(get_user_cities(profiles), "user_id")
        .select(*group_keys, "user_id", "flow_total")
    )
    top_users = get_top_ranked(totals, group_keys, "flow_total", ranks)
    join_keys = ["user_id", "month_start"]
    previous_month_keys = top_users.withColumn(
        "month_start", add_months("month_start", -1)
    )
    previous_ranks = (
        totals.join(previous_month_keys, join_keys, "left_semi")
        .join(
            rank_distinct_values(totals, group_keys, "flow_total"),
            struct(*group_keys, "flow_total") == col("level"),
        )
        .selectExpr(
            "user_id",
            "add_months(month_start, 1) AS month_start",
            "int(user_rank) AS previous_rank",
        )
    )
    return top_users.join(previous_ranks, join_keys, "left").select(
        *top_users.columns, "previous_rank"
    )


def run_city_monthly_top_users(
    spark: SparkSession, data_dir: str, *, ranks: int = defaults.TOP_RANKS
) -> DataFrame:
    """List each city's top users for every month, with their rank in the previous month."""
    ledger = read_ledger(spark, data_dir)
    profiles = read_profiles(spark, data_dir)
    return city_monthly_top_users(ledger, profiles, ranks)


def aggregate_segment_flow_totals(ledger: DataFrame, profiles: DataFrame) -> DataFrame:
    """Aggregate monthly user counts and flows for every grouping set of city, sex and constellation.

    Each user belongs to exactly one group at the finest grain, so even distinct counts are additive.
    Subtotals are rolled up from those groups, which avoids expanding every record eight times.
    """
    base_totals = (
        user_months(ledger, *sum_flows())
        .join(profiles, "user_id")
        .groupBy("month_start", *_SEGMENT_COLUMNS)
        .agg(count("*").alias("n_users"), *sum_columns(*FLOWS))
    )
    grouping_sets = [
        ["month_start", *subset]
        for size in range(len(_SEGMENT_COLUMNS) + 1)
        for subset in combinations(_SEGMENT_COLUMNS, size)
    ]
    label = grouping_label({name: name for name in _SEGMENT_COLUMNS})
    return (
        base_totals.groupingSets(grouping_sets, "month_start", *_SEGMENT_COLUMNS)
        .agg(label, *sum_columns("n_users", *FLOWS))
        .select("month_start", "grouped_by", *_SEGMENT_COLUMNS, "n_users", *FLOWS)
    )


def run_segment_flow_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly flows and user counts by city, sex and constellation, with all subtotals."""
    return aggregate_segment_flow_totals(
        read_ledger(spark, data_dir), read_profiles(spark, data_dir)
    )


def _correlation(flow: str) -> Column:
    """Aggregate the Pearson correlation of ``flow`` with ``rate``; null with too few days or if either is constant."""
    masked_flow = f"IF(rate IS NULL, NULL, {flow})"
    return expr(f"""IF(count(rate) >= {_MIN_CORRELATION_DAYS}
                   AND min(rate) < max(rate) AND min({masked_flow}) < max({masked_flow}),
               try_divide(covar_pop(rate, {flow}), stddev_pop(rate) * stddev_pop({masked_flow})),
               NULL) AS {flow}_corr""")


def compute_flow_rate_correlation(star_schema: StarSchema) -> DataFrame:
    """Correlate each city's daily purchases and redemptions with each rate, on days when the rate is non-null."""
    return (
        aggregate_city_daily_flows(star_schema.ledger, star_schema.profiles)
        .join(
            combine_market_rates(star_schema.yields, star_schema.rates),
            "report_date",
            "left",
        )
        .unpivot(["city", *FLOWS], list(RATE_COLUMNS), "rate_name", "rate")
        .groupBy("city", "rate_name")
        .agg(count("rate").alias("n_days"), *[_correlation(flow) for flow in FLOWS])
    )


def run_flow_rate_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the correlation of each city's flows with the yield and each tenor, for feature selection."""
    return compute_flow_rate_correlation(StarSchema.read(spark, data_dir))
