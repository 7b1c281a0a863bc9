"""Per-user statements, running totals and rankings."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    last,
    lit,
    try_divide,
    when,
)

from tidebook import defaults
from tidebook.functions.balances import latest_balance
from tidebook.functions.flows import FLOWS, sum_flows, net_flow, sum_columns
from tidebook.operators.joins import lookup_join
from tidebook.operators.ordered import with_running_totals, with_running_sum
from tidebook.plans.analysis.grains import user_days, user_months
from tidebook.plans.reports.standard import compute_user_turnover
from tidebook.sources.readers import read_ledger
from tidebook.sources.records import user_records
from tidebook.sources.writers import write_table
from tidebook.storage.files import join_path
from tidebook.storage.scratch import materialize, resolve_output_dir
from tidebook.validation import require_positive


def build_monthly_statements(ledger: DataFrame) -> DataFrame:
    """Return active days, flows, and opening and closing balances for each user and month with records.

    If a month has no non-null balance, its closing balance equals its opening balance.
    """
    user_window = Window.partitionBy("user_id").orderBy("month_start")
    opening_balance = last("balance", True).over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        user_months(ledger, *sum_flows(), latest_balance()["balance"].alias("balance"))
        .withColumn("opening_balance", opening_balance)
        .withColumn("closing_balance", coalesce("balance", "opening_balance"))
        .drop("balance")
    )


def run_user_monthly_statement(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every user's monthly statement to a table partitioned by month."""
    statements = build_monthly_statements(read_ledger(spark, data_dir))
    return write_table(
        statements,
        join_path(resolve_output_dir(spark, out_dir), "statements"),
        ["month_start"],
    )


def compute_running_net_flow(ledger: DataFrame) -> DataFrame:
    """Return each record's net flow and the user's running total, ordered by date and load time."""
    order_cols = ["report_date", "loaded_at"]
    records = user_records(ledger).select(
        "user_id", *order_cols, net_flow().alias("net_flow")
    )
    return with_running_sum(
        records, ["user_id"], order_cols, "net_flow", "net_to_date"
    ).drop("loaded_at")


def run_ledger_running_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every record with its user's cumulative net inflow."""
    return compute_running_net_flow(read_ledger(spark, data_dir))


def rank_users_by_turnover(ledger: DataFrame) -> DataFrame:
    """Rank all users by turnover, with the cumulative user count and turnover share at each rank."""
    user_turnover = materialize(
        compute_user_turnover(user_records(ledger.dropna(subset=list(FLOWS.values()))))
    )
    decimal_total = col("flow_total").cast("decimal(19, 0)")
    fund_total = user_turnover.agg(F.sum(decimal_total).cast("double")).scalar()
    rank_lookup = with_running_totals(
        user_turnover.groupBy("flow_total").agg(count("*").alias("n_users")),
        keys=[],
        order=[desc("flow_total")],
        totals={
            "user_rank": lit(1),
            "users_at_or_above": col("n_users"),
            "turnover": decimal_total * col("n_users"),
        },
    ).select(
        "flow_total",
        "user_rank",
        "users_at_or_above",
        try_divide(col("turnover").cast("double"), fund_total).alias(
            "cumulative_share"
        ),
    )
    return lookup_join(user_turnover, materialize(rank_lookup), "flow_total").select(
        "user_id", *rank_lookup.columns
    )


def run_user_flow_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all users by turnover and report their cumulative share of the total."""
    return rank_users_by_turnover(read_ledger(spark, data_dir))


def _compute_band_lower_bounds(
    user_sizes: DataFrame, n_bands: int
) -> list[tuple[int, int]]:
    """Return the exact minimum size of each non-empty band as (band, size) pairs, highest band first."""
    non_null_sizes = user_sizes.filter("size IS NOT NULL")
    size_counts = non_null_sizes.groupBy("size").agg(count("*").alias("n_users"))
    lower_bounds = (
        with_running_totals(size_counts, [], ["size"], {"up_to": col("n_users")})
        .withColumn("population", non_null_sizes.agg(count("*")).scalar())
        .groupBy(expr(f"1 + {n_bands} * (up_to - n_users) div population AS band"))
        .agg(F.min("size"))
    )
    return sorted(map(tuple, lower_bounds.collect()), reverse=True)


def assign_size_bands(ledger: DataFrame, n_bands: int) -> DataFrame:
    """Assign each user a ``size_band`` based on their maximum balance.

    Bands are equal-frequency bins numbered from 1, except that ties always share a band. Users
    with no non-null balance get band 0.
    """
    require_positive(n_bands=n_bands)
    user_sizes = materialize(
        user_records(ledger).groupBy("user_id").agg(F.max("balance").alias("size"))
    )
    band_cases = [
        when(col("size") >= lower_bound, band)
        for band, lower_bound in _compute_band_lower_bounds(user_sizes, n_bands)
    ]
    return user_sizes.select(
        "user_id", coalesce(*band_cases, lit(0)).alias("size_band")
    )


def aggregate_daily_flow_by_size(ledger: DataFrame, n_bands: int) -> DataFrame:
    """Aggregate user counts and flows per day and account size band."""
    return (
        user_days(ledger, *sum_flows())
        .join(assign_size_bands(ledger, n_bands), "user_id")
        .groupBy("report_date", "size_band")
        .agg(count("*").alias("n_users"), *sum_columns(*FLOWS))
    )


def run_daily_flow_by_user_size(
    spark: SparkSession, data_dir: str, *, n_bands: int = defaults.SIZE_BANDS
) -> DataFrame:
    """Report daily flows by account size band, to separate large accounts from small ones."""
    return aggregate_daily_flow_by_size(read_ledger(spark, data_dir), n_bands)
