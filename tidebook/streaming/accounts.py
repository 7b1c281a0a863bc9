"""Streaming jobs that keep one small state row per user.

Each uses a built-in aggregation, so hot keys are partially aggregated before the shuffle.
Only users updated in a micro-batch are emitted, and only those are joined to the profiles table.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from tidebook import defaults
from tidebook.functions.balances import latest_balance
from tidebook.functions.dates import count_distinct_days_in_month, month_start
from tidebook.functions.flows import FLOWS, sum_columns
from tidebook.operators.ranking import get_top_ranked
from tidebook.periods import Period
from tidebook.plans.reports.standard import compute_user_turnover
from tidebook.sources.readers import read_profiles
from tidebook.sources.records import user_records
from tidebook.storage.files import join_path
from tidebook.storage.scratch import materialize
from tidebook.storage.stored_table import VersionedTable
from tidebook.streaming.sinks import StreamingJob, large_state, start_foreach_batch_sink
from tidebook.streaming.source import replay_ledger
from tidebook.streaming.user_log import UserLog
from tidebook.validation import require_positive


def start_active_users(
    ledger: DataFrame,
    out_dir: str,
    min_days: int = defaults.MIN_ACTIVE_DAYS,
    every: str | None = None,
) -> StreamingJob:
    """Append each user-month once, in the micro-batch where it reaches ``min_days`` active days.

    The state store tracks the active days of each user-month and which user-months have been emitted,
    so earlier output is never read back.
    """
    require_positive(min_days=min_days)
    spark = ledger.sparkSession
    table = VersionedTable(
        spark, join_path(out_dir, "announced_users"), "month_start date, user_id bigint"
    )
    active_df = (
        user_records(ledger)
        .groupBy("user_id", month_start())
        .agg(count_distinct_days_in_month().alias("active_days"))
        .filter(col("active_days") >= min_days)
    )
    # Reversing the key order forces a separate stage, as Spark cannot update both state stores in one task.
    newly_active_df = active_df.select("month_start", "user_id").dropDuplicates()
    with large_state(spark):
        return StreamingJob(
            table,
            [
                start_foreach_batch_sink(
                    table, newly_active_df, "update", table.append, every
                )
            ],
        )


def run_stream_active_users(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    min_days: int = defaults.MIN_ACTIVE_DAYS,
) -> DataFrame:
    """Emit each user once per month, as soon as they reach ``min_days`` distinct active days."""
    start_job = partial(start_active_users, min_days=min_days)
    return replay_ledger(
        spark, data_dir, out_dir, start_job, ["user_id", "report_date"]
    )


def start_city_balance(
    ledger: DataFrame, out_dir: str, profiles: DataFrame, every: str | None = None
) -> StreamingJob:
    """Maintain each city's user count and total and mean current balance in a versioned table.

    Each micro-batch subtracts its users' previous balances from the stored aggregates and adds the new
    ones. A user is attributed to the city in their profile when their last record arrived.
    """
    spark = ledger.sparkSession
    schema = "city int, n_users bigint, total_balance bigint, average_balance double"
    table = VersionedTable(spark, join_path(out_dir, "live_city_balance"), schema)
    changelog = UserLog(spark, join_path(table.path, "_users"))
    balances_df = (
        user_records(ledger.filter("balance IS NOT NULL"))
        .groupBy("user_id")
        .agg(latest_balance()["balance"].alias("value"))
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates_df = changelog.record(batch_df, profiles, batch_id)
        totals_df = (
            table.read()
            .select("city", "n_users", "total_balance")
            .union(updates_df.selectExpr("city", "1", "value"))
            .union(
                changelog.before(updates_df, batch_id).selectExpr(
                    "city", "-1", "-value"
                )
            )
            .groupBy("city")
            .agg(*sum_columns("n_users", "total_balance"))
            .filter("n_users > 0")
        )
        table.replace(
            totals_df.selectExpr("*", "total_balance / n_users AS average_balance"),
            batch_id,
        )

    with large_state(spark):
        return StreamingJob(
            table,
            [
                start_foreach_batch_sink(
                    table, balances_df, "update", process_batch, every
                )
            ],
        )


def run_stream_city_balance(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain each city's total and mean current balance from the ledger stream."""
    start_job = partial(start_city_balance, profiles=read_profiles(spark, data_dir))
    return replay_ledger(
        spark,
        data_dir,
        out_dir,
        start_job,
        ["user_id", "report_date", "loaded_at", "balance"],
    )


def start_city_top_users(
    ledger: DataFrame,
    out_dir: str,
    profiles: DataFrame,
    period: Period = defaults.REPORT_MONTH,
    ranks: int = defaults.TOP_RANKS,
    every: str | None = None,
) -> StreamingJob:
    """Maintain each city's top users by turnover for ``period`` in a versioned table.

    Each micro-batch ranks its users against the stored leaderboard. Other users can only qualify if a
    city's cutoff drops, as it can after a reversal or a new tie, so only those cities are fully re-ranked.
    """
    spark = ledger.sparkSession
    schema = "city int, user_id bigint, flow_total bigint, user_rank int"
    table = VersionedTable(spark, join_path(out_dir, "live_city_top_users"), schema)
    changelog = UserLog(spark, join_path(table.path, "_users"))
    turnover_df = compute_user_turnover(user_records(ledger, period)).withColumnRenamed(
        "flow_total", "value"
    )

    def get_top_users(df: DataFrame) -> DataFrame:
        return get_top_ranked(
            df.selectExpr("city", "user_id", "value AS flow_total"),
            ["city"],
            "flow_total",
            ranks,
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates_df = changelog.record(batch_df, profiles, batch_id)
        previous_df = table.read()
        unchanged_df = previous_df.join(
            updates_df, "user_id", "left_anti"
        ).withColumnRenamed("flow_total", "value")
        leaderboard_df = get_top_users(
            unchanged_df.unionByName(updates_df, allowMissingColumns=True)
        )
        rerank_cities_df = materialize(
            _find_cities_with_lower_cutoff(previous_df, leaderboard_df, ranks)
        )
        if not rerank_cities_df.isEmpty():
            valid_df = leaderboard_df.join(
                rerank_cities_df.toDF("unsettled"),
                expr("city <=> unsettled"),
                "left_anti",
            )
            leaderboard_df = valid_df.unionByName(
                get_top_users(changelog.current_in(rerank_cities_df))
            )
        table.replace(leaderboard_df, batch_id)

    with large_state(spark):
        return StreamingJob(
            table,
            [
                start_foreach_batch_sink(
                    table, turnover_df, "update", process_batch, every
                )
            ],
        )


def _find_cities_with_lower_cutoff(
    before_df: DataFrame, after_df: DataFrame, ranks: int
) -> DataFrame:
    """Return cities whose turnover at the last rank decreased. A null cutoff excludes no one, so it is lowest."""

    def get_cutoff(snapshot: str) -> Column:
        return F.max(when(col("board") == snapshot, col("flow_total")))

    return (
        before_df.withColumn("board", lit("before"))
        .unionByName(after_df.withColumn("board", lit("after")))
        .filter(col("user_rank") == ranks)
        .groupBy("city")
        .agg(get_cutoff("before").alias("before"), get_cutoff("after").alias("after"))
        .filter("before IS NOT NULL AND (after IS NULL OR after < before)")
        .select("city")
    )


def run_stream_city_top_users(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    period: Period = defaults.REPORT_MONTH,
    ranks: int = defaults.TOP_RANKS,
) -> DataFrame:
    """Maintain each city's turnover leaderboard from the ledger stream."""
    profiles = read_profiles(spark, data_dir)
    start_job = partial(
        start_city_top_users, profiles=profiles, period=period, ranks=ranks
    )
    return replay_ledger(
        spark, data_dir, out_dir, start_job, ["user_id", "report_date", *FLOWS.values()]
    )
