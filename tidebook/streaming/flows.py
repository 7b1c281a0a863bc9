"""Streaming flow totals by day, week and city. State grows with the date range, not the record count."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr, when

from tidebook import defaults
from tidebook.functions.dates import week_start
from tidebook.functions.flows import FLOWS, total, sum_columns
from tidebook.models.daily import compute_weekday_means
from tidebook.periods import Period
from tidebook.plans.analysis.by_city import aggregate_city_daily_flows
from tidebook.plans.reports.standard import daily_flow
from tidebook.sources.readers import read_ledger, read_profiles
from tidebook.sources.records import dated
from tidebook.storage.files import join_path
from tidebook.storage.scratch import resolve_output_dir
from tidebook.storage.stored_table import VersionedTable
from tidebook.streaming.sinks import (
    StreamingJob,
    start_foreach_batch_sink,
    start_parquet_sink,
)
from tidebook.streaming.source import replay_ledger

WEEK_CLOSES_AFTER_DAYS = 10
_SECONDS_PER_DAY = 86_400


def start_daily_flow(
    ledger: DataFrame, out_dir: str, every: str | None = None
) -> StreamingJob:
    """Maintain daily record counts and purchase and redemption totals in a versioned table."""
    totals_df = daily_flow(dated(ledger))
    table = VersionedTable(
        ledger.sparkSession, join_path(out_dir, "live_daily_flow"), totals_df.schema
    )
    return StreamingJob(
        table,
        [start_foreach_batch_sink(table, totals_df, "complete", table.replace, every)],
    )


def run_stream_daily_fund_flow(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain daily purchase and redemption totals from the ledger stream."""
    return replay_ledger(
        spark, data_dir, out_dir, start_daily_flow, ["report_date", *FLOWS.values()]
    )


def start_weekly_flow(
    ledger: DataFrame,
    out_dir: str,
    closes_after_days: int = WEEK_CLOSES_AFTER_DAYS,
    every: str | None = None,
) -> StreamingJob:
    """Maintain weekly on-time and late totals, and write late records to ``late_records``.

    A week closes at midnight UTC, ``closes_after_days`` after its Monday. Lateness is based on each
    record's ``loaded_at``, so unlike a watermark it does not depend on arrival order.
    """
    cutoff_sql = (
        f"(bigint(unix_date(week_start)) + {closes_after_days}) * {_SECONDS_PER_DAY}"
    )
    is_late = expr(f"(unix_seconds(loaded_at) >= {cutoff_sql}) IS TRUE")
    records_df = dated(ledger).select("*", week_start())
    totals_df = records_df.groupBy("week_start").agg(
        count_if(~is_late).alias("n_on_time"),
        count_if(is_late).alias("n_late"),
        *[
            total(when(~is_late, col(amount_col))).alias(flow)
            for flow, amount_col in FLOWS.items()
        ],
        *[
            total(when(is_late, col(amount_col))).alias(f"late_{flow}")
            for flow, amount_col in FLOWS.items()
        ],
    )
    table = VersionedTable(
        ledger.sparkSession, join_path(out_dir, "live_weekly_flow"), totals_df.schema
    )
    queries = [
        start_foreach_batch_sink(table, totals_df, "complete", table.replace, every),
        start_parquet_sink(
            records_df.filter(is_late), join_path(out_dir, "late_records"), every
        ),
    ]
    return StreamingJob(table, queries)


def run_stream_weekly_flow(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    closes_after_days: int = WEEK_CLOSES_AFTER_DAYS,
) -> DataFrame:
    """Aggregate each week's flows up to its cutoff, reporting late records separately."""
    start_job = partial(start_weekly_flow, closes_after_days=closes_after_days)
    return replay_ledger(spark, data_dir, out_dir, start_job)


def load_or_create_city_forecast(
    ledger: DataFrame, profiles: DataFrame, out_dir: str, training_period: Period
) -> DataFrame:
    """Return each city's weekday means over ``training_period``, persisted once to stay fixed across restarts."""
    means_df = compute_weekday_means(
        aggregate_city_daily_flows(ledger, profiles, training_period), ["city"]
    )
    table = VersionedTable(
        ledger.sparkSession, join_path(out_dir, "city_forecast"), means_df.schema
    )
    if not table.batches():
        table.replace(means_df, training_period)
    return table.read()


def compare_with_forecast(flows_df: DataFrame, forecast: DataFrame) -> DataFrame:
    """Join daily city flows to the forecast on city and weekday, and add the error (actual minus forecast)."""
    expected_df = forecast.selectExpr(
        "city AS forecast_city",
        "weekday",
        *[f"{flow} AS {flow}_forecast" for flow in FLOWS],
    )
    join_condition = expr("city <=> forecast_city AND dayofweek(report_date) = weekday")
    return flows_df.join(expected_df, join_condition, "left").selectExpr(
        *flows_df.columns,
        *[f"{flow}_forecast" for flow in FLOWS],
        *[f"{flow} - {flow}_forecast AS {flow}_error" for flow in FLOWS],
    )


def start_forecast_monitor(
    ledger: DataFrame,
    out_dir: str,
    profiles: DataFrame,
    forecast: DataFrame,
    period: Period = defaults.HORIZON,
    every: str | None = None,
) -> StreamingJob:
    """Maintain each city's daily flows in ``period`` alongside their weekday forecast.

    The stored totals are the only state: each micro-batch is aggregated separately and merged into them.
    """
    schema = """city int, report_date date, purchase bigint, redeem bigint,
                purchase_forecast bigint, redeem_forecast bigint,
                purchase_error bigint, redeem_error bigint"""
    table = VersionedTable(
        ledger.sparkSession, join_path(out_dir, "live_forecast_errors"), schema
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_flows_df = aggregate_city_daily_flows(batch_df, profiles)
        flows_df = (
            table.read()
            .select(*batch_flows_df.columns)
            .unionByName(batch_flows_df)
            .groupBy("city", "report_date")
            .agg(*sum_columns(*FLOWS))
        )
        table.replace(compare_with_forecast(flows_df, forecast), batch_id)

    records_df = dated(ledger, period).select("user_id", "report_date", *FLOWS.values())
    return StreamingJob(
        table,
        [start_foreach_batch_sink(table, records_df, "append", process_batch, every)],
    )


def run_stream_forecast_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    training: Period = defaults.DAILY_TRAINING,
    period: Period = defaults.HORIZON,
) -> DataFrame:
    """Compare each city's incoming flows with its weekday forecast as records stream in."""
    out_dir = resolve_output_dir(spark, out_dir)
    profiles = read_profiles(spark, data_dir)
    forecast = load_or_create_city_forecast(
        read_ledger(spark, data_dir), profiles, out_dir, training
    )
    start_job = partial(
        start_forecast_monitor, profiles=profiles, forecast=forecast, period=period
    )
    return replay_ledger(
        spark, data_dir, out_dir, start_job, ["user_id", "report_date", *FLOWS.values()]
    )
