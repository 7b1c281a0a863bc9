"""Restartable batch job that runs the four standard reports over the loaded tables."""

from collections.abc import Callable
from datetime import date
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tidebook import defaults
from tidebook.concurrency import map_concurrently
from tidebook.periods import Period
from tidebook.plans.reports import standard
from tidebook.sources.readers import read_ledger, read_profiles
from tidebook.sources.records import dated, user_records
from tidebook.storage.files import join_path
from tidebook.storage.scratch import resolve_output_dir
from tidebook.storage.stored_table import VersionedTable
from tidebook.validation import require_positive

_REPORT_SCHEMAS = {
    "daily_flow": "report_date date, daily_purchase bigint, daily_redeem bigint",
    "active_users": "active_users bigint",
    "city_balance": "city int, average_balance double",
    "city_top_users": "city int, user_id bigint, flow_total bigint, user_rank int",
}
_SUMMARY_COLUMNS = (
    "report",
    "report_date",
    "city",
    "user_id",
    "amount",
    "redeem",
    "average_balance",
)
_SUMMARY_COLUMN_MAPPING = {
    "daily_purchase": "amount",
    "daily_redeem": "redeem",
    "active_users": "amount",
    "flow_total": "amount",
}


class Report(NamedTuple):
    """A report's name, the parameters its result depends on, and the function that computes it."""

    name: str
    parameters: str
    compute: Callable[[], DataFrame]


def build_standard_reports(
    ledger: DataFrame,
    profiles: DataFrame,
    day: date,
    month: Period,
    min_days: int,
    ranks: int,
) -> list[Report]:
    """Validate the parameters and define the daily flow, active user, city balance and top user reports."""
    month.require_month()
    require_positive(min_days=min_days, ranks=ranks)
    user_cities = standard.get_unique_user_cities(profiles)
    day_records = user_records(ledger, Period.day(day))
    month_records = user_records(ledger, month)
    count_active_users = partial(
        standard.count_active, standard.active_days(month_records), min_days
    )
    get_top_users = partial(
        standard.city_top_users,
        standard.compute_user_turnover(month_records),
        user_cities,
        ranks,
    )
    return [
        Report("daily_flow", "all days", partial(standard.daily_flow, dated(ledger))),
        Report("active_users", f"month {month}, {min_days} days", count_active_users),
        Report(
            "city_balance",
            f"day {day}",
            partial(standard.city_average_balance, day_records, user_cities),
        ),
        Report("city_top_users", f"month {month}, {ranks} ranks", get_top_users),
    ]


def run_report_batch_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    day: date = defaults.BALANCE_DAY,
    month: Period = defaults.REPORT_MONTH,
    min_days: int = defaults.MIN_ACTIVE_DAYS,
    ranks: int = defaults.TOP_RANKS,
) -> DataFrame:
    """Write each standard report to its own directory and return their union.

    A rerun with the same ``out_dir`` reuses reports already committed for the same data directory
    and parameters, and computes the rest.
    """
    ledger = read_ledger(spark, data_dir)
    profiles = read_profiles(spark, data_dir)
    reports = build_standard_reports(ledger, profiles, day, month, min_days, ranks)
    out_dir = resolve_output_dir(spark, out_dir)

    def load_or_compute(report: Report) -> DataFrame:
        table = VersionedTable(
            spark, join_path(out_dir, report.name), _REPORT_SCHEMAS[report.name]
        )
        batch_id = f"{data_dir}: {report.parameters}"
        if not (commit := table.last_commit()) or commit.batch != batch_id:
            table.replace(report.compute(), batch_id)
        report_df = table.read().withColumn("report", lit(report.name))
        return report_df.withColumnsRenamed(_SUMMARY_COLUMN_MAPPING)

    report_dfs = map_concurrently(spark, load_or_compute, reports)
    summary = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        report_dfs,
    )
    return summary.select(*_SUMMARY_COLUMNS)
