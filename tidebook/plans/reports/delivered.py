"""The four standard reports computed directly from raw files, without a load step."""

import logging
from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from tidebook import defaults
from tidebook.functions.dates import (
    count_distinct_days_in_month,
    format_compact_date,
    parse_compact_date,
)
from tidebook.functions.delimited import format_line
from tidebook.functions.flows import FLOWS, sum_columns
from tidebook.functions.numbers import parse_decimal, parse_integer, truncate
from tidebook.operators.projection import with_column_no_inline
from tidebook.periods import Period, to_compact_date
from tidebook.plans.reports import standard
from tidebook.sources.lines import (
    drop_header_lines,
    get_header_lines,
    filter_lines_containing,
    with_named_fields,
    with_positional_fields,
)
from tidebook.sources.readers import read_raw_feed
from tidebook.sources.schemas import LEDGER_LINES, LINE_COLUMNS, PROFILE_LINES
from tidebook.sources.writers import (
    require_paths_absent,
    write_number,
    write_table,
    write_text_folder,
)
from tidebook.storage.files import join_path
from tidebook.storage.scratch import materialize, resolve_output_dir
from tidebook.validation import require_positive

log = logging.getLogger(__name__)

# Zero-based position of each field in a ledger line.
FIELD_POSITIONS = {"user_id": 0, "report_date": 1, "purchase": 4, "redeem": 8}

# Amounts may be fractional and their sum is truncated, so the arithmetic must be exact.
_AMOUNT_DECIMAL_TYPE = "decimal(38, 18)"


class LineReportResult(NamedTuple):
    """A report computed from raw lines, together with the malformed lines it excluded."""

    rows: DataFrame
    bad_lines: DataFrame


def _aggregate_lines(
    parsed: DataFrame, group_key: Column, aggregations: Sequence[Column]
) -> LineReportResult:
    """Aggregate valid lines by ``group_key`` and separate out bad lines (null ``report_date``).

    Each bad line forms its own group, so a single pass produces both outputs. A repeated header parses
    the same way as the original, nearly always as a bad line. The full input is therefore only
    anti-joined to the few headers that parse as data, which avoids shuffling it for any number of files.
    """
    is_valid = col("report_date").isNotNull()
    lines = drop_header_lines(parsed, get_header_lines(parsed.filter(is_valid)))
    bad_line_keys = [when(~is_valid, col(name)).alias(name) for name in LINE_COLUMNS]
    aggregated = materialize(
        lines.groupBy(group_key, *bad_line_keys).agg(*aggregations)
    )
    return LineReportResult(
        rows=aggregated.filter("line_no IS NULL").drop(*LINE_COLUMNS),
        bad_lines=drop_header_lines(
            aggregated.filter("line_no IS NOT NULL").select(*LINE_COLUMNS)
        ),
    )


def daily_fund_flow(lines: DataFrame) -> LineReportResult:
    """Sum purchases and redemptions per day, ordered by date, with a formatted ``report_line`` per row.

    A line is bad if its date is invalid, or if an amount is missing or not a plain decimal number.
    An empty amount counts as 0. Truncation is applied after summing.
    """
    amounts = with_positional_fields(lines, FIELD_POSITIONS).withColumns(
        {f"daily_{flow}": parse_decimal(flow, _AMOUNT_DECIMAL_TYPE) for flow in FLOWS}
    )
    has_valid_amounts = expr(
        " AND ".join(f"({flow} = '' OR daily_{flow} IS NOT NULL)" for flow in FLOWS)
    )
    parsed = with_column_no_inline(
        amounts, "report_date", parse_compact_date("report_date")
    )
    parsed = parsed.withColumn(
        "report_date", when(has_valid_amounts, col("report_date"))
    )
    amount_columns = [f"daily_{flow}" for flow in FLOWS]
    totals, bad_lines = _aggregate_lines(
        parsed, col("report_date"), sum_columns(*amount_columns)
    )
    report = (
        totals.withColumns({name: truncate(col(name)) for name in amount_columns})
        .withColumn("report_line", format_line(format_compact_date(), *amount_columns))
        .orderBy("report_date")
    )
    return LineReportResult(report, bad_lines)


def run_daily_fund_flow(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write daily inflow and outflow as text to a new directory, and quarantine bad lines."""
    out_dir = resolve_output_dir(spark, out_dir)
    report_path = join_path(out_dir, "daily_fund_flow")
    bad_lines_path = join_path(out_dir, "bad_lines")
    require_paths_absent(spark, report_path, bad_lines_path)
    report, bad_lines = daily_fund_flow(read_raw_feed(spark, data_dir, LEDGER_LINES))
    write_table(bad_lines, bad_lines_path)
    write_text_folder(report.select("report_line"), report_path)
    return report


def count_active_users(
    lines: DataFrame, month: Period, min_days: int
) -> LineReportResult:
    """Count users with lines on at least ``min_days`` distinct days of the month, as a single row.

    User IDs are compared as strings. A line is bad if it lacks a user ID or a valid date.
    """
    month.require_month()
    require_positive(min_days=min_days)
    fields = with_positional_fields(lines, FIELD_POSITIONS)
    parsed = with_column_no_inline(
        fields, "report_date", parse_compact_date("report_date")
    )
    parsed = parsed.withColumn(
        "report_date", expr("IF(user_id = '', NULL, report_date)")
    )
    user_in_month = when(month.contains(), col("user_id")).alias("user_id")
    users, bad_lines = _aggregate_lines(
        parsed, user_in_month, [count_distinct_days_in_month().alias("active_days")]
    )
    return LineReportResult(
        standard.count_active(users.filter("user_id IS NOT NULL"), min_days), bad_lines
    )


def run_active_user_count(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    month: Period = defaults.REPORT_MONTH,
    min_days: int = defaults.MIN_ACTIVE_DAYS,
) -> DataFrame:
    """Count a month's active users, and write that count and the bad line count to separate files."""
    out_dir = resolve_output_dir(spark, out_dir)
    report, bad_lines = count_active_users(
        read_raw_feed(spark, data_dir, LEDGER_LINES), month, min_days
    )
    bad_line_count = bad_lines.count()
    log.info("ignored %d bad ledger lines", bad_line_count)
    write_number(spark, bad_line_count, join_path(out_dir, "bad_line_count.txt"))
    write_number(
        spark, report.first().active_users, join_path(out_dir, "active_users.txt")
    )
    return report


def _parse_user_cities(profile_lines: DataFrame) -> DataFrame:
    profiles = with_named_fields(profile_lines, ["user_id", "city"]).select(
        parse_integer("user_id").alias("user_id"),
        parse_integer("city", "int").alias("city"),
    )
    return standard.get_weighted_user_cities(profiles)


def city_average_balance(
    ledger_lines: DataFrame, profile_lines: DataFrame, day: date
) -> DataFrame:
    """Return the average balance per city on the given day, in descending order."""
    date_text = to_compact_date(day)
    records = (
        with_named_fields(
            filter_lines_containing(ledger_lines, date_text),
            ["user_id", "report_date", "balance"],
        )
        .filter(col("report_date") == date_text)
        .withColumns(
            {"user_id": parse_integer("user_id"), "balance": parse_decimal("balance")}
        )
    )
    return standard.city_average_balance(records, _parse_user_cities(profile_lines))


def run_city_average_balance(
    spark: SparkSession, data_dir: str, *, day: date = defaults.BALANCE_DAY
) -> DataFrame:
    """Report each city's average balance on the given day from the raw ledger and profile files."""
    ledger_lines = read_raw_feed(spark, data_dir, LEDGER_LINES)
    return city_average_balance(
        ledger_lines, read_raw_feed(spark, data_dir, PROFILE_LINES), day
    )


def city_top_users(
    ledger_lines: DataFrame, profile_lines: DataFrame, month: Period, ranks: int
) -> DataFrame:
    """Return each city's top users by monthly turnover, ordered by city and rank.

    A record belongs to the month if its date starts with ``yyyyMM``, even if the day is malformed.
    """
    month.require_month()
    month_prefix = to_compact_date(month.start)[:6]
    integer_columns = ["user_id", *FLOWS.values()]
    records = (
        with_named_fields(
            filter_lines_containing(ledger_lines, month_prefix),
            ["report_date", *integer_columns],
        )
        .filter(col("report_date").startswith(month_prefix))
        .withColumns({name: parse_integer(name) for name in integer_columns})
    )
    turnover = standard.compute_user_turnover(records)
    top_users = standard.city_top_users(
        turnover, _parse_user_cities(profile_lines), ranks
    )
    return top_users.orderBy("city", "user_rank", "user_id").selectExpr(
        "city AS city_name", "user_id", "flow_total"
    )


def run_city_top_users(
    spark: SparkSession,
    data_dir: str,
    *,
    month: Period = defaults.REPORT_MONTH,
    ranks: int = defaults.TOP_RANKS,
) -> DataFrame:
    """Report each city's top users by monthly turnover from the raw ledger and profile files."""
    ledger_lines = read_raw_feed(spark, data_dir, LEDGER_LINES)
    return city_top_users(
        ledger_lines, read_raw_feed(spark, data_dir, PROFILE_LINES), month, ranks
    )
