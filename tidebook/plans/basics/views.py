"""Row-level projections and filters of the ledger. None of them requires a shuffle."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, last_day, zeroifnull

from tidebook import defaults
from tidebook.functions.dates import (
    calendar_features,
    format_compact_date,
    parse_compact_date,
)
from tidebook.functions.flows import FLOWS, gross_flow, net_flow, volume
from tidebook.functions.numbers import parse_decimal, truncate
from tidebook.periods import Period, to_compact_date
from tidebook.sources.lines import with_named_fields
from tidebook.sources.readers import read_raw_feed, read_ledger
from tidebook.sources.records import dated, with_compact_date
from tidebook.sources.schemas import LEDGER_LINES

CORE_COLUMNS = ("user_id", "report_date", "balance", *FLOWS.values())


def _read_core_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_ledger(spark, data_dir).select(*CORE_COLUMNS)


def run_project_alias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the account, date and balance of records with a valid date, reading only those columns."""
    return dated(_read_core_columns(spark, data_dir)).selectExpr(
        "user_id AS account", "report_date AS balance_date", "balance"
    )


def run_derive_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add net flow and volume columns, and replace null flow amounts with 0."""
    zero_filled_cols = {
        amount_col: zeroifnull(amount_col) for amount_col in FLOWS.values()
    }
    derived_cols = {"net_flow": net_flow(), "volume": volume()}
    return dated(_read_core_columns(spark, data_dir)).withColumns(
        zero_filled_cols | derived_cols
    )


def run_rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the amount columns to the short names used in reports."""
    short_names = {amount_col: flow for flow, amount_col in FLOWS.items()}
    return dated(_read_core_columns(spark, data_dir)).withColumnsRenamed(short_names)


def run_drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the free-text and load timestamp columns so the ledger can be shared."""
    return read_ledger(spark, data_dir).drop("memo", "loaded_at")


def run_filter_day(
    spark: SparkSession, data_dir: str, *, day: date = defaults.BALANCE_DAY
) -> DataFrame:
    """Filter records to one day, by default the date of the city balance report."""
    return dated(_read_core_columns(spark, data_dir), Period.day(day))


def run_filter_month(
    spark: SparkSession, data_dir: str, *, month: Period = defaults.REPORT_MONTH
) -> DataFrame:
    """Filter to records with a valid date in one calendar month."""
    month.require_month()
    return dated(_read_core_columns(spark, data_dir), month)


def run_filter_prefix(
    spark: SparkSession, data_dir: str, *, month: Period = defaults.REPORT_MONTH
) -> DataFrame:
    """Filter records by the ``yyyyMM`` prefix of their date string, including those with a malformed day."""
    month.require_month()
    in_month = col("report_date").startswith(to_compact_date(month.start)[:6])
    return with_compact_date(_read_core_columns(spark, data_dir)).filter(in_month)


def run_filter_date_range(
    spark: SparkSession, data_dir: str, *, period: Period = defaults.DAILY_TRAINING
) -> DataFrame:
    """Filter records to a date range, by default the training period of the daily models."""
    return dated(_read_core_columns(spark, data_dir), period)


def run_parse_compact_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's date string and its parsed date, which is null if the string is invalid."""
    return with_compact_date(_read_core_columns(spark, data_dir)).select(
        "user_id",
        col("report_date").alias("date_text"),
        parse_compact_date("report_date").alias("report_date"),
    )


def run_format_compact_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each record's date and month-end date as ``yyyyMMdd``, matching the source files."""
    return (
        dated(_read_core_columns(spark, data_dir))
        .withColumn("month_end", last_day("report_date"))
        .select(
            "user_id",
            format_compact_date().alias("date_text"),
            format_compact_date("month_end").alias("month_end_text"),
        )
    )


def run_calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the year, month and weekday model features for each record."""
    records = dated(_read_core_columns(spark, data_dir)).select(
        "user_id", "report_date"
    )
    return records.withColumns(calendar_features())


def run_cast_double(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw balance string and its parsed value, which is null if it is not numeric."""
    lines = with_named_fields(read_raw_feed(spark, data_dir, LEDGER_LINES), ["balance"])
    return lines.filter("NOT is_filler").select(
        "file_name",
        "line_no",
        col("balance").alias("balance_text"),
        parse_decimal("balance").alias("balance"),
    )


def run_truncate_long(
    spark: SparkSession, data_dir: str, *, minor_units: int = 100
) -> DataFrame:
    """Return each record's net flow in major currency units, both unrounded and truncated toward zero."""
    return (
        dated(_read_core_columns(spark, data_dir))
        .select("user_id", "report_date", (net_flow() / minor_units).alias("net_major"))
        .withColumn("net_whole", truncate(col("net_major")))
    )


def run_gross_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's gross flow, which is null if either amount is null."""
    records = dated(_read_core_columns(spark, data_dir))
    return records.select("user_id", "report_date", gross_flow().alias("gross_flow"))
