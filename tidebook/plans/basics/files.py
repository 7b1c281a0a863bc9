"""Steps for inspecting raw feed lines and writing an extract in each output format."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct

from tidebook.functions.dates import format_compact_date
from tidebook.functions.delimited import format_line
from tidebook.functions.flows import FLOWS, sum_flows
from tidebook.functions.numbers import parse_decimal
from tidebook.models.daily import build_daily_series
from tidebook.plans.analysis.grains import user_months
from tidebook.plans.reports.delivered import FIELD_POSITIONS
from tidebook.sources.lines import drop_header_lines, with_positional_fields
from tidebook.sources.readers import read_raw_feed, read_exported_csv, read_ledger
from tidebook.sources.records import dated, with_parsed_date
from tidebook.sources.schemas import IS_HEADER, LEDGER_LINES
from tidebook.sources.writers import (
    write_csv_folder,
    write_number,
    write_single_csv,
    write_text_folder,
)
from tidebook.storage.files import join_path
from tidebook.storage.scratch import materialize, resolve_output_dir


def run_drop_header_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw ledger lines with all header lines removed, including repeated ones."""
    return drop_header_lines(read_raw_feed(spark, data_dir, LEDGER_LINES))


def run_split_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line into the fields used by the raw feed reports: user, date and both amounts."""
    fields = with_positional_fields(
        read_raw_feed(spark, data_dir, LEDGER_LINES), FIELD_POSITIONS
    )
    amounts = {flow: parse_decimal(flow) for flow in FLOWS}
    return with_parsed_date(fields.drop("line_text", IS_HEADER)).withColumns(amounts)


def run_format_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each record with a valid date as a delimited line: date, user, purchase and redemption."""
    line = format_line(format_compact_date(), "user_id", *FLOWS.values())
    return dated(read_ledger(spark, data_dir)).select(line.alias("record_line"))


def run_sink_text(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the formatted records to a new directory of text files and read them back."""
    path = join_path(resolve_output_dir(spark, out_dir), "record_lines")
    write_text_folder(run_format_line(spark, data_dir), path)
    return spark.read.text(path).toDF("record_line")


def run_sink_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each user's monthly flows to a new directory of CSV files and read them back."""
    path = join_path(resolve_output_dir(spark, out_dir), "user_months")
    monthly_flows = user_months(read_ledger(spark, data_dir), *sum_flows())
    write_csv_folder(monthly_flows, path)
    return read_exported_csv(spark, path, monthly_flows.schema)


def run_sink_single_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the daily totals to a single CSV file in date order and read them back."""
    path = join_path(resolve_output_dir(spark, out_dir), "daily_totals.csv")
    daily_totals = materialize(build_daily_series(read_ledger(spark, data_dir)))
    write_single_csv(daily_totals, path, ["report_date"])
    return read_exported_csv(spark, path, daily_totals.schema)


def run_sink_scalar(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the ledger's distinct user count to a text file and read it back."""
    path = join_path(resolve_output_dir(spark, out_dir), "user_count.txt")
    (n_users,) = read_ledger(spark, data_dir).agg(count_distinct("user_id")).first()
    write_number(spark, n_users, path)
    return read_exported_csv(spark, path, "n_users bigint", header=False)
