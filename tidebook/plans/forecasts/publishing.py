"""Forecast output format: ``yyyyMMdd`` date, purchase and redemption columns, sorted by date."""

from pyspark.sql import DataFrame

from tidebook.functions.dates import format_compact_date
from tidebook.functions.flows import FLOWS
from tidebook.sources.writers import write_csv_folder, write_single_csv


def _select_output_columns(forecast: DataFrame) -> DataFrame:
    return forecast.select(format_compact_date().alias("report_date"), *FLOWS)


def publish_file(forecast: DataFrame, path: str, *, header: bool) -> None:
    """Write the forecast as a single CSV file, overwriting any existing file."""
    write_single_csv(
        _select_output_columns(forecast), path, ["report_date"], header=header
    )


def publish_folder(forecast: DataFrame, path: str) -> None:
    """Write the forecast to a new CSV directory with a header. With one row per day, it fits in a single file."""
    write_csv_folder(
        _select_output_columns(forecast)
        .coalesce(1)
        .sortWithinPartitions("report_date"),
        path,
    )
