"""CSV export of the ledger."""

from pyspark.sql import DataFrame, SparkSession

from tidebook.functions.dates import format_compact_date
from tidebook.operators.ordered import sort_balanced
from tidebook.sources.readers import read_exported_csv, read_ledger
from tidebook.sources.records import dated, with_parsed_date
from tidebook.sources.schemas import LEDGER, to_ddl
from tidebook.sources.writers import require_paths_absent, write_csv_folder
from tidebook.storage.files import join_path
from tidebook.storage.scratch import resolve_output_dir

EXPORT_COLUMNS = (
    "report_date",
    "user_id",
    "balance",
    "total_purchase_amt",
    "total_redeem_amt",
    "memo",
)


def export_ledger(ledger: DataFrame, path: str) -> None:
    """Write records with a valid date to a new CSV directory, globally sorted by date and user."""
    require_paths_absent(ledger.sparkSession, path)
    sorted_df = sort_balanced(
        dated(ledger).select(*EXPORT_COLUMNS), ["report_date", "user_id"]
    )
    write_csv_folder(sorted_df.withColumn("report_date", format_compact_date()), path)


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the exported records back with their original values."""
    schema = to_ddl({name: LEDGER.types[name] for name in EXPORT_COLUMNS})
    return with_parsed_date(read_exported_csv(spark, path, schema))


def run_ledger_csv_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the ledger as a sorted CSV directory with headers, then read it back and return it."""
    path = join_path(resolve_output_dir(spark, out_dir), "ledger_export")
    export_ledger(read_ledger(spark, data_dir), path)
    return read_export(spark, path)
