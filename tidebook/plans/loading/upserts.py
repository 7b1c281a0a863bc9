"""Upserts of raw profile and quote files into the stored tables.

Merged tables are written to ``out_dir`` with their original names and storage format, so they can
serve as input to the next merge. Reapplying the same files is idempotent.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tidebook.concurrency import map_concurrently
from tidebook.functions.dates import format_compact_date, parse_compact_date
from tidebook.functions.numbers import parse_decimal, parse_integer
from tidebook.operators.upsert import upsert
from tidebook.sources.lines import FieldSpec, accepted, validate_lines, rejected
from tidebook.sources.readers import read_raw_feed, read_profiles, read_table
from tidebook.sources.records import combine_market_rates, with_parsed_date
from tidebook.sources.schemas import (
    PROFILE_LINES,
    PROFILES,
    RATE_LINES,
    RATES,
    YIELDS,
    TableSpec,
)
from tidebook.sources.writers import require_paths_absent, write_table
from tidebook.storage.files import join_path
from tidebook.storage.scratch import resolve_output_dir

PROFILE_FIELDS = (
    FieldSpec("user_id", parse_integer, "bad_user", required=True),
    FieldSpec("sex"),
    FieldSpec("city", partial(parse_integer, data_type="int"), "bad_city"),
    FieldSpec("constellation"),
)

# Quote file name prefixes and their target tables.
QUOTE_FILES = (("yields_", YIELDS), ("rates_", RATES))


class MergeResult(NamedTuple):
    """The merged rows, each with its ``outcome``, and the rejected lines."""

    rows: DataFrame
    quarantine: DataFrame


def _upsert_lines(
    target_df: DataFrame, lines: DataFrame, fields: Sequence[FieldSpec]
) -> MergeResult:
    """Upsert the last accepted line for each key, using the first field as the merge key."""
    validated_df = validate_lines(lines, fields)
    merged_df = upsert(
        target_df, accepted(validated_df), fields[0].name, ["file_name", "line_no"]
    )
    return MergeResult(merged_df, rejected(validated_df))


def _write_merge_result(
    result: MergeResult, table: TableSpec, out_dir: str
) -> DataFrame:
    table_path = join_path(out_dir, f"{table.name}.parquet")
    quarantine_path = join_path(out_dir, "quarantine", table.name)
    require_paths_absent(result.rows.sparkSession, table_path, quarantine_path)
    write_table(result.quarantine, quarantine_path)
    return write_table(result.rows, table_path)


def upsert_profiles(profiles: DataFrame, lines: DataFrame) -> MergeResult:
    """Upsert the full profile of every user with an accepted line."""
    return _upsert_lines(profiles, lines, PROFILE_FIELDS)


def run_profile_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the profile files into the profiles table, keeping one row per user."""
    result = upsert_profiles(
        read_profiles(spark, data_dir), read_raw_feed(spark, data_dir, PROFILE_LINES)
    )
    return _write_merge_result(result, PROFILES, resolve_output_dir(spark, out_dir))


def filter_by_file_prefix(lines: DataFrame, prefix: str) -> DataFrame:
    """Return lines from files, in any directory, whose base name starts with ``prefix``."""
    return lines.filter(col("file_name").rlike(f"(^|/){prefix}[^/]*$"))


def upsert_quotes(target_df: DataFrame, lines: DataFrame) -> MergeResult:
    """Upsert the full row for every date with an accepted line.

    Rows with invalid dates are dropped from the merged table, since no record can join to them.
    """
    fields = [
        FieldSpec("mfd_date", parse_compact_date, "bad_date", required=True),
        *[
            FieldSpec(name, parse_decimal, "bad_rate")
            for name in target_df.columns
            if name != "mfd_date"
        ],
    ]
    valid_df = with_parsed_date(target_df, "mfd_date").filter("mfd_date IS NOT NULL")
    merged_df, quarantine_df = _upsert_lines(valid_df, lines, fields)
    return MergeResult(
        merged_df.withColumn("mfd_date", format_compact_date("mfd_date")), quarantine_df
    )


def run_rates_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert new and restated quote files into the yield and rate tables, and return both combined by date."""
    lines = read_raw_feed(spark, data_dir, RATE_LINES)
    out_dir = resolve_output_dir(spark, out_dir)

    def upsert_feed(feed: tuple[str, TableSpec]) -> DataFrame:
        prefix, table = feed
        result = upsert_quotes(
            read_table(spark, data_dir, table), filter_by_file_prefix(lines, prefix)
        )
        return _write_merge_result(result, table, out_dir).drop("outcome")

    yields, rates = map_concurrently(spark, upsert_feed, QUOTE_FILES)
    return combine_market_rates(yields, rates).withColumnRenamed(
        "report_date", "mfd_date"
    )
