"""Cleaned views of the stored tables, used as job inputs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DateType

from tidebook.concurrency import map_concurrently
from tidebook.functions.dates import (
    calendar_features,
    format_compact_date,
    parse_compact_date,
)
from tidebook.functions.numbers import nan_to_null
from tidebook.operators.asof import forward_fill
from tidebook.operators.joins import calendar_join, lookup_join
from tidebook.operators.projection import with_column_no_inline
from tidebook.periods import Period, to_compact_date
from tidebook.sources.readers import read_ledger, read_profiles, read_rates, read_yields
from tidebook.sources.schemas import PROFILE_COLUMNS


def _is_date_column(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, DateType)


def with_parsed_date(df: DataFrame, column: str = "report_date") -> DataFrame:
    """Parse a ``yyyyMMdd`` column as a date, keeping all rows. Invalid dates become null."""
    if _is_date_column(df, column):
        return df
    return with_column_no_inline(df, column, parse_compact_date(column))


def with_compact_date(df: DataFrame, column: str = "report_date") -> DataFrame:
    """Convert a date column to its storage format, a ``yyyyMMdd`` string, keeping all rows."""
    return (
        df.withColumn(column, format_compact_date(column))
        if _is_date_column(df, column)
        else df
    )


def dated(ledger: DataFrame, period: Period | None = None) -> DataFrame:
    """Return the rows with a valid date, restricted to ``period`` if given.

    ``yyyyMMdd`` strings sort chronologically, so the period filter is applied before parsing, where
    predicate pushdown can skip files and row groups.
    """
    if period is not None and _is_date_column(ledger, "report_date"):
        ledger = ledger.filter(period.contains())
    elif period is not None:
        start = to_compact_date(period.start)
        end = to_compact_date(period.end)
        ledger = ledger.filter(col("report_date").between(start, end))
    return with_parsed_date(ledger).filter("report_date IS NOT NULL")


def user_records(ledger: DataFrame, period: Period | None = None) -> DataFrame:
    """Return the rows with a non-null user ID and a valid date, restricted to ``period`` if given."""
    return dated(ledger.filter("user_id IS NOT NULL"), period)


def join_ledger_with_cities(
    ledger: DataFrame, profiles: DataFrame, period: Period | None = None
) -> DataFrame:
    """Add each user's ``city``, keeping only rows with a valid date and a matching profile."""
    return lookup_join(
        user_records(ledger, period), get_user_cities(profiles), "user_id"
    )


def get_user_cities(profiles: DataFrame) -> DataFrame:
    """Return the user-to-city mapping from the profiles."""
    return profiles.select("user_id", "city")


def quotes(df: DataFrame) -> DataFrame:
    """Return a yield or rate table keyed by valid ``report_date``, with NaN values replaced by null."""
    value_columns = [
        nan_to_null(name).alias(name) for name in df.columns if name != "mfd_date"
    ]
    return dated(df.select(col("mfd_date").alias("report_date"), *value_columns))


def combine_market_rates(yields: DataFrame, rates: DataFrame) -> DataFrame:
    """Full outer join the fund yields and interbank rates on date."""
    return quotes(yields).join(quotes(rates), "report_date", "full")


def with_quotes(
    df: DataFrame, yields: DataFrame, rates: DataFrame, how: str
) -> DataFrame:
    """Join the fund yield and interbank rates to each row on its date."""
    return calendar_join(calendar_join(df, quotes(yields), how), quotes(rates), how)


class StarSchema(NamedTuple):
    """The ledger fact table and its three dimension tables, as stored."""

    ledger: DataFrame
    profiles: DataFrame
    yields: DataFrame
    rates: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> StarSchema:
        """Read the four tables from a data directory, listing their files concurrently."""
        readers = (read_ledger, read_profiles, read_yields, read_rates)
        return cls(
            *map_concurrently(spark, lambda reader: reader(spark, data_dir), readers)
        )

    def quoted_daily(self, end_date: date) -> StarSchema:
        """Forward-fill yields and rates through ``end_date``, so that joins keep days without a quote."""

        def fill_missing_days(df: DataFrame) -> DataFrame:
            value_columns = [name for name in df.columns if name != "mfd_date"]
            filled = forward_fill(quotes(df), value_columns, end_date)
            return filled.selectExpr(
                "report_date AS mfd_date", *[f"{c}.value AS {c}" for c in value_columns]
            )

        return self._replace(
            yields=fill_missing_days(self.yields), rates=fill_missing_days(self.rates)
        )

    def records(self, period: Period | None = None) -> DataFrame:
        """Inner join the ledger to all three dimensions and add calendar features."""
        return self.with_day_features(self.profiled(PROFILE_COLUMNS, period))

    def profiled(
        self, columns: Sequence[str], period: Period | None = None
    ) -> DataFrame:
        """Inner join the ledger rows on banking days to the given profile ``columns``.

        This is the only join that may shuffle, so non-banking days are filtered out before it and the
        wide rate columns are added after it by :meth:`with_day_features`.
        """
        banking_days = quotes(self.rates).select("report_date")
        banking_day_records = calendar_join(
            user_records(self.ledger, period), banking_days, "left_semi"
        )
        return lookup_join(
            banking_day_records, self.profiles.select("user_id", *columns), "user_id"
        )

    def with_day_features(self, df: DataFrame) -> DataFrame:
        """Add calendar and rate features for each row's date, dropping days without a quote."""
        return with_quotes(df, self.yields, self.rates, "inner").withColumns(
            calendar_features()
        )
