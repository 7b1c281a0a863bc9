"""Parsing and formatting of compact ``yyyyMMdd`` dates, and calendar arithmetic."""

from collections.abc import Collection
from datetime import date, datetime, time, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import dayofweek, expr, lit, trunc

CALENDAR_FEATURES = ("year", "month", "weekday")


def parse_compact_date(column: str) -> Column:
    """Parse exactly eight ASCII digits as a ``yyyyMMdd`` date; return null for any other input.

    This runs on every ledger row, so it uses integer arithmetic, which is several times faster
    than a regex or a date formatter. The regex is only evaluated for values that are not plain
    eight-digit numbers, to accept years with leading zeros.
    """
    quoted_col = f"`{column}`"
    date_int = f"try_cast({quoted_col} AS INT)"
    year = f"{date_int} div 10000"
    month = f"{date_int} div 100 % 100"
    day = f"{date_int} % 100"
    first_of_month = (
        f"add_months(DATE'1970-01-01', int(({year} - 1970) * 12 + {month} - 1))"
    )
    return expr(f"""CASE WHEN octet_length({quoted_col}) = 8
                  AND ({date_int} >= 10000000 OR {quoted_col} RLIKE '^(?!0000)[0-9]{{8}}')
                  AND {month} >= 1 AND {month} <= 12
                  AND {day} >= 1 AND ({day} <= 28 OR {day} <= day(last_day({first_of_month})))
                 THEN date_add({first_of_month}, {day} - 1) END""")


def format_compact_date(column: str = "report_date") -> Column:
    """Format a date as ``yyyyMMdd``, regardless of the session time zone."""
    return expr(f"replace(CAST(`{column}` AS STRING), '-', '')")


def month_start(column: str = "report_date") -> Column:
    """Return the first day of the date's month, aliased as ``month_start``."""
    return trunc(column, "month").alias("month_start")


def week_start(column: str = "report_date") -> Column:
    """Return the Monday on or before the date, aliased as ``week_start``."""
    return trunc(column, "week").alias("week_start")


def calendar_features(column: str = "report_date") -> dict[str, Column]:
    """Return year, month and weekday columns for a date. Weekdays run from 1 (Sunday) to 7 (Saturday)."""
    return dict(
        zip(CALENDAR_FEATURES, (F.year(column), F.month(column), dayofweek(column)))
    )


def count_distinct_days_in_month(column: str = "report_date") -> Column:
    """Return the exact count of distinct dates in a group. The group must lie within one month.

    Each day sets one bit in a bitmask. Bitmasks are combined map-side, so unlike ``count_distinct``
    this avoids shuffling the distinct (key, date) pairs and is supported in streaming queries.
    """
    return expr(f"bit_count(bit_or(shiftleft(1L, dayofmonth(`{column}`))))")


def is_in_dates(column: str, dates: Collection[date]) -> Column:
    """Test membership in ``dates`` like ``isin``, but without one JVM call per date."""
    date_literals = ", ".join(f"DATE'{day}'" for day in dates)
    return expr(f"`{column}` IN ({date_literals})") if dates else lit(False)


def utc_midnight(day: date) -> Column:
    """Return a timestamp literal for the start of ``day`` in UTC, regardless of the session time zone."""
    return lit(datetime.combine(day, time.min, timezone.utc))
