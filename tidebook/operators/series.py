"""Daily time series: date spines, lags and gap filling.

A series has at most one row per key and day. Window partitions are therefore bounded by the number
of days rather than the number of records, even for the fund-wide series, which has no key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    sequence,
    when,
)

from tidebook.functions.numbers import truncated_mean
from tidebook.periods import Period

LAG_OFFSETS = (1, 7)


def explode_days(period: Period) -> Column:
    """Return a generator column that produces one row per day of the period."""
    return explode(sequence(lit(period.start), lit(period.end)))


def build_date_spine(spark: SparkSession, period: Period) -> DataFrame:
    """Return one ``report_date`` row per day of the period."""
    return spark.range(0, 1, 1, 1).select(explode_days(period).alias("report_date"))


def build_month_spine(spark: SparkSession, period: Period) -> DataFrame:
    """Return one ``month_start`` row per month that overlaps the period."""
    date_spine = build_date_spine(
        spark, Period(period.start.replace(day=1), period.end)
    )
    return date_spine.filter("dayofmonth(report_date) = 1").toDF("month_start")


def date_ordered_window(*keys: str) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by date."""
    return Window.partitionBy(*keys).orderBy("report_date")


def cumulative_window(*keys: str) -> WindowSpec:
    """Return a date-ordered window from each key's first row through the current row."""
    return date_ordered_window(*keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def full_series_window(*keys: str) -> WindowSpec:
    """Return a window over each key's entire series, ordered so that it shares a pass with the other windows."""
    return date_ordered_window(*keys).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def fill_gaps(series: DataFrame, period: Period, keys: Sequence[str]) -> DataFrame:
    """Add a row for each key's missing days in the period, with all other columns set to 0.

    Each row is exploded over the gap after it, and a key's first row also over the gap before it.
    The series is read once and never joined to a date spine.
    """
    window = date_ordered_window(*keys)
    start = lit(period.start)
    end = lit(period.end)
    is_first = lag("report_date").over(window).isNull()
    day_before_next = date_sub(lead("report_date").over(window), 1)
    exploded_df = series.withColumns(
        {
            "_from": when(is_first, least("report_date", start)).otherwise(
                col("report_date")
            ),
            "_to": coalesce(day_before_next, greatest("report_date", end)),
        }
    ).withColumn("_day", explode(sequence("_from", "_to")))
    measures = [name for name in series.columns if name not in (*keys, "report_date")]
    return exploded_df.selectExpr(
        *keys,
        "_day AS report_date",
        *[f"IF(_day = report_date, {name}, 0) AS {name}" for name in measures],
    )


def lag_column_name(offset: int, measure: str) -> str:
    """Return the name of the column that holds ``measure`` lagged by ``offset`` rows."""
    return f"lag_{offset}_{measure}"


def with_lags(
    series: DataFrame, measures: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Add each measure lagged by 1 and 7 rows. Lags count rows, not calendar days."""
    window = date_ordered_window(*keys)
    return series.withColumns(
        {
            lag_column_name(n, name): lag(name, n).over(window)
            for name in measures
            for n in LAG_OFFSETS
        }
    )


def with_imputed_lags(
    series: DataFrame, measures: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Add lags like :func:`with_lags`, imputing missing ones with the truncated mean of the unlagged measure."""
    means = {name: truncated_mean(name, full_series_window(*keys)) for name in measures}
    return with_lags(series, measures, keys).withColumns(
        {
            lag_column_name(n, name): coalesce(lag_column_name(n, name), means[name])
            for name in measures
            for n in LAG_OFFSETS
        }
    )
