"""As-of join for daily quotes. A quotes table has one row per ``report_date``."""

from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    datediff,
    explode,
    expr,
    greatest,
    last,
    lead,
    least,
    lit,
    sequence,
)

from tidebook.operators.joins import calendar_join
from tidebook.operators.series import date_ordered_window, cumulative_window
from tidebook.storage.scratch import materialize

_DAY_COL = "_day"


def forward_fill(
    quotes: DataFrame, columns: Iterable[str], end_date: date | None = None
) -> DataFrame:
    """Forward-fill quotes to every day from the first quote date to the last, or to ``end_date`` if later.

    Each of ``columns`` becomes a struct of its latest non-null ``value`` and that value's ``report_date``.
    """
    latest_quotes = {
        name: last(
            expr(f"IF({name} IS NULL, NULL, struct(report_date, {name} AS value))"),
            True,
        )
        for name in columns
    }
    day_before_next = date_sub(lead("report_date").over(date_ordered_window()), 1)
    return (
        quotes.withColumns(
            {
                name: quote.over(cumulative_window())
                for name, quote in latest_quotes.items()
            }
        )
        .withColumn(
            "valid_until",
            coalesce(day_before_next, greatest("report_date", lit(end_date))),
        )
        .select(
            explode(sequence("report_date", "valid_until")).alias("report_date"),
            *latest_quotes,
        )
    )


def asof_join_quotes(
    df: DataFrame, quotes: DataFrame, age_columns: Mapping[str, str]
) -> DataFrame:
    """Join each row to the latest non-null quotes dated on or before its ``report_date``.

    ``age_columns`` maps each requested quote column to the output column for its age in days. Quotes
    are forward-filled up to the last quote date, and later rows use that date as their join key. This
    turns the range join into an equi-join with a calendar-sized table, and ``df`` is never sorted.
    """
    daily_quotes = materialize(
        forward_fill(quotes, age_columns).withColumnRenamed("report_date", _DAY_COL)
    )
    (last_quote_date,) = daily_quotes.agg(F.max(_DAY_COL)).first()
    keyed_df = df.withColumn(_DAY_COL, least("report_date", lit(last_quote_date)))
    quote_cols = [
        column
        for name, age_col in age_columns.items()
        for column in (
            col(f"{name}.value").alias(name),
            datediff("report_date", f"{name}.report_date").alias(age_col),
        )
    ]
    return calendar_join(keyed_df, daily_quotes, "left", _DAY_COL).select(
        *df.columns, *quote_cols
    )
