"""Holding periods, computed by matching redemptions to purchases first in, first out (FIFO)."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    desc_nulls_last,
    greatest,
    isnull,
    lag,
    lead,
    lit,
    when,
)

from tidebook.functions.flows import FLOWS
from tidebook.operators.series import date_ordered_window, cumulative_window
from tidebook.operators.skew import detect_hot_keys, key_hash
from tidebook.plans.analysis.grains import user_days
from tidebook.sources.readers import read_ledger
from tidebook.sources.records import user_records

# Each window operator allocates a separate external sorter for any user with more rows than this.
_WINDOW_BUFFER_THRESHOLD_CONF = "spark.sql.windowExec.buffer.in.memory.threshold"


def holding_periods(ledger: DataFrame) -> DataFrame:
    """Return the FIFO-matched amount and days held per user, ``purchase_date`` and ``redeem_date``.

    Amounts still held have a null ``redeem_date``. Redemptions in excess of open purchases have a null
    ``purchase_date`` and are never matched to later purchases. Null and negative amounts count as 0.

    Instead of simulating a queue, this treats a user's cumulative purchases and cumulative matched
    redemptions as boundaries on one axis. Each interval between adjacent boundaries becomes one row.
    """
    end_of_day_window = date_ordered_window("user_id").rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    shortfall = greatest(
        F.max(col("redeemed") - col("bought")).over(cumulative_window("user_id")),
        lit(0),
    )
    boundaries = (
        _get_transactions(ledger)
        .withColumns(
            {
                "bought": F.sum("purchase").over(end_of_day_window),
                "redeemed": F.sum("redeem").over(end_of_day_window),
            }
        )
        .withColumn("shortfall", shortfall)
        .withColumns(
            {
                "purchase": _daily_increment("bought"),
                "redeem": _daily_increment("redeemed"),
                "unmatched": _daily_increment("shortfall"),
            }
        )
        .selectExpr(
            "user_id",
            """stack(3, purchase,           bought,               report_date, NULL,
                        redeem - unmatched, redeemed - shortfall, NULL,        report_date,
                        unmatched,          NULL,                 NULL,        report_date
               ) AS (amount, mark, purchase_date, redeem_date)""",
        )
        .filter("amount > 0")
    )
    descending_window = Window.partitionBy("user_id").orderBy(desc_nulls_last("mark"))
    interval_exprs = {
        "purchase_date": F.min("purchase_date").over(descending_window),
        "redeem_date": F.min("redeem_date").over(descending_window),
        "amount": col("mark") - coalesce(lead("mark").over(descending_window), lit(0)),
    }
    columns = [
        when(isnull("mark"), col(name)).otherwise(expr).alias(name)
        for name, expr in interval_exprs.items()
    ]
    matched = boundaries.select("user_id", *columns).filter("amount > 0")
    return matched.withColumn("held_days", datediff("redeem_date", "purchase_date"))


def _get_transactions(ledger: DataFrame) -> DataFrame:
    """Return ``purchase`` and ``redeem`` for records with a positive amount, safe to partition by user.

    A typical account has about one record per day, so aggregating by day would add a shuffle and barely
    reduce the row count. Only hot keys, which would overflow the window buffer, are pre-aggregated.
    """
    amounts = {flow: greatest(amount, lit(0)) for flow, amount in FLOWS.items()}
    transactions = ledger.filter(greatest(*FLOWS.values()) > 0)
    buffer_threshold = int(ledger.sparkSession.conf.get(_WINDOW_BUFFER_THRESHOLD_CONF))
    is_hot_key = key_hash(["user_id"]).isin(
        *detect_hot_keys(ledger, ["user_id"], buffer_threshold)
    )
    hot_key_totals = user_days(
        transactions.filter(is_hot_key),
        *[F.sum(amount).alias(flow) for flow, amount in amounts.items()]
    )
    return (
        user_records(transactions.filter(~is_hot_key))
        .withColumns(amounts)
        .select(*hot_key_totals.columns)
        .union(hot_key_totals)
    )


def _daily_increment(total_col: str) -> Column:
    """Return the daily change in a user's end-of-day total on the day's first row, and 0 on its other rows."""
    return col(total_col) - lag(total_col, default=0).over(
        date_ordered_window("user_id")
    )


def run_holding_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report holding periods by matching each user's redemptions to purchases in FIFO order."""
    return holding_periods(read_ledger(spark, data_dir))
