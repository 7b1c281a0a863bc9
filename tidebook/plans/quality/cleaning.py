"""Record deduplication and balance reconciliation."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lag

from tidebook.functions.balances import latest_balance
from tidebook.functions.flows import FLOWS, sum_flows
from tidebook.operators.ordered import with_previous_value
from tidebook.operators.skew import split_hot_rows
from tidebook.sources.readers import read_ledger
from tidebook.sources.records import user_records
from tidebook.sources.schemas import RECORD_COLUMNS
from tidebook.sources.writers import write_table
from tidebook.storage.files import join_path
from tidebook.storage.scratch import resolve_output_dir

_AMOUNT_COLUMNS = ("prev_balance", "balance", *FLOWS.values())
_RECONCILIATION_COLUMNS = ("user_id", "report_date", *_AMOUNT_COLUMNS)
_BOOKING_ORDER = ("report_date", "loaded_at", *_AMOUNT_COLUMNS)
_RECORDS_PER_PARTITION = 250_000


def _deduplicate_records(df: DataFrame, key_columns: tuple[str, ...]) -> DataFrame:
    """Deduplicate on ``key_columns``, keeping the earliest load time and the number of occurrences."""
    return df.groupBy(*key_columns).agg(
        F.min("loaded_at").alias("loaded_at"), count("*").alias("n_deliveries")
    )


def compact_user_days(ledger: DataFrame) -> DataFrame:
    """Aggregate deduplicated records to one row per user and day, with total flows and the latest known balance."""
    return (
        _deduplicate_records(user_records(ledger), RECORD_COLUMNS)
        .groupBy("user_id", "report_date")
        .agg(
            count("*").alias("n_records"),
            expr("sum(n_deliveries - 1) AS n_repeats"),
            *sum_flows(),
            latest_balance()["balance"].alias("balance"),
        )
    )


def run_user_day_compaction(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the deduplicated ledger at its intended grain of one row per user and day."""
    compacted_df = compact_user_days(read_ledger(spark, data_dir))
    return write_table(
        compacted_df, join_path(resolve_output_dir(spark, out_dir), "user_days")
    )


def reconcile_balances(ledger: DataFrame) -> DataFrame:
    """Return the complete, deduplicated records whose balances do not reconcile.

    ``flow_gap`` is the balance change not explained by the record's own flows. ``carry_gap`` is its
    opening balance minus the closing balance of the user's previous record.
    """
    complete_df = user_records(ledger.dropna(subset=_AMOUNT_COLUMNS)).select(
        *_RECONCILIATION_COLUMNS, "loaded_at"
    )
    regular_df, hot_df = split_hot_rows(complete_df, ["user_id"])
    # Repartition by user first so deduplication and the window share one shuffle. Both buffer a whole
    # partition at many times its shuffle size, so scale the partition count with the row count.
    n_cores = ledger.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(math.ceil(ledger.count() / _RECORDS_PER_PARTITION), n_cores)
    records_df = _deduplicate_records(
        regular_df.repartition(n_partitions, "user_id"), _RECONCILIATION_COLUMNS
    ).withColumn(
        "carried",
        lag("balance").over(Window.partitionBy("user_id").orderBy(*_BOOKING_ORDER)),
    )
    if hot_df is not None:
        deduplicated_hot_df = _deduplicate_records(hot_df, _RECONCILIATION_COLUMNS)
        records_df = records_df.unionByName(
            with_previous_value(
                deduplicated_hot_df, ["user_id"], _BOOKING_ORDER, "balance", "carried"
            )
        )
    return records_df.selectExpr(
        *_RECONCILIATION_COLUMNS,
        "balance - (prev_balance + total_purchase_amt - total_redeem_amt) AS flow_gap",
        "prev_balance - carried AS carry_gap",
    ).filter("flow_gap != 0 OR carry_gap != 0")


def run_balance_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records whose balance is inconsistent with their flows or with the user's previous record."""
    return reconcile_balances(read_ledger(spark, data_dir))
