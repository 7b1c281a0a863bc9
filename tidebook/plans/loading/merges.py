"""Ledger summary tables, updated incrementally one load batch at a time.

Both summaries are mergeable aggregates, so new records can be aggregated separately and then combined
with the stored rows. Batches may arrive in any order.

Each commit records the load time range and row count covered for every batch. A rerun applies only
the records loaded since then, so replays are idempotent. If this metadata no longer matches the source,
because records were backdated or the cutoffs changed, the summary is rebuilt in a single commit.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    timestamp_micros,
    unix_micros,
)

from tidebook import defaults
from tidebook.errors import SourceChanged
from tidebook.functions.balances import latest_balance
from tidebook.functions.flows import sum_flows, sum_columns
from tidebook.operators.splits import split_load_batches
from tidebook.sources.readers import read_ledger
from tidebook.sources.records import dated, user_records
from tidebook.storage.files import join_path
from tidebook.storage.scratch import resolve_output_dir
from tidebook.storage.stored_table import VersionedTable

# Takes the stored rows and incoming ledger rows with a ``batch`` column, and returns the merged rows.
MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]

# Sentinel for a null load time (0001-01-01 in epoch microseconds), so those records sort before all others.
_MIN_TIMESTAMP_MICROS = -62_135_596_800_000_000


class _BatchCoverage(NamedTuple):
    """The load time range, in microseconds, and row count of the records merged from one batch."""

    first: int
    last: int
    n_rows: int


def _read_coverage(table: VersionedTable) -> dict[int, _BatchCoverage]:
    commit = table.last_commit()
    return (
        {int(batch): _BatchCoverage(*values) for batch, values in commit.note.items()}
        if commit
        else {}
    )


def _compute_coverage(
    rows: DataFrame, previous: _BatchCoverage | None = None
) -> tuple[_BatchCoverage, int]:
    """Return the coverage of ``rows`` and the number of rows loaded at or before ``previous.last``."""
    load_time = coalesce(unix_micros("loaded_at"), lit(_MIN_TIMESTAMP_MICROS))
    is_old = load_time <= previous.last if previous else lit(False)
    *coverage, n_old = rows.agg(
        F.min(load_time), F.max(load_time), count("*"), count_if(is_old)
    ).first()
    return _BatchCoverage(*coverage), n_old


def _merge_batch(
    table: VersionedTable, rows: DataFrame, batch: int, merge_fn: MergeFunction
) -> None:
    coverage = _read_coverage(table)
    previous = coverage.pop(batch, None)
    incoming, n_old = _compute_coverage(rows, previous)
    if not incoming.n_rows:
        return
    if previous and n_old > previous.n_rows:
        raise SourceChanged(
            f"batch {batch} has gained records with load times that were already merged"
        )
    for other_batch, span in coverage.items():
        if span.first <= incoming.last and incoming.first <= span.last:
            raise SourceChanged(
                f"batch {batch} overlaps the load times merged as batch {other_batch}"
            )
    if incoming.n_rows == n_old:
        return
    if previous:
        rows = rows.filter(col("loaded_at") > timestamp_micros(lit(previous.last)))
        incoming = _BatchCoverage(
            previous.first, incoming.last, previous.n_rows + incoming.n_rows - n_old
        )
    table.replace(
        merge_fn(table.read(), rows.withColumn("batch", lit(batch))),
        batch,
        coverage | {batch: incoming},
    )


def _merge_ledger(
    table: VersionedTable,
    ledger: DataFrame,
    cutoffs: Sequence[date],
    merge_fn: MergeFunction,
) -> None:
    batches = split_load_batches(ledger, cutoffs)
    try:
        for batch, rows in batches.items():
            _merge_batch(table, rows, batch, merge_fn)
    except SourceChanged:
        spans = _read_coverage(table).values()
        _, n_old = _compute_coverage(ledger, max(spans))
        if n_old < sum(span.n_rows for span in spans):
            # Previously merged records are missing from the ledger, so a rebuild would lose them.
            raise
        _rebuild_table(table, batches, merge_fn)


def _rebuild_table(
    table: VersionedTable, batches: Mapping[int, DataFrame], merge_fn: MergeFunction
) -> None:
    coverage = {
        batch: span
        for batch, rows in batches.items()
        if (span := _compute_coverage(rows)[0]).n_rows
    }
    batch_dfs = [
        rows.withColumn("batch", lit(batch)) for batch, rows in batches.items()
    ]
    table.replace(
        merge_fn(table.read().limit(0), reduce(DataFrame.union, batch_dfs)),
        "all",
        coverage,
    )


def daily_flow_table(spark: SparkSession, out_dir: str) -> VersionedTable:
    """Return the daily totals table, which also tracks the first and last batch for each date."""
    schema = """report_date date, n_rows bigint, daily_purchase bigint, daily_redeem bigint,
                first_batch int, last_batch int, n_late bigint"""
    return VersionedTable(spark, join_path(out_dir, "daily_flow_totals"), schema)


def merge_daily_flow(table: VersionedTable, ledger_rows: DataFrame, batch: int) -> None:
    """Add a batch's records to the daily totals, applying only those loaded since its last merge.

    A record is late-arriving if an earlier batch also contains records for its date.
    """
    _merge_batch(table, ledger_rows, batch, _merge_daily_flow)


def _merge_daily_flow(stored: DataFrame, rows: DataFrame) -> DataFrame:
    incoming_df = (
        dated(rows)
        .groupBy("report_date", col("batch").alias("first_batch"))
        .agg(count("*").alias("n_rows"), *sum_flows("daily_"))
        .withColumns({"last_batch": col("first_batch"), "n_late": lit(0)})
    )
    return (
        stored.unionByName(incoming_df)
        .groupBy("report_date")
        .agg(
            *sum_columns("n_rows", "daily_purchase", "daily_redeem"),
            F.min("first_batch").alias("first_batch"),
            F.max("last_batch").alias("last_batch"),
            expr(
                "collect_list(struct(first_batch AS batch, n_rows - n_late AS n_rows)) AS firsts"
            ),
        )
        .withColumn(
            "n_late",
            expr(
                "aggregate(firsts, n_rows, (n, f) -> n - IF(f.batch = first_batch, f.n_rows, 0))"
            ),
        )
    )


def run_daily_flow_merge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    cutoffs: Sequence[date] = defaults.LOAD_CUTOFFS,
) -> DataFrame:
    """Incrementally update the daily flow totals with new and late-arriving records."""
    table = daily_flow_table(spark, resolve_output_dir(spark, out_dir))
    _merge_ledger(table, read_ledger(spark, data_dir), cutoffs, _merge_daily_flow)
    return table.read()


def account_table(spark: SparkSession, out_dir: str) -> VersionedTable:
    """Return the current balances table. ``loaded_at`` is stored to break ties with later batches."""
    schema = "user_id bigint, first_date date, report_date date, loaded_at timestamp, balance bigint"
    return VersionedTable(spark, join_path(out_dir, "accounts"), schema)


def merge_accounts(table: VersionedTable, ledger_rows: DataFrame, batch: int) -> None:
    """Upsert a batch's new records. A late record for an earlier date never overwrites the current balance."""
    _merge_batch(table, ledger_rows, batch, _merge_account_snapshot)


def _merge_account_snapshot(stored: DataFrame, rows: DataFrame) -> DataFrame:
    incoming_df = user_records(rows.filter("balance IS NOT NULL")).withColumn(
        "first_date", col("report_date")
    )
    return (
        stored.unionByName(incoming_df.select(*stored.columns))
        .groupBy("user_id")
        .agg(F.min("first_date").alias("first_date"), latest_balance().alias("latest"))
        .select("user_id", "first_date", "latest.*")
    )


def run_account_snapshot_merge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    cutoffs: Sequence[date] = defaults.LOAD_CUTOFFS,
) -> DataFrame:
    """Incrementally update the snapshot of each user's first date, last date and current balance."""
    table = account_table(spark, resolve_output_dir(spark, out_dir))
    _merge_ledger(table, read_ledger(spark, data_dir), cutoffs, _merge_account_snapshot)
    return table.read().selectExpr(
        "user_id", "first_date", "report_date AS last_date", "balance"
    )
