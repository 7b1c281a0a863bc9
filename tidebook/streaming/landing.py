"""Ingest a ledger stream into a deduplicated landing table."""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import bool_or, col, collect_set, count, lit, xxhash64

from tidebook.functions.dates import is_in_dates, parse_compact_date
from tidebook.operators.joins import SMALL_TABLE_BYTES, lookup_join
from tidebook.operators.projection import with_column_no_inline
from tidebook.sources.records import user_records
from tidebook.sources.schemas import RECORD_COLUMNS, RECORD_TYPES, to_ddl
from tidebook.storage.files import join_path
from tidebook.storage.scratch import materialize
from tidebook.storage.stored_table import VersionedTable
from tidebook.streaming.sinks import (
    StreamingJob,
    start_foreach_batch_sink,
    start_parquet_sink,
)
from tidebook.streaming.source import replay_ledger

ROW_HASH = "row_hash"
# Size of one hash in a broadcast table, including per-row overhead.
_HASH_BYTES = 40


def start_ledger_dedup(
    ledger: DataFrame, out_dir: str, every: str | None = None
) -> StreamingJob:
    """Append new records, and quarantine rows without a user ID or valid date in ``unusable_records``.

    Rows that match on everything but ``loaded_at`` are duplicates however far apart they arrive, so a
    state store would have to hold the entire ledger. Instead, each micro-batch is deduplicated against
    the target table, which stores a ``row_hash`` with each record for that purpose.
    """
    schema = to_ddl({**RECORD_TYPES, ROW_HASH: "bigint"})
    table = VersionedTable(
        ledger.sparkSession, join_path(out_dir, "landed_records"), schema
    )
    records_df = user_records(ledger).select(
        *RECORD_COLUMNS, xxhash64(*RECORD_COLUMNS).alias(ROW_HASH)
    )
    is_valid = (
        col("user_id").isNotNull() & parse_compact_date("report_date").isNotNull()
    )
    invalid_df = with_column_no_inline(ledger, "is_usable", is_valid).filter(
        "NOT is_usable"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = (
            _deduplicate_batch(batch_df, table.read())
            if table.last_commit()
            else batch_df.distinct()
        )
        table.append(new_df.sortWithinPartitions("report_date"), batch_id)

    queries = [
        start_foreach_batch_sink(table, records_df, "append", process_batch, every),
        start_parquet_sink(
            invalid_df.drop("is_usable"), join_path(out_dir, "unusable_records"), every
        ),
    ]
    return StreamingJob(table, queries)


def _stage(df: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
    """Materialize ``df`` and return it with the aggregate ``metrics`` observed in the same pass."""
    observation = Observation()
    staged_df = materialize(
        df.observe(
            observation, *[metric.alias(name) for name, metric in metrics.items()]
        )
    )
    return staged_df, observation.get


def _deduplicate_batch(batch_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Return the distinct rows of ``batch_df`` that are not in ``target_df``, using null-safe equality.

    Files are sorted by date, so the scan skips dates outside the batch. The first pass reads only the
    hashes. Full rows are compared only where a hash matches, which in practice means true duplicates.
    The target table is already deduplicated, so the join key is not skewed.
    """
    semi_join = partial(
        lookup_join,
        on=ROW_HASH,
        how="left_semi",
        allowance=SMALL_TABLE_BYTES,
        may_be_skewed=False,
    )
    size_bytes = count("*") * _HASH_BYTES
    # Collect dates as strings, since observed dates pass through Java's calendar, which shifts some of them.
    staged_df, batch_metrics = _stage(
        batch_df, size=size_bytes, days=collect_set("report_date").cast("array<string>")
    )
    pruned_df = target_df.filter(
        is_in_dates(
            "report_date", [date.fromisoformat(day) for day in batch_metrics["days"]]
        )
    )
    matches_df = semi_join(
        pruned_df.select(ROW_HASH),
        staged_df.select(ROW_HASH).distinct(),
        lookup_bytes=batch_metrics["size"],
    )
    matched_hashes_df, match_metrics = _stage(matches_df, size=size_bytes)
    existing_df = semi_join(
        pruned_df, matched_hashes_df, lookup_bytes=match_metrics["size"]
    )
    return (
        staged_df.withColumn("is_known", lit(False))
        .unionByName(existing_df.withColumn("is_known", lit(True)))
        .groupBy(*staged_df.columns)
        .agg(bool_or("is_known").alias("is_known"))
        .filter("NOT is_known")
    )


def run_stream_ledger_dedup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the ledger stream, dropping duplicate and redelivered records."""
    return replay_ledger(spark, data_dir, out_dir, start_ledger_dedup).drop(ROW_HASH)
