"""Restartable end-to-end pipeline from raw file ingestion to a published forecast.

Inputs are read-only. Each step commits to its own table under the output directory and skips data
that the table already contains.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, current_timestamp, lit, xxhash64

from tidebook import defaults
from tidebook.concurrency import run_concurrently
from tidebook.functions.flows import FLOWS
from tidebook.functions.numbers import truncate
from tidebook.models import daily
from tidebook.periods import Period
from tidebook.plans.forecasts.publishing import publish_file
from tidebook.plans.loading.ledger_files import LedgerStore
from tidebook.plans.loading.upserts import (
    QUOTE_FILES,
    filter_by_file_prefix,
    upsert_quotes,
)
from tidebook.sources.inputs import list_files, resolve_source
from tidebook.sources.readers import read_raw_feed, read_ledger, read_table
from tidebook.sources.records import with_compact_date
from tidebook.sources.schemas import (
    LEDGER,
    LEDGER_LINES,
    LINE_COLUMNS,
    LINE_TYPES,
    RATE_LINES,
    to_ddl,
)
from tidebook.storage.files import join_path
from tidebook.storage.scratch import materialize, resolve_output_dir
from tidebook.storage.stored_table import VersionedTable


def load_merged_ledger(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Return the base ledger plus the accepted records from all files ingested so far.

    The base ledger is copied on the first run, and again only if its files change. Otherwise a run
    appends only the pending loads.
    """
    store = LedgerStore(spark, join_path(out_dir, "ledger"))
    store.load_files(resolve_source(spark, data_dir, LEDGER_LINES.name))
    merged_table = VersionedTable(
        spark, join_path(out_dir, "merged", LEDGER.name), to_ddl(LEDGER.types)
    )

    def conform_to_schema(df: DataFrame) -> DataFrame:
        return with_compact_date(df).withColumns(
            {name: lit(None) for name in LEDGER.types.keys() - df.columns}
        )

    files_df = list_files(spark, resolve_source(spark, data_dir, LEDGER.name).path)
    (base_fingerprint,) = files_df.agg(bit_xor(xxhash64(*files_df.columns))).first()
    if (
        not (commit := merged_table.last_commit())
        or commit.note["base"] != base_fingerprint
    ):
        merged_table.replace(
            conform_to_schema(read_ledger(spark, data_dir)),
            "stored ledger",
            {"base": base_fingerprint, "n_loads": 0},
        )
    load_ids = store.manifest.batches()
    if pending_ids := load_ids[merged_table.last_commit().note["n_loads"] :]:
        incoming_df = store.records(pending_ids).withColumn(
            "loaded_at", current_timestamp()
        )
        merged_table.append(
            conform_to_schema(incoming_df),
            pending_ids[-1],
            {"base": base_fingerprint, "n_loads": len(load_ids)},
        )
    return merged_table.read()


def load_merged_quotes(
    spark: SparkSession, data_dir: str, out_dir: str
) -> list[DataFrame]:
    """Return the yield and rate tables with all quote files received so far upserted in file name order.

    Raw lines are retained because a file may arrive after one that supersedes it has been removed from the source.
    """
    raw_table = VersionedTable(
        spark, join_path(out_dir, RATE_LINES.name), to_ddl(LINE_TYPES)
    )
    incoming_df = read_raw_feed(spark, data_dir, RATE_LINES).select(*LINE_COLUMNS)
    raw_table.replace(
        raw_table.read().join(incoming_df, "file_name", "left_anti").union(incoming_df),
        "delivery",
    )
    quote_dfs = []
    for prefix, table in QUOTE_FILES:
        merged_df, quarantine_df = upsert_quotes(
            read_table(spark, data_dir, table),
            filter_by_file_prefix(raw_table.read(), prefix),
        )
        VersionedTable(
            spark, join_path(out_dir, "quarantine", table.name), quarantine_df.schema
        ).replace(quarantine_df, "delivery")
        merged_table = VersionedTable(
            spark, join_path(out_dir, "merged", table.name), to_ddl(table.types)
        )
        merged_table.replace(merged_df, "delivery")
        quote_dfs.append(merged_table.read())
    return quote_dfs


def run_delivery_to_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    training: Period = defaults.DAILY_TRAINING,
    prediction: Period = defaults.HORIZON,
) -> DataFrame:
    """Merge raw ledger and quote files with the base tables and publish the forecast."""
    out_dir = resolve_output_dir(spark, out_dir)
    ledger, quote_dfs = run_concurrently(
        spark,
        lambda: load_merged_ledger(spark, data_dir, out_dir),
        lambda: load_merged_quotes(spark, data_dir, out_dir),
    )
    features_df = materialize(
        daily.build_daily_features(ledger.fillna(0, list(FLOWS.values())), *quote_dfs)
    )
    models = daily.fit_daily_models(features_df, training)
    predictions_df = daily.with_predictions(
        daily.with_models(features_df.filter(prediction.contains()), models)
    )
    forecast_df = predictions_df.withColumns(
        {flow: truncate(col(f"{flow}_fit")) for flow in FLOWS}
    )
    publish_file(forecast_df, join_path(out_dir, "forecast.csv"), header=True)
    return predictions_df.selectExpr(
        "report_date",
        *[f"{f} AS daily_{f}" for f in FLOWS],
        *[f"{f}_fit" for f in FLOWS],
    )
