"""Exactly-once ingestion of raw ledger files, with a quarantine and a file manifest."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when
from pyspark.sql.types import StructType

from tidebook.functions.dates import month_start, parse_compact_date
from tidebook.functions.numbers import parse_integer, deterministic_rand
from tidebook.operators.joins import SMALL_TABLE_BYTES, lookup_join
from tidebook.sources.inputs import Source
from tidebook.sources.lines import (
    ACCEPTED,
    FIELD_COUNT,
    REJECTED,
    SKIPPED,
    FieldSpec,
    accepted,
    validate_lines,
    rejected,
)
from tidebook.sources.readers import resolve_raw_feed, read_source_lines
from tidebook.sources.schemas import (
    LEDGER_LINES,
    LINE_TYPES,
    MONEY_COLUMNS,
    RECORD_TYPES,
    to_ddl,
)
from tidebook.storage.files import ManagedDirectory, join_path
from tidebook.storage.scratch import resolve_output_dir
from tidebook.storage.stored_table import VersionedTable, read_partitions
from tidebook.validation import require_positive

LEDGER_FIELDS = (
    FieldSpec("user_id", parse_integer, "bad_user", required=True),
    FieldSpec("report_date", parse_compact_date, "bad_date", required=True),
    *[FieldSpec(name, parse_integer, "bad_amount") for name in MONEY_COLUMNS],
    FieldSpec("memo"),
)

_MANIFEST_COUNTS = {
    "n_lines": "TRUE",
    "n_skipped": f"outcome = '{SKIPPED}'",
    **{
        f"n_{reason}": f"reason = '{reason}'"
        for reason in (FIELD_COUNT, "bad_user", "bad_date", "bad_amount")
    },
    "n_loaded": f"outcome = '{ACCEPTED}'",
}
_MANIFEST_TYPES = {"file_name": "string", **dict.fromkeys(_MANIFEST_COUNTS, "bigint")}
_STORED_TYPES = {
    **LINE_TYPES,
    **RECORD_TYPES,
    "reason": "string",
    "outcome": "string",
    "month_start": "date",
}


class LedgerStore:
    """A typed ledger partitioned by month, with a quarantine and a manifest of ingested files.

    Each load is written in a single pass to ``lines/load=ID/outcome=*/month_start=*``. It becomes
    visible only once committed to the manifest, so files left by an interrupted load are never read.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.manifest = VersionedTable(
            spark, join_path(path, "manifest"), to_ddl(_MANIFEST_TYPES)
        )
        self._lines = join_path(path, "lines")

    def records(self, load_ids: list[str] | None = None) -> DataFrame:
        """Return accepted records from the given loads (default all), with source position and ``month_start``."""
        return accepted(
            self._read(self.manifest.batches() if load_ids is None else load_ids)
        )

    def quarantine(self) -> DataFrame:
        """Return rejected lines with their source position, raw text and rejection reason."""
        return rejected(self._read(self.manifest.batches()))

    def load(self, lines: DataFrame) -> None:
        """Ingest the lines of files that are not yet in the manifest."""
        self._append(self._unlisted(lines))

    def load_files(self, source: Source, fraction: float = 1.0) -> None:
        """Ingest new files from a deterministic ``fraction`` of the source files. No other CSV file is opened."""

        def select_new_files(files_df: DataFrame) -> DataFrame:
            return self._unlisted(
                files_df.filter(deterministic_rand(0, "file_name") < fraction)
            )

        self._append(read_source_lines(self.spark, source, select_new_files))

    def _unlisted(self, df: DataFrame) -> DataFrame:
        if not self.manifest.last_commit():
            return df
        return lookup_join(
            df,
            self.manifest.read().select("file_name"),
            "file_name",
            "left_anti",
            SMALL_TABLE_BYTES,
        )

    def _append(self, lines: DataFrame) -> None:
        outcome = col("outcome")
        validated_df = validate_lines(lines, LEDGER_FIELDS).withColumns(
            {
                "line_text": when(outcome == REJECTED, col("line_text")),
                "month_start": when(outcome == ACCEPTED, month_start()),
            }
        )
        load_dir = ManagedDirectory(self.spark, self._lines, "load=v")
        validated_df.write.mode("append").partitionBy("outcome", "month_start").parquet(
            load_dir.path
        )
        counts = [
            expr(f"count_if({condition}) AS {name}")
            for name, condition in _MANIFEST_COUNTS.items()
        ]
        self.manifest.append(
            self._read([load_dir.name]).groupBy("file_name").agg(*counts), load_dir.name
        )

    def _read(self, load_ids: list[str]) -> DataFrame:
        return read_partitions(
            self.spark, self._lines, load_ids, StructType.fromDDL(to_ddl(_STORED_TYPES))
        )


def _load_incrementally(
    spark: SparkSession, data_dir: str, out_dir: str | None, runs: int = 1
) -> LedgerStore:
    """Ingest an increasing fraction of the files on each run, covering all of them by the last run."""
    require_positive(runs=runs)
    source = resolve_raw_feed(spark, data_dir, LEDGER_LINES)
    store = LedgerStore(spark, join_path(resolve_output_dir(spark, out_dir), "ledger"))
    for run in range(1, runs + 1):
        store.load_files(source, run / runs)
    return store


def run_ledger_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest ledger files into a typed table partitioned by month, quarantining invalid lines."""
    store = _load_incrementally(spark, data_dir, out_dir)
    return store.records().select(
        "file_name",
        "line_no",
        "user_id",
        "report_date",
        "balance",
        "total_purchase_amt",
        "total_redeem_amt",
        "memo",
    )


def run_ledger_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest any new ledger files and return every rejected line with its reason, for correction upstream."""
    return _load_incrementally(spark, data_dir, out_dir).quarantine()


def run_ledger_resumable_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, runs: int = 2
) -> DataFrame:
    """Ingest a backlog of ledger files over several runs and return the per-file line counts.

    Each run commits independently, so an interruption loses at most one run's work.
    """
    return _load_incrementally(spark, data_dir, out_dir, runs).manifest.read()
