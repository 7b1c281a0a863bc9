"""Streaming file source for the ledger."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tidebook.errors import SourceChanged
from tidebook.sources.inputs import Source, list_files, resolve_source
from tidebook.sources.readers import read_source
from tidebook.sources.records import with_compact_date
from tidebook.sources.schemas import LEDGER, to_ddl
from tidebook.storage.files import ManagedDirectory, HadoopPath, join_path
from tidebook.storage.scratch import resolve_output_dir
from tidebook.storage.stored_table import VersionedTable
from tidebook.streaming.sinks import StreamingJob

_LEDGER_SCHEMA = to_ddl(LEDGER.types)
_REPLAY_BATCHES = 3
_MAX_FILES_PER_BATCH = 5000
# By default Spark ignores new files over a week older than the latest file, which can skip moved files.
_MAX_FILE_AGE = "36500d"


def read_ledger_stream(
    spark: SparkSession, source_dir: str, files_per_batch: int
) -> DataFrame:
    """Stream Parquet files from ``source_dir`` and its subdirectories using the declared ledger schema."""
    reader = spark.readStream.schema(_LEDGER_SCHEMA).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
    )
    return reader.parquet(str(source_dir), recursiveFileLookup=True)


def replay_ledger(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    start_job: Callable[[DataFrame, str], StreamingJob],
    columns: Sequence[str] = tuple(LEDGER.types),
) -> DataFrame:
    """Replay the ledger files in ``data_dir`` through a ``start_*`` job and return the job's table.

    Rerunning with the same ``out_dir`` ingests only the files added since the last run. Raises
    :class:`SourceChanged` if a previously ingested file has been modified or deleted.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    source_dir = _IngestionTracker(spark, out_dir, columns).take_in(
        resolve_source(spark, data_dir, LEDGER.name)
    )
    n_files = len(list_files(spark, source_dir).inputFiles())
    files_per_batch = min(max(n_files // _REPLAY_BATCHES, 1), _MAX_FILES_PER_BATCH)
    return start_job(
        read_ledger_stream(spark, source_dir, files_per_batch), out_dir
    ).finish()


class _IngestionTracker:
    """Track which ledger files have been ingested for the streams under one output directory.

    A Parquet directory whose columns match the declared schema is streamed in place. Spark cannot
    stream any other source, such as a single file, so its new files are copied to an inbox directory.
    The mode is fixed on the first run. Jobs that read the same columns share the inbox.
    """

    def __init__(
        self, spark: SparkSession, out_dir: str, columns: Sequence[str]
    ) -> None:
        root = join_path(out_dir, "_intake", "-".join(columns))
        self._spark, self._columns = spark, columns
        self._files = VersionedTable(
            spark,
            join_path(root, "files"),
            "path string, length bigint, modificationTime timestamp",
        )
        self._staging = join_path(root, "staging")
        self._inbox = join_path(root, "inbox")

    def take_in(self, source: Source) -> str:
        """Register the source's new files and return the directory to stream from."""
        source_files_df = list_files(self._spark, source.path)
        ingested_files_df = self._files.read()
        last_commit = self._files.last_commit()
        if (
            last_commit
            and last_commit.note["source"] != HadoopPath(self._spark, source.path).uri()
        ):
            raise SourceChanged(
                f"this output folder follows {last_commit.note['source']}, not {source.path}"
            )
        if last_commit and (
            changed_file := ingested_files_df.subtract(source_files_df).first()
        ):
            raise SourceChanged(
                f"{changed_file.path} was taken in, but has since changed or gone"
            )

        new_files_df = (
            source_files_df.subtract(ingested_files_df)
            if last_commit
            else source_files_df
        )
        paths = [row.path for row in new_files_df.select("path").collect()]
        in_place = (
            last_commit.note["in_place"]
            if last_commit
            else self._is_streamable(source, paths)
        )
        if paths:
            batch_id = "in place" if in_place else self._stage(source, paths)
            metadata = {
                "source": HadoopPath(self._spark, source.path).uri(),
                "in_place": in_place,
            }
            self._files.append(new_files_df, batch_id, metadata)
        return source.path if in_place else self._filled_inbox()

    def _is_streamable(self, source: Source, paths: Sequence[str]) -> bool:
        if not (source.is_parquet and HadoopPath(self._spark, source.path).is_folder()):
            return False
        expected_dtypes = {(name, LEDGER.types[name]) for name in self._columns}
        return not paths or expected_dtypes <= set(
            self._spark.read.parquet(source.path, recursiveFileLookup=True).dtypes
        )

    def _stage(self, source: Source, paths: Sequence[str]) -> str:
        """Rewrite ``paths`` as several Parquet files in a staging directory not yet visible to the stream."""
        df = with_compact_date(read_source(self._spark, source, LEDGER, paths)).select(
            *self._columns
        )
        staging_dir = ManagedDirectory(self._spark, self._staging, "delivery-")
        rows_per_file = math.ceil(df.count() / _REPLAY_BATCHES)
        df.write.mode("append").option("maxRecordsPerFile", rows_per_file).parquet(
            staging_dir.path
        )
        return staging_dir.name

    def _filled_inbox(self) -> str:
        """Move only committed staging directories to the inbox, so partial writes are never read. Return its path."""
        HadoopPath(self._spark, self._inbox).make_folder()
        for name in set(HadoopPath(self._spark, self._staging).names()) & set(
            self._files.batches()
        ):
            staged_path, inbox_path = (
                HadoopPath(self._spark, join_path(parent, name))
                for parent in (self._staging, self._inbox)
            )
            staged_path.rename_to(inbox_path)
        return self._inbox
