"""Exactly-once streaming sinks for versioned tables and Parquet directories."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tidebook.storage.files import join_path
from tidebook.storage.scratch import scratch_scope
from tidebook.storage.stored_table import VersionedTable

# Per-user state does not fit on the JVM heap. Existing session settings override these defaults.
_LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamingJob:
    """A started job's streaming queries and their target table."""

    table: VersionedTable
    queries: Sequence[StreamingQuery]

    def finish(self) -> DataFrame:
        """Wait for all queries to terminate and return the table's contents."""
        try:
            for query in self.queries:
                query.awaitTermination()
        finally:
            self.stop()
        return self.table.read()

    def stop(self) -> None:
        """Stop the queries. Restarting the job with the same output directory resumes them."""
        for query in self.queries:
            query.stop()


@contextmanager
def large_state(spark: SparkSession) -> Iterator[None]:
    """Default to the RocksDB state store for queries started in this block. Restore the config on exit."""
    missing_settings = {
        key: value
        for key, value in _LARGE_STATE_SETTINGS.items()
        if spark.conf.get(key, None) is None
    }
    try:
        for key, value in missing_settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key in missing_settings:
            spark.conf.unset(key)


def is_batch_committed(table: VersionedTable, batch_id: int) -> bool:
    """Return whether the micro-batch is already committed. Assumes batches are committed in order."""
    commit = table.last_commit()
    return commit is not None and int(commit.batch) >= batch_id


def _start_query(
    writer: DataStreamWriter, path: str, trigger_interval: str | None
) -> StreamingQuery:
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        writer.trigger(**trigger)
        .option("checkpointLocation", join_path(path, "_checkpoint"))
        .start()
    )


def start_foreach_batch_sink(
    table: VersionedTable,
    stream_df: DataFrame,
    output_mode: str,
    process_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Call ``process_batch`` for each micro-batch; it must commit to ``table`` under the batch ID.

    The query runs every ``trigger_interval``, such as ``"1 minute"``, or with the ``availableNow``
    trigger if that is None. After a restart Spark may replay the last batch. If it is already committed,
    it is written to the ``noop`` sink, because Spark must still evaluate it to restore its state.
    """

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_committed(table, batch_id):
            batch_df.write.format("noop").mode("append").save()
        else:
            with scratch_scope():
                process_batch(batch_df, batch_id)

    return _start_query(
        stream_df.writeStream.outputMode(output_mode).foreachBatch(on_batch),
        table.path,
        trigger_interval,
    )


def start_parquet_sink(
    stream_df: DataFrame, path: str, trigger_interval: str | None
) -> StreamingQuery:
    """Append the stream to a Parquet directory using Spark's exactly-once file sink."""
    return _start_query(
        stream_df.writeStream.format("parquet").option("path", path),
        path,
        trigger_interval,
    )
