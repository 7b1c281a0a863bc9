"""Scratch space under the shared directory configured by ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tidebook.storage.files import ManagedDirectory, join_path

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scoped_dirs: ContextVar[list[ManagedDirectory] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    if (
        configured_dir := spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or sc.getCheckpointDir()
    ):
        return configured_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    temp_dir = ManagedDirectory(spark, tempfile.gettempdir(), "tidebook-")
    temp_dir.remove_at_exit()
    sc.setCheckpointDir(temp_dir.path)
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty directory, deleted when the enclosing scope ends or, without one, at application exit."""
    scratch_dir = ManagedDirectory(spark, get_scratch_root(spark), "tidebook-")
    if (scope_dirs := _scoped_dirs.get()) is None:
        scratch_dir.remove_at_exit()
    else:
        scope_dirs.append(scratch_dir)
    return scratch_dir.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Clean up the scratch directories this thread creates in the block, for long-running applications.

    Results must be written or collected inside the block, since they may read from those directories.
    """
    scope_dirs: list[ManagedDirectory] = []
    token = _scoped_dirs.set(scope_dirs)
    try:
        yield
    finally:
        _scoped_dirs.reset(token)
        for scratch_dir in scope_dirs:
            scratch_dir.remove()


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir``, or a new scratch directory if it is None."""
    return create_scratch_dir(spark) if out_dir is None else str(out_dir)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and return a DataFrame that reads it back.

    Unlike a cache, the table survives executor loss and gives the optimizer accurate size statistics.
    """
    spark = df.sparkSession
    path = join_path(create_scratch_dir(spark), "rows")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df``. Unlike :func:`materialize`, this preserves partitions and their row order.

    Spark manages the checkpoint files. It deletes them once the result is no longer referenced, if
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is enabled.
    """
    spark = df.sparkSession
    root = get_scratch_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return df.checkpoint()
