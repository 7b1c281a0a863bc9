"""Parquet, text and CSV writers.

Directories are never overwritten. Only the single-file writers overwrite, and only their target file.
"""

import posixpath
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tidebook.sources.readers import CSV_OPTIONS
from tidebook.storage.files import ManagedDirectory, HadoopPath, join_path


def require_paths_absent(spark: SparkSession, *paths: str) -> None:
    """Raise if any output path already exists, so that a job fails before doing any work."""
    for path in paths:
        if HadoopPath(spark, path).exists():
            raise FileExistsError(f"{path} already exists")


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads it back."""
    df.write.partitionBy(*partition_by).parquet(str(path))
    return df.sparkSession.read.schema(df.schema).parquet(str(path)).select(*df.columns)


def write_text_folder(lines_df: DataFrame, path: str) -> None:
    """Write a single text column to a new directory. Sort order is preserved across part files."""
    lines_df.write.text(str(path))


def _csv_writer(df: DataFrame, header: bool) -> DataFrameWriter:
    return df.write.format("csv").options(header=header, lineSep="\n", **CSV_OPTIONS)


def write_csv_folder(df: DataFrame, path: str) -> None:
    """Write CSV files, each with a header, to a new directory. Sort order is preserved across files."""
    _csv_writer(df, header=True).save(str(path))


def write_single_csv(
    df: DataFrame,
    path: str,
    sort_by: Sequence[str],
    *,
    header: bool = True,
    max_rows: int | None = None,
) -> None:
    """Write a report as a single sorted CSV file, overwriting any existing file.

    The write runs in a single task. Set ``max_rows`` to raise an error on unexpectedly large input.
    """
    if max_rows is not None and df.limit(max_rows + 1).count() > max_rows:
        raise ValueError(f"over {max_rows} rows are too many for one file: {path}")
    with _atomic_replace(df.sparkSession, path) as temp_dir:
        sorted_df = df.repartition(1).sortWithinPartitions(*sort_by)
        _csv_writer(sorted_df, header).option("maxRecordsPerFile", 0).save(temp_dir)


def write_number(spark: SparkSession, number: int, path: str) -> None:
    """Write a number to a single text file, overwriting any existing file."""
    with _atomic_replace(spark, path) as temp_dir:
        HadoopPath(spark, join_path(temp_dir, "part-0")).write_text(str(number))


@contextmanager
def _atomic_replace(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a temporary directory to write one part file into, then rename that file to ``path``.

    Readers see either the old file or the new one, never a partial write.
    """
    target = HadoopPath(spark, path)
    if target.is_folder():
        raise IsADirectoryError(f"{path} is a folder; only a file is replaced")
    staging_dir = ManagedDirectory(spark, posixpath.dirname(str(path)), "_staging-")
    try:
        temp_dir = join_path(staging_dir.path, "draft")
        yield temp_dir
        (part_file,) = [
            name
            for name in HadoopPath(spark, temp_dir).names()
            if name.startswith("part-")
        ]
        HadoopPath(spark, join_path(temp_dir, part_file)).rename_to(
            target, replace=True
        )
    finally:
        staging_dir.remove()
