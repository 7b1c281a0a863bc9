"""Readers for text files, CSV files and the tables in a data directory."""

import re
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    md5,
    min_by,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    url_decode,
    xxhash64,
)
from pyspark.sql.types import StructType

from tidebook.operators.joins import SMALL_TABLE_BYTES, lookup_join
from tidebook.sources.inputs import Source, list_files, resolve_source
from tidebook.sources.schemas import (
    IS_HEADER,
    LEDGER,
    LINE_TYPES,
    PROFILES,
    RATES,
    YIELDS,
    RawFeed,
    TableSpec,
)
from tidebook.storage.files import HadoopPath
from tidebook.storage.scratch import materialize

# Standard CSV: quotes are escaped by doubling, there is no other escape character, and whitespace is preserved.
CSV_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Filters a DataFrame with a ``file_name`` column down to the files to read.
FileFilter = Callable[[DataFrame], DataFrame]


def read_lines(
    spark: SparkSession, path: str, file_filter: FileFilter | None = None
) -> DataFrame:
    """Read a text file or directory as one row per line: ``file_name``, 1-based ``line_no``, ``line_text``.

    File names are relative to ``path``. Files excluded by ``file_filter`` are never opened.
    """
    return _read_text_lines(spark, path, file_filter).drop(IS_HEADER)


def _read_text_lines(
    spark: SparkSession, path: str, file_filter: FileFilter | None
) -> DataFrame:
    """Read numbered lines in parallel, with each task numbering the lines of its own input split.

    A first pass materializes one row per split, which provides each file's header and the shift from
    task-local positions to file line numbers. The lines themselves are neither materialized nor shuffled.
    """
    file_name = _relative_file_name(spark, path).alias("file_name")
    text_df = spark.read.text(str(path), recursiveFileLookup=True)
    if file_filter is not None:
        name_digests = (
            file_filter(list_files(spark, path).select(file_name))
            .select(md5("file_name"))
            .collect()
        )
        in_list = ", ".join(f"'{digest}'" for (digest,) in name_digests) or "NULL"
        text_df = text_df.select("value", "_metadata", file_name).filter(
            f"md5(file_name) IN ({in_list})"
        )
    split_id = xxhash64("_metadata.file_path", "_metadata.file_block_start").alias(
        "split"
    )
    lines = _with_fixed_partitions(
        text_df.select(
            file_name,
            split_id,
            col("_metadata.file_block_start").alias("offset"),
            monotonically_increasing_id().alias("position"),
            col("value").alias("line_text"),
        )
    )
    cumulative_line_count = F.sum("n_lines").over(
        Window.partitionBy("file_name").orderBy("offset")
    )
    splits = materialize(
        lines.groupBy("split", "file_name", "offset")
        .agg(
            count("*").alias("n_lines"),
            F.max("position").alias("last_position"),
            min_by("line_text", "position").alias("first_line"),
        )
        .withColumn("shift", cumulative_line_count - col("last_position"))
    )
    headers = splits.filter("offset = 0").selectExpr(
        "file_name", "1L AS line_no", "first_line AS line_text"
    )
    joined = lookup_join(
        lines, splits.select("split", "shift"), "split", allowance=SMALL_TABLE_BYTES
    )
    data_lines = joined.selectExpr(
        "file_name", "position + shift AS line_no", "line_text"
    ).filter("line_no > 1")
    return data_lines.withColumn(IS_HEADER, lit(False)).union(
        headers.withColumn(IS_HEADER, lit(True))
    )


def _relative_file_name(spark: SparkSession, path: str) -> Column:
    root = HadoopPath(spark, path)
    prefix_depth = root.depth() if root.is_folder() else root.depth() - 1
    relative_path = regexp_replace(
        "_metadata.file_path", f"^[^/]*(?://[^/]*)?(?:/[^/]+){{{prefix_depth}}}/", ""
    )
    return url_decode(replace(relative_path, lit("+"), lit("%2B")))


def _with_fixed_partitions(df: DataFrame) -> DataFrame:
    """Pin the partitioning. Spark would otherwise recompute file splits if the cluster scaled up between passes."""
    spark, jdf = df.sparkSession, df._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.javaRDD(), jdf.schema()), spark
    )


def read_csv(
    spark: SparkSession,
    *paths: str,
    infer_types: bool = False,
    line_breaks: bool = False,
) -> DataFrame:
    """Read CSV files with a header. Columns are strings unless ``infer_types`` is set, which costs a second pass.

    Allowing ``line_breaks`` in quoted fields makes files unsplittable, so each is read by a single task.
    Mismatched headers raise an error instead of silently misaligning columns.
    """
    reader = spark.read.options(header=True, enforceSchema=False, **CSV_OPTIONS)
    return reader.csv(
        [*map(str, paths)], inferSchema=infer_types, multiLine=line_breaks
    )


def read_exported_csv(
    spark: SparkSession, path: str, schema: StructType | str, *, header: bool = True
) -> DataFrame:
    """Read the output of the CSV writers, preserving line breaks and distinguishing empty strings from null."""
    # Spark reads an unquoted empty field as nullValue, then nulls every field equal to it. With the
    # default (an empty string), quoted empty fields would become null too.
    null_sentinel = uuid.uuid4().hex
    reader = spark.read.schema(schema).options(
        header=header, mode="FAILFAST", **CSV_OPTIONS
    )
    return reader.csv(str(path), multiLine=True, lineSep="\n", nullValue=null_sentinel)


def read_source(
    spark: SparkSession, source: Source, table: TableSpec, files: Sequence[str] = ()
) -> DataFrame:
    """Read a source, or only the given ``files`` in it, and conform it to the table's schema."""
    paths = [re.sub(r"([\\*?\[\]{}])", r"\\\1", file) for file in files] or [
        source.path
    ]
    if source.is_parquet:
        read_options = (
            {"basePath": source.path}
            if files and HadoopPath(spark, source.path).is_folder()
            else {}
        )
        return table.conform(spark.read.options(**read_options).parquet(*paths))
    df = table.conform(read_csv(spark, *paths))
    has_free_text = "memo" in df.columns
    return (
        table.conform(read_csv(spark, *paths, line_breaks=True))
        if has_free_text
        else df
    )


def read_table(spark: SparkSession, data_dir: str, table: TableSpec) -> DataFrame:
    """Read a table from ``NAME.parquet``, falling back to ``NAME.csv``. Either may be a file or a directory."""
    return read_source(spark, resolve_source(spark, data_dir, table.name), table)


def read_source_lines(
    spark: SparkSession, source: Source, file_filter: FileFilter | None = None
) -> DataFrame:
    """Read numbered lines from text files or a Parquet table of lines, flagging each line 1 as ``is_header``."""
    if not source.is_parquet:
        return _read_text_lines(spark, source.path, file_filter)
    lines = TableSpec(source.path, LINE_TYPES).conform(spark.read.parquet(source.path))
    return (file_filter(lines) if file_filter else lines).withColumn(
        IS_HEADER, col("line_no") == 1
    )


def resolve_raw_feed(spark: SparkSession, data_dir: str, feed: RawFeed) -> Source:
    """Locate a raw feed at ``NAME.parquet``, falling back to ``NAME.csv`` and then ``TABLE.csv``."""
    return resolve_source(
        spark, data_dir, feed.name, csv_of=feed.table and feed.table.name
    )


def read_raw_feed(spark: SparkSession, data_dir: str, feed: RawFeed) -> DataFrame:
    """Read all files of a raw feed as numbered lines."""
    return read_source_lines(spark, resolve_raw_feed(spark, data_dir, feed))


def read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ledger as stored, without cleaning: one row per source record."""
    return read_table(spark, data_dir, LEDGER)


def read_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the user profiles: one row per user."""
    return read_table(spark, data_dir, PROFILES)


def read_yields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fund yields: one row per quoted day."""
    return read_table(spark, data_dir, YIELDS)


def read_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the interbank rates: one row per banking day."""
    return read_table(spark, data_dir, RATES)
