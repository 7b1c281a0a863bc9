"""Helpers for reading corpus tables and joining results back to their documents."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from tidebook.sources.inputs import resolve_source
from tidebook.sources.readers import read_csv
from tidebook.sources.writers import write_table
from tidebook.storage.files import join_path
from tidebook.storage.scratch import create_scratch_dir, scratch_scope

# Composite key that identifies a document in narrow intermediate tables that omit the text.
DOC_KEY_COLUMNS = ("doc_id", "text_hash")


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read all columns of ``NAME.parquet`` from a data directory, falling back to ``NAME.csv``."""
    source = resolve_source(spark, data_dir, name)
    if source.is_parquet:
        return spark.read.parquet(source.path)
    return read_csv(spark, source.path, infer_types=True, line_breaks=True)


def materialize_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize a small result, then delete the large scratch tables created while computing it."""
    path = join_path(create_scratch_dir(spark), "rows")
    with scratch_scope():
        return write_table(compute(), path)


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return col("doc_id").cast("long")


def text() -> Column:
    """Return the ``text`` column cast to string."""
    return col("text").cast("string")


def text_hash() -> Column:
    """Return a hash of the text, which distinguishes documents that share a ``doc_id``."""
    return xxhash64(text())


def select_keyed_text(docs: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select the document key, the text and any extra columns."""
    return docs.select(
        doc_id().alias("doc_id"),
        text_hash().alias("text_hash"),
        text().alias("text"),
        *extra_columns,
    )


def temp_column_name() -> str:
    """Generate a temporary column name that does not collide with any input column."""
    return f"_{uuid.uuid4().hex}"


def flatten_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a top-level column, replacing any existing column of the same name."""
    temp_name = temp_column_name()
    df = df.withColumn(temp_name, struct)
    return df.withColumns(
        {field: col(temp_name)[field] for field in df.schema[temp_name].dataType.names}
    ).drop(temp_name)


def join_results(
    docs: DataFrame, results: DataFrame, how: str = "left", **join_keys: Column
) -> DataFrame:
    """Join each document to its row in ``results`` and add that row's non-key columns.

    The join is null-safe and uses ``doc_id`` and ``text_hash``. ``join_keys`` adds or overrides keys
    with expressions on ``docs``. Semi and anti joins only filter the documents and add no columns.
    """
    join_keys = {"doc_id": doc_id(), "text_hash": text_hash(), **join_keys}
    temp_names = {column: temp_column_name() for column in results.columns}
    join_conditions = [
        expr.eqNullSafe(col(temp_names[key])) for key, expr in join_keys.items()
    ]
    joined_df = docs.join(results.withColumnsRenamed(temp_names), join_conditions, how)
    if how in ("left_semi", "left_anti"):
        return joined_df
    result_columns = {
        column: col(temp_name)
        for column, temp_name in temp_names.items()
        if column not in join_keys
    }
    return joined_df.withColumns(result_columns).drop(*temp_names.values())
