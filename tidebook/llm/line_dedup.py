"""Line-level deduplication using sliding windows of lines, implemented entirely in Spark SQL."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    flatten,
    greatest,
    inline,
    isnull,
    lag,
    length,
    lit,
    octet_length,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tidebook.llm.documents import (
    DOC_KEY_COLUMNS,
    join_results,
    select_keyed_text,
    read_corpus_table,
    text,
    temp_column_name,
)
from tidebook.operators.joins import lookup_join
from tidebook.storage.scratch import materialize
from tidebook.validation import require_positive

WINDOW_LINES = 3

_WINDOW_HASH_COLUMNS = ["high", "low"]
_EMPTY_SPANS_SQL = "CAST(array() AS array<struct<start: int, end: int>>)"


def remove_repeated_lines(docs: DataFrame, window: int = WINDOW_LINES) -> DataFrame:
    """Keep the first occurrence of any ``window`` consecutive lines and remove all later ones.

    Occurrences are ordered by ``doc_id`` and then by position, so duplicates within a document are removed
    too. Lines are split on line feeds and trimmed before comparison. Windows skip blank lines, which are
    removed only if they fall inside a removed window. All windows are evaluated against the original input.

    Replaces ``text`` with the remaining lines. Adds ``n_lines`` (before removal), ``n_lines_removed``,
    and ``removed``: the removed spans as zero-based line numbers with an exclusive end.

    A null text stays null, and null and empty texts have zero lines. Duplicate rows are not deduplicated
    against each other. Different texts with the same id are ordered by hash, and null ids sort last. Long
    texts are not truncated, other columns pass through unless an output column replaces them, and empty
    input returns no rows.
    """
    removed_spans = coalesce("removed", expr(_EMPTY_SPANS_SQL))
    n_line_feeds = octet_length(text()) - octet_length(replace(text(), lit("\n")))
    n_removed = aggregate(
        removed_spans, lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return join_results(docs, _find_repeated_spans(docs, window)).withColumns(
        {
            "text": when(isnull("removed"), text()).otherwise(
                _remove_line_spans(text(), col("removed"))
            ),
            "n_lines": when(text() != "", n_line_feeds + 1).otherwise(0).cast("long"),
            "n_lines_removed": n_removed.cast("long"),
            "removed": removed_spans,
        }
    )


def drop_repeated_lines(docs: DataFrame, window: int = WINDOW_LINES) -> DataFrame:
    """Like :func:`remove_repeated_lines`, but return only the columns of ``docs``.

    Updates ``n_chars`` if present, and drops documents that deduplication leaves with only blank lines.
    """
    spans_column = temp_column_name()
    joined_df = join_results(
        docs,
        _find_repeated_spans(docs, window).withColumnRenamed("removed", spans_column),
    )
    is_unchanged = isnull(spans_column)
    deduped_df = joined_df.withColumn(
        "text",
        when(is_unchanged, text()).otherwise(
            _remove_line_spans(text(), col(spans_column))
        ),
    )
    if "n_chars" in docs.columns:
        text_length = length("text").cast(docs.schema["n_chars"].dataType)
        deduped_df = deduped_df.withColumn(
            "n_chars", when(is_unchanged, col("n_chars")).otherwise(text_length)
        )
    return deduped_df.filter(is_unchanged | text().rlike(r"\S")).drop(spans_column)


def _find_repeated_spans(docs: DataFrame, window: int) -> DataFrame:
    """Return the key of each document with lines to remove, and the spans of those lines as ``removed``."""
    require_positive(window=window)
    windows = materialize(_hash_line_windows(select_keyed_text(docs), window))
    sort_key = struct(isnull("doc_id").alias("no_id"), *DOC_KEY_COLUMNS, "start")
    duplicate_hashes = materialize(
        windows.groupBy(*_WINDOW_HASH_COLUMNS)
        .agg(F.min(sort_key).alias("first"), count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    return _merge_window_spans(
        lookup_join(windows, duplicate_hashes, _WINDOW_HASH_COLUMNS).filter(
            sort_key != col("first")
        )
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row rather than once per array element."""
    return transform(array(value), lambda x: func(x))[0]


def _hash_line_windows(docs: DataFrame, window: int) -> DataFrame:
    """Return one row per window with the document key, its line span and the two halves of a 128-bit hash."""
    trimmed_lines = transform(
        split("text", "\n"),
        lambda line, line_number: struct(
            line_number.alias("number"), btrim(line, lit(" \t\r\f\v")).alias("line")
        ),
    )
    hashed_lines = transform(
        F.filter(trimmed_lines, lambda entry: entry["line"] != ""),
        lambda entry: struct(
            entry["number"].alias("number"), xxhash64(entry["line"]).alias("hash")
        ),
    )

    def build_windows(lines: Column) -> Column:
        def build_window(first_line: Column, index: Column) -> Column:
            hashes = [lines[index + offset]["hash"] for offset in range(window)]
            return struct(
                first_line["number"].alias("start"),
                (lines[index + window - 1]["number"] + 1).alias("end"),
                *[
                    xxhash64(lit(hash_column), *hashes).alias(hash_column)
                    for hash_column in _WINDOW_HASH_COLUMNS
                ],
            )

        return transform(
            F.slice(lines, 1, greatest(size(lines) - window + 1, lit(0))), build_window
        )

    return docs.select(
        *DOC_KEY_COLUMNS, inline(_evaluate_once(hashed_lines, build_windows))
    )


def _merge_window_spans(windows: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent windows into a sorted array of spans."""
    window_spec = Window.partitionBy(*DOC_KEY_COLUMNS).orderBy("start")
    is_span_start = col("start") > lag("end", default=-1).over(window_spec)
    return (
        windows.select(*DOC_KEY_COLUMNS, "start", "end")
        .distinct()
        .withColumn("span", count_if(is_span_start).over(window_spec))
        .groupBy(*DOC_KEY_COLUMNS, "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(sort_array(collect_list(struct("start", "end"))).alias("removed"))
    )


def _remove_line_spans(original_text: Column, spans: Column) -> Column:
    """Remove the given sorted line spans from the text."""

    def keep_lines_outside_spans(lines: Column) -> Column:
        starts = array_prepend(spans["end"], 0)
        ends = array_append(spans["start"], size(lines))
        return flatten(
            zip_with(
                starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
            )
        )

    return array_join(
        _evaluate_once(split(original_text, "\n"), keep_lines_outside_spans), "\n"
    )


def run_line_dedup(
    spark: SparkSession, data_dir: str, window: int = WINDOW_LINES
) -> DataFrame:
    """Deduplicate runs of consecutive lines (three by default) and return the remaining texts."""
    docs = remove_repeated_lines(read_corpus_table(spark, data_dir), window)
    return docs.select("doc_id", "text", "n_lines", "n_lines_removed")
