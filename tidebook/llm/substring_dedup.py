"""Substring deduplication: use recompression to remove passages that appear in an earlier document.

1. Every text is recompressed, and each window of words selects one high-level symbol as its anchor.
2. Anchors are compared across the corpus. Identical windows have identical anchors, so shared anchors
   find every duplicate at about a fifth of the cost of comparing the windows directly.
3. Candidate windows, those with a shared anchor, are verified by a 64-bit hash of all their words.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_distinct,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    struct,
    trim,
    zeroifnull,
)

from tidebook.llm.arrays import (
    from_list_array,
    merge_spans,
    is_run_start,
    concat_ranges,
    row_sums,
    bounds_to_row_indices,
    hash_spans,
    to_list_array,
)
from tidebook.llm.batches import Fields, make_text_udf
from tidebook.llm.documents import (
    join_results,
    doc_id,
    read_corpus_table,
    text,
    text_hash,
    flatten_struct,
)
from tidebook.llm.occurrences import is_later, is_shared, find_matching_spans
from tidebook.llm.recompression import select_anchors
from tidebook.llm.words import TokenizedTexts, split_words
from tidebook.validation import require_positive

WINDOW_WORDS = 13

KEPT_WORDS_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead = 13 AS whole FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), judged AS (
    SELECT *, whole AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeats FROM windows
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS removed
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM split LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""

_RESULT_SCHEMA = "text string, n_words long, n_removed long, removed array<struct<start: long, end: long>>"
_TEXT_BYTES_PER_BUCKET = 8 * 2**20
_MIN_BUCKETS = 64
# Anchors only generate candidates, so a rare hash collision is cheaper than shuffling longer hashes.
_ANCHOR_BITS = 48
_MAX_RANK = 2**63 - 1


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove every run of ``window`` consecutive words that also appears under a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalization. All windows are evaluated
    against the original input. ``text`` is replaced by the remaining text, with its spacing preserved.
    Adds ``n_words`` (before removal), ``n_removed`` and ``removed`` (the removed spans as zero-based,
    end-exclusive word positions).

    Null, empty and short texts are unchanged. Duplicates within one document, or among rows with the
    same ``doc_id``, are kept. Null ids rank as the largest possible id. Long texts are not truncated,
    other columns pass through unless an output column overwrites them, and empty input produces empty output.
    """
    require_positive(window=window)
    text_bytes, has_unique_ids = docs.agg(
        zeroifnull(F.sum(octet_length(text()))), count("*") == count_distinct(doc_id())
    ).first()
    n_buckets = max(_MIN_BUCKETS, text_bytes // _TEXT_BYTES_PER_BUCKET)
    rank = coalesce(doc_id(), lit(_MAX_RANK))
    # A text hash on every occurrence would nearly double the shuffle size, so skip it when ids are unique.
    variant = lit(0).cast("long") if has_unique_ids else text_hash()

    def join_spans(
        df: DataFrame, spans: DataFrame, output_col: str, how: str
    ) -> DataFrame:
        keyed_spans = spans.select("rank", "variant", struct("starts", "ends")).toDF(
            "doc_id", "text_hash", output_col
        )
        return join_results(df, keyed_spans, how, doc_id=rank, text_hash=variant)

    doc_columns = [rank.alias("rank"), variant.alias("variant"), text().alias("text")]
    candidate_spans = find_matching_spans(
        docs.select(doc_columns), partial(_anchors, window), is_shared, n_buckets
    )
    candidate_docs = join_spans(docs, candidate_spans, "suspect", "inner").select(
        *doc_columns, "suspect.*"
    )
    duplicate_spans = find_matching_spans(
        candidate_docs, partial(_get_candidate_windows, window), is_later, n_buckets
    )
    remove_udf = make_text_udf(partial(_remove_windows, window), _RESULT_SCHEMA)
    return flatten_struct(
        join_spans(docs, duplicate_spans, "removed", "left"),
        remove_udf(text(), "removed.starts", "removed.ends"),
    )


def _build_occurrences(
    batch: pa.RecordBatch,
    words: TokenizedTexts,
    hashes: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
) -> np.ndarray:
    row_indices = words.bounds.searchsorted(starts, "right") - 1
    rank, variant = (
        batch[column].to_numpy()[row_indices] for column in ("rank", "variant")
    )
    return np.column_stack(
        [
            hashes.view(np.int64),
            rank,
            variant,
            starts - words.bounds[row_indices],
            lengths,
        ]
    )


def _anchors(window: int, batch: pa.RecordBatch) -> np.ndarray:
    words = split_words(batch["text"])
    hashes, starts, ends = select_anchors(words.hashes(), words.bounds, window)
    return _build_occurrences(
        batch, words, hashes >> np.uint64(64 - _ANCHOR_BITS), starts, ends - starts
    )


def _get_candidate_windows(window: int, batch: pa.RecordBatch) -> np.ndarray:
    """Return one occurrence per candidate window, merging the identical windows within a run of one repeated word."""
    words = split_words(batch["text"])
    (starts, bounds), (ends, _) = from_list_array(batch["starts"]), from_list_array(
        batch["ends"]
    )
    positions = concat_ranges(
        starts + words.bounds[bounds_to_row_indices(bounds)], ends - starts
    )
    hashes = hash_spans(words.hashes(), positions, positions + window)
    run_starts = np.flatnonzero(
        is_run_start(hashes, positions - np.arange(len(positions)))
    )
    return _build_occurrences(
        batch,
        words,
        hashes[run_starts],
        positions[run_starts],
        np.diff(run_starts, append=len(positions)),
    )


def _remove_windows(
    window: int, texts: pa.Array, window_starts: pa.Array, window_ends: pa.Array
) -> Fields:
    words = split_words(texts)
    (starts, bounds), (ends, _) = from_list_array(window_starts), from_list_array(
        window_ends
    )
    row_indices = bounds_to_row_indices(bounds)
    span_indices, starts, ends = merge_spans(row_indices, starts, ends + window - 1)
    bounds = row_indices[span_indices].searchsorted(np.arange(len(texts) + 1))

    cleaned_texts = texts.cast(pa.large_binary()).to_pylist()
    for row in np.flatnonzero(np.diff(bounds)):
        row_slice = slice(bounds[row], bounds[row + 1])
        cleaned_texts[row] = _remove_spans(
            words, row, starts[row_slice], ends[row_slice]
        )
    return {
        "text": cleaned_texts,
        "n_words": words.counts,
        "n_removed": row_sums(ends - starts, bounds),
        "removed": to_list_array(
            pa.StructArray.from_arrays([starts, ends], ["start", "end"]), bounds
        ),
    }


def _remove_spans(
    words: TokenizedTexts, row: int, starts: np.ndarray, ends: np.ndarray
) -> bytes:
    """Return the row's text with the given word spans and their trailing whitespace removed."""
    offsets = np.append(
        words.starts[words.bounds[row] : words.bounds[row + 1]],
        words.text_starts[row + 1] - 1,
    )
    kept_ranges = zip(
        [words.text_starts[row], *offsets[ends]], [*offsets[starts], offsets[-1]]
    )
    cleaned_text = b"".join(words.data[start:end] for start, end in kept_ranges)
    return cleaned_text.rstrip() if ends[-1] == len(offsets) - 1 else cleaned_text


def run_substring_dedup(
    spark: SparkSession, data_dir: str, window: int = WINDOW_WORDS
) -> DataFrame:
    """Remove passages found in an earlier document and return a SHA-256 digest of each document's remaining words."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    # The pattern skips single spaces, which are by far the most common separator and need no replacement.
    normalized_text = regexp_replace(
        coalesce("text", lit("")), r"\s(?:\s+|(?<! ))", " "
    )
    return remove_repeated_passages(docs, window).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(trim(normalized_text), 256).alias("kept_sha256"),
    )
