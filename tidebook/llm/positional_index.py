"""Positional inverted index over the corpus, with phrase and proximity search.

The index is partitioned by document. Each task splits its documents into *segments* of a few megabytes
and assigns word positions within each segment. It writes one row per document with its position range
and one row per term with its posting list. Building the index therefore needs no shuffle, and posting
lists stay short even for the most frequent terms. The table can be reused across searches.

Terms are runs of digits, letters and non-ASCII characters, with A-Z lowercased.
"""

import math
from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    isnotnull,
    lit,
    octet_length,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tidebook.llm.arrays import (
    lengths_to_bounds,
    merge_spans,
    concat_ranges,
    slice_by_weight,
    to_binary_array,
)
from tidebook.llm.batches import split_text_batches
from tidebook.llm.documents import DOC_KEY_COLUMNS, select_keyed_text, text
from tidebook.llm.words import LETTERS_AND_DIGITS, split_words
from tidebook.sources.writers import write_table
from tidebook.storage.scratch import materialize
from tidebook.validation import require_positive

SEGMENT_BYTES = 6 * 2**20
QUERY_BLOCK_BYTES = 2 * 2**20

# Each row holds either a term and its postings, or a document and the position of its first word.
_INDEX_SCHEMA = pa.schema(
    {
        "segment": pa.int64(),
        "n_words": pa.int64(),
        "term": pa.string(),
        "postings": pa.binary(),
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "first_word": pa.int64(),
    }
)
_POSITION_BITS = 32
_CANDIDATE_BATCH_SIZE = 2**19


class Phrases(NamedTuple):
    """Dictionary-encoded query phrases.

    Phrase ``i`` belongs to item ``items[i]`` and is ``words[starts[i]:starts[i] + lengths[i]]``.
    ``words`` holds indices into ``terms``, and ``items`` holds indices into ``item_ids``.
    """

    terms: pa.Array
    words: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    item_ids: pa.Array


def build_index(
    docs: DataFrame, path: str | None = None, segment_bytes: int = SEGMENT_BYTES
) -> DataFrame:
    """Index every word in ``docs`` and write the index to a new table at ``path``, or to scratch storage."""
    require_positive(segment_bytes=segment_bytes)

    def index_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_segment_id = TaskContext.get().partitionId() << 32
        for segment_id, batch in enumerate(
            split_text_batches(batches, segment_bytes), first_segment_id
        ):
            yield from _build_inverted_segment(segment_id, batch)

    index = select_keyed_text(docs).mapInArrow(
        index_partition, from_arrow_schema(_INDEX_SCHEMA)
    )
    return materialize(index) if path is None else write_table(index, path)


def get_indexed_documents(index: DataFrame) -> DataFrame:
    """Return the key and ``n_words`` of every indexed row."""
    return index.where(isnotnull("first_word")).select(*DOC_KEY_COLUMNS, "n_words")


def _build_inverted_segment(
    segment_id: int, batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    def make_index_batch(
        n_words: np.ndarray, **columns: pa.Array | np.ndarray
    ) -> pa.RecordBatch:
        null_columns = {
            field.name: pa.nulls(len(n_words), field.type) for field in _INDEX_SCHEMA
        }
        common_columns = {
            "segment": np.full(len(n_words), segment_id),
            "n_words": n_words,
        }
        return pa.record_batch(null_columns | common_columns | columns, _INDEX_SCHEMA)

    tokens, word_counts = [], []
    for chunk in split_text_batches([batch]):
        words = split_words(chunk["text"], LETTERS_AND_DIGITS, lower=True)
        tokens.append(words.strings())
        word_counts.append(words.counts)
    n_words = np.concatenate(word_counts)
    yield make_index_batch(
        n_words,
        doc_id=batch["doc_id"],
        text_hash=batch["text_hash"],
        first_word=lengths_to_bounds(n_words)[:-1],
    )

    encoded = pa.concat_arrays(tokens).dictionary_encode()
    term_ids = encoded.indices.to_numpy().astype(np.int64)
    positions = np.sort(term_ids << _POSITION_BITS | np.arange(len(term_ids))).astype(
        "<u4"
    )
    frequencies = np.bincount(term_ids)
    yield make_index_batch(
        frequencies,
        term=encoded.dictionary,
        postings=to_binary_array(positions, lengths_to_bounds(frequencies)),
    )


def find_phrases(
    index: DataFrame,
    items: DataFrame,
    window: int,
    slop: int = 0,
    block_bytes: int = QUERY_BLOCK_BYTES,
) -> DataFrame:
    """Find all occurrences in the corpus of any ``window`` consecutive words of an item (``item_id``, ``text``).

    An item shorter than ``window`` is searched as a single phrase, and one with no words matches nothing.
    ``slop`` is the total number of other words allowed between a phrase's words, which must stay in order.

    Returns the document key, ``item_id``, and ``start`` and ``end`` as zero-based word positions, with
    ``end`` exclusive. Overlapping or adjacent occurrences of the same item are merged into one row.

    Items are searched in blocks of about ``block_bytes``, and each task receives the postings for one
    block's terms in one segment. A block's matches are materialized and the block is released before
    the next is read, so memory usage does not grow with the number of items.
    """
    require_positive(window=window, block_bytes=block_bytes)
    if slop < 0:
        raise ValueError(f"slop must not be negative, got {slop}")
    items = items.select("item_id", text().alias("text")).where(isnotnull("text"))
    n_bytes = items.agg(F.sum(octet_length("text"))).first()[0] or 1
    n_blocks = math.ceil(n_bytes / block_bytes)
    block_id = pmod(xxhash64("item_id", "text"), lit(n_blocks))
    block_matches = [
        _search_index(index, items.where(block_id == i).toArrow(), window, slop)
        for i in range(n_blocks)
    ]
    return reduce(DataFrame.unionByName, block_matches)


def _search_index(
    index: DataFrame, items: pa.Table, window: int, slop: int
) -> DataFrame:
    spark = index.sparkSession
    phrases = _build_phrases(items, window)
    broadcast_phrases = spark.sparkContext.broadcast(tuple(phrases))
    query_terms = spark.createDataFrame(pa.table({"term": phrases.terms}))
    postings = index.join(broadcast(query_terms), "term", "left_semi")

    def search_segment(rows: pa.Table) -> pa.Table:
        return _search_segment(rows, Phrases(*broadcast_phrases.value), slop)

    item_type = from_arrow_schema(items.schema)["item_id"].dataType.simpleString()
    schema = f"doc_id long, text_hash long, item_id {item_type}, start long, end long"
    segments = postings.unionByName(index.where(isnotnull("first_word"))).groupBy(
        "segment"
    )
    matches = materialize(segments.applyInArrow(search_segment, schema))
    broadcast_phrases.destroy()
    return matches


def _build_phrases(items: pa.Table, window: int) -> Phrases:
    words = split_words(items["text"].combine_chunks(), LETTERS_AND_DIGITS, lower=True)
    encoded = words.strings().dictionary_encode()
    lengths = np.minimum(words.counts, window)
    n_phrases = np.where(lengths > 0, words.counts - lengths + 1, 0)
    item_idx = np.repeat(np.arange(len(items)), n_phrases)
    return Phrases(
        terms=encoded.dictionary,
        words=encoded.indices.to_numpy().astype(np.int64),
        starts=concat_ranges(words.bounds[:-1], n_phrases),
        lengths=lengths[item_idx],
        items=item_idx,
        item_ids=items["item_id"].combine_chunks(),
    )


class _Postings:
    """Posting lists of the query terms in one segment, stored as a single sorted array."""

    def __init__(self, rows: pa.Table, terms: pa.Array) -> None:
        term_ids = pc.index_in(rows["term"], terms).to_numpy()
        self.sizes = np.zeros(len(terms), np.int64)
        self.sizes[term_ids] = rows["n_words"].to_numpy()
        self._bounds = lengths_to_bounds(self.sizes)
        self._positions = np.frombuffer(
            b"".join(rows["postings"].take(term_ids.argsort()).to_pylist()), "<u4"
        )
        entries = (
            np.repeat(np.arange(len(terms)) << _POSITION_BITS, self.sizes)
            | self._positions
        )
        self._entries = np.append(entries, np.iinfo(np.int64).max)

    def of(self, terms: np.ndarray) -> np.ndarray:
        """Return the concatenated posting lists of the given terms."""
        return self._positions[
            concat_ranges(self._bounds[terms], self.sizes[terms])
        ].astype(np.int64)

    def next_from(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after the given one, or a value past the segment if none exists."""
        term_prefixes = terms << _POSITION_BITS
        return (
            self._entries[self._entries.searchsorted(term_prefixes + positions)]
            - term_prefixes
        )


def _search_segment(rows: pa.Table, phrases: Phrases, slop: int) -> pa.Table:
    documents = rows.filter(rows["first_word"].is_valid())
    documents = documents.filter(documents["n_words"].to_numpy() > 0).sort_by(
        "first_word"
    )
    bounds = lengths_to_bounds(documents["n_words"].to_numpy())
    postings = _Postings(rows.filter(rows["term"].is_valid()), phrases.terms)

    def merge_matches(matches: np.ndarray) -> np.ndarray:
        doc_idx, item_idx, start, end = matches
        _, group_ids = np.unique(
            doc_idx * len(phrases.item_ids) + item_idx, return_inverse=True
        )
        match_idx, start, end = merge_spans(group_ids, start, end)
        return np.stack([doc_idx[match_idx], item_idx[match_idx], start, end])

    match_batches = [np.empty((4, 0), np.int64)]
    for phrase_idx, start, end in _find_occurrences(postings, phrases, slop):
        doc_idx = bounds.searchsorted(start, "right") - 1
        matches = np.stack(
            [
                doc_idx,
                phrases.items[phrase_idx],
                start - bounds[doc_idx],
                end - bounds[doc_idx],
            ]
        )
        match_batches.append(merge_matches(matches[:, end <= bounds[doc_idx + 1]]))
    doc_idx, item_idx, start, end = merge_matches(np.concatenate(match_batches, axis=1))
    keys = {column: documents[column].take(doc_idx) for column in DOC_KEY_COLUMNS}
    return pa.table(
        keys | {"item_id": phrases.item_ids.take(item_idx), "start": start, "end": end}
    )


def _find_occurrences(
    postings: _Postings, phrases: Phrases, slop: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield occurrences in batches of (phrase index, start, end) arrays."""
    cumulative_missing = lengths_to_bounds(postings.sizes[phrases.words] == 0)
    has_all_terms = (
        cumulative_missing[phrases.starts + phrases.lengths]
        == cumulative_missing[phrases.starts]
    )
    for length in np.unique(phrases.lengths[has_all_terms]):
        selected_phrases = np.flatnonzero(has_all_terms & (phrases.lengths == length))
        terms = phrases.words[
            phrases.starts[selected_phrases, None] + np.arange(length)
        ]
        n_candidates = postings.sizes[terms].min(axis=1) * (slop + 1)
        for batch_slice in slice_by_weight(n_candidates, _CANDIDATE_BATCH_SIZE):
            phrase_idx, start, end = _intersect_postings(
                postings, terms[batch_slice], slop
            )
            yield selected_phrases[batch_slice][phrase_idx], start, end


def _intersect_postings(
    postings: _Postings, terms: np.ndarray, slop: int
) -> tuple[np.ndarray, ...]:
    """Find the occurrences of equal-length phrases, given as one phrase per row of ``terms``.

    Candidate starts are the rarest term's positions minus its offset in the phrase. They are then
    filtered against the other terms' posting lists in order of increasing frequency.
    """
    offsets_by_freq = postings.sizes[terms].argsort(axis=1)
    rarest_terms = np.take_along_axis(terms, offsets_by_freq[:, :1], axis=1)[:, 0]
    phrase_idx = np.repeat(np.arange(len(terms)), postings.sizes[rarest_terms])
    start = (
        (postings.of(rarest_terms) - offsets_by_freq[phrase_idx, 0])[:, None]
        - np.arange(slop + 1)
    ).ravel()
    phrase_idx = np.repeat(phrase_idx, slop + 1)[start >= 0]
    start = start[start >= 0]
    for offsets in offsets_by_freq.T[1:]:
        expected = start + offsets[phrase_idx]
        within_slop = (
            postings.next_from(terms[phrase_idx, offsets[phrase_idx]], expected)
            <= expected + slop
        )
        phrase_idx = phrase_idx[within_slop]
        start = start[within_slop]
    if not slop:
        return phrase_idx, start, start + terms.shape[1]

    # Every term is within slop of its expected position. Scan left to right to verify the order too.
    end = start
    for offset, column in enumerate(terms.T):
        position = postings.next_from(column[phrase_idx], end)
        within_range = position <= (start + offset + slop if offset else start)
        phrase_idx = phrase_idx[within_range]
        start = start[within_range]
        end = position[within_range] + 1
    return phrase_idx, start, end
