"""Match keyed text spans across the corpus, at a scale of roughly one span per word.

One Spark row per occurrence would cost several times the payload. Occurrences are therefore stored as
rows of an integer matrix and shuffled in compressed blocks, one per hash bucket of keys.

The bucket count grows with the corpus, but a task's buffer size is fixed. To keep blocks from shrinking
to single rows, each shuffle has a fan-out of at most a few thousand, as in a multi-pass radix sort.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from tidebook.llm.arrays import (
    combine_hashes,
    merge_spans,
    is_run_start,
    mix64,
    to_list_array,
)
from tidebook.llm.batches import split_text_batches

# Column indices of an occurrence matrix. NAME is the span's key; RANK and VARIANT together identify the document.
NAME, RANK, VARIANT, START, LENGTH = range(5)

_OCCURRENCE_BYTES = 5 * 8
_BUFFERED_ROWS = 500_000
_FAN_OUT = 4096
_PACKED_SCHEMA = "bucket long, settled boolean, n_rows long, packed binary"
_SPANS_SCHEMA = "rank long, variant long, starts array<long>, ends array<long>"

OccurrencePredicate = Callable[[np.ndarray], np.ndarray]


def is_shared(occurrences: np.ndarray) -> np.ndarray:
    """Return a mask of the occurrences whose key appears more than once."""
    key_codes, _ = pd.factorize(occurrences[:, NAME])
    return np.bincount(key_codes)[key_codes] > 1


def is_later(occurrences: np.ndarray) -> np.ndarray:
    """Return a mask of the occurrences whose key also appears in a document of lower rank."""
    key_codes, unique_keys = pd.factorize(occurrences[:, NAME])
    min_ranks = np.full(len(unique_keys), np.iinfo(np.int64).max)
    np.minimum.at(min_ranks, key_codes, occurrences[:, RANK])
    return occurrences[:, RANK] > min_ranks[key_codes]


def find_matching_spans(
    rows: DataFrame,
    extract_occurrences: Callable[[pa.RecordBatch], np.ndarray],
    predicate: OccurrencePredicate,
    n_buckets: int,
) -> DataFrame:
    """Return each document's merged spans of the occurrences that satisfy ``predicate`` across all rows.

    ``predicate`` is :func:`is_shared` or :func:`is_later`. A match within one task's buffer is also a
    match in the whole corpus, so it is resolved map-side and marked ``settled``. Only a key's first
    occurrences in the buffer are shuffled to that key's bucket, so a passage found in most documents
    does not cause skew. The same pre-aggregation is repeated at every further shuffle level.
    """
    first_level, *later_levels = levels = _bucket_counts_per_level(n_buckets)

    def combine_and_pack(
        pending: np.ndarray, current_bucket: int, level_size: int
    ) -> Iterator[pa.RecordBatch]:
        settled = predicate(pending)
        yield _pack(
            _merge_occurrences(pending[settled]),
            current_bucket,
            level_size,
            settled=True,
        )
        yield _pack(
            pending[~settled | _is_representative(pending, settled)],
            current_bucket,
            level_size,
            settled=False,
        )

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for buffer in _coalesce_batches(
            map(extract_occurrences, split_text_batches(batches))
        ):
            yield from combine_and_pack(
                buffer, int(_hash_doc_keys(buffer[:1])[0]) % levels[-1], first_level
            )

    def add_shuffle_level(grouped_blocks: GroupedData, level_size: int) -> GroupedData:
        def split_bucket(blocks: pa.Table) -> pa.Table:
            current_bucket = blocks["bucket"][0].as_py()
            settled_blocks = _pack(
                _unpack(blocks, settled=True), current_bucket, level_size, settled=True
            )
            return pa.Table.from_batches(
                [
                    settled_blocks,
                    *combine_and_pack(
                        _unpack(blocks, settled=False), current_bucket, level_size
                    ),
                ]
            )

        return grouped_blocks.applyInArrow(split_bucket, _PACKED_SCHEMA).groupBy(
            "bucket"
        )

    def shuffle_to_buckets(blocks: DataFrame) -> GroupedData:
        return reduce(add_shuffle_level, later_levels, blocks.groupBy("bucket"))

    def resolve_matches(blocks: pa.Table) -> pa.Table:
        pending = _unpack(blocks, settled=False)
        matches = np.concatenate(
            [_unpack(blocks, settled=True), pending[predicate(pending)]]
        )
        return pa.Table.from_batches(
            [_pack(matches, blocks["bucket"][0].as_py(), first_level, settled=True)]
        )

    def aggregate_spans(blocks: pa.Table) -> pa.Table:
        spans = _merge_occurrences(_unpack(blocks, settled=True))
        doc_starts = np.flatnonzero(is_run_start(spans[:, RANK], spans[:, VARIANT]))
        bounds = np.append(doc_starts, len(spans))
        return pa.table(
            {
                "rank": spans[doc_starts, RANK],
                "variant": spans[doc_starts, VARIANT],
                "starts": to_list_array(spans[:, START], bounds),
                "ends": to_list_array(spans[:, START] + spans[:, LENGTH], bounds),
            }
        )

    # Map-side results depend on row order, so sort to keep task retries deterministic.
    mapped_blocks = rows.sortWithinPartitions("rank", "variant").mapInArrow(
        map_partition, _PACKED_SCHEMA
    )
    resolved_blocks = shuffle_to_buckets(mapped_blocks).applyInArrow(
        resolve_matches, _PACKED_SCHEMA
    )
    return shuffle_to_buckets(resolved_blocks).applyInArrow(
        aggregate_spans, _SPANS_SCHEMA
    )


def _bucket_counts_per_level(n_buckets: int) -> list[int]:
    """Return the number of buckets after each shuffle. The last count is at least ``n_buckets``."""
    n_shuffles = next(n for n in count(1) if _FAN_OUT**n >= n_buckets)
    fan_out = math.ceil(n_buckets ** (1 / n_shuffles))
    return [fan_out**n for n in range(1, n_shuffles + 1)]


def _hash_doc_keys(occurrences: np.ndarray) -> np.ndarray:
    return combine_hashes(mix64(occurrences[:, RANK]), occurrences[:, VARIANT])


def _is_representative(occurrences: np.ndarray, settled: np.ndarray) -> np.ndarray:
    """Flag one occurrence of each key with only settled occurrences, so other tasks can still match that key."""
    key_codes, unique_keys = pd.factorize(occurrences[:, NAME])
    row_per_key = np.empty(len(unique_keys), np.int64)
    row_per_key[key_codes] = np.arange(len(key_codes))
    mask = np.zeros(len(key_codes), bool)
    mask[np.delete(row_per_key, key_codes[~settled])] = True
    return mask


def _coalesce_batches(matrices: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffered, n_rows = [], 0
    for matrix in matrices:
        buffered.append(matrix)
        n_rows += len(matrix)
        if n_rows >= _BUFFERED_ROWS:
            batch = np.concatenate(buffered)
            buffered = []
            n_rows = 0
            yield batch
    if n_rows:
        yield np.concatenate(buffered)


def _merge_occurrences(occurrences: np.ndarray) -> np.ndarray:
    """Merge each document's overlapping spans. The result is grouped by document and has NAME set to zero."""
    rank_codes, _ = pd.factorize(occurrences[:, RANK])
    variant_codes, unique_variants = pd.factorize(occurrences[:, VARIANT])
    doc_codes, _ = pd.factorize(rank_codes * len(unique_variants) + variant_codes)
    starts = occurrences[:, START]
    row_indices, starts, ends = merge_spans(
        doc_codes, starts, starts + occurrences[:, LENGTH]
    )
    merged = occurrences[row_indices]
    merged[:, NAME], merged[:, LENGTH] = 0, ends - starts
    return merged


def _pack(
    occurrences: np.ndarray, current_bucket: int, level_size: int, *, settled: bool
) -> pa.RecordBatch:
    """Hash-partition occurrences into compressed blocks: by document if ``settled``, otherwise by key.

    Bucket ids fall in the aligned range of ``level_size`` buckets that contains ``current_bucket``.
    """
    buckets = (
        _hash_doc_keys(occurrences) if settled else mix64(occurrences[:, NAME])
    ) % level_size
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    bucket_starts = np.flatnonzero(is_run_start(buckets[order]))
    sizes = np.diff(bucket_starts, append=len(order))
    row_bytes = occurrences.take(order, axis=0).view(np.uint8)
    codec = pa.Codec("zstd", 1)
    # Transpose the bytes so the high bytes of ids and positions form long, highly compressible runs.
    packed = [
        codec.compress(row_bytes[offset : offset + n].T.tobytes(), asbytes=True)
        for offset, n in zip(bucket_starts, sizes)
    ]
    return pa.record_batch(
        {
            "bucket": buckets[order[bucket_starts]].astype(np.int64)
            + current_bucket // level_size * level_size,
            "settled": np.full(len(bucket_starts), settled),
            "n_rows": sizes,
            "packed": pa.array(packed, pa.binary()),
        }
    )


def _unpack(blocks: pa.Table, *, settled: bool) -> np.ndarray:
    blocks = blocks.filter(blocks["settled"].to_numpy() == settled)
    sizes = blocks["n_rows"].to_pylist()
    row_bytes = np.empty((sum(sizes), _OCCURRENCE_BYTES), np.uint8)
    codec, offset = pa.Codec("zstd"), 0
    for n, packed in zip(sizes, blocks["packed"]):
        decompressed = codec.decompress(packed.as_buffer(), n * _OCCURRENCE_BYTES)
        row_bytes[offset : offset + n] = (
            np.frombuffer(decompressed, np.uint8).reshape(_OCCURRENCE_BYTES, n).T
        )
        offset += n
    return row_bytes.view(np.int64)
