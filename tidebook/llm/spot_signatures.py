"""Document fingerprints from spot signatures (Theobald, Siddharth and Paepcke, "SpotSigs", 2008).

Stopwords distinguish body text from boilerplate such as menus and ads. Each stopword anchors a *spot
signature*: the stopword plus a short chain of the content words after it. A document's fingerprint is
its set of signatures, and documents are compared by the Jaccard similarity of these sets.

Similar sets must have similar sizes. Sets are therefore partitioned by size so that matches can only
occur in the same or adjacent partitions; all other pairs are pruned without comparing signatures.
Within a partition, only a set's rarest signatures are indexed (prefix filtering), so common phrases
do not generate candidate pairs.
"""

import base64
import math
from collections.abc import Iterable, Sequence
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    flatten,
    floor,
    log,
    sort_array,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from tidebook.llm.arrays import (
    lengths_to_bounds,
    combine_hashes,
    row_sums,
    bounds_to_row_indices,
    to_list_array,
)
from tidebook.llm.batches import Fields, make_text_udf
from tidebook.llm.documents import read_corpus_table, text, flatten_struct
from tidebook.llm.linking import cluster_by_similarity
from tidebook.llm.sets import (
    Matcher,
    RaggedSets,
    deduplicate_per_row,
    count_exclusive_elements,
)
from tidebook.llm.words import LETTERS_AND_DIGITS, split_words
from tidebook.operators.joins import SMALL_TABLE_BYTES, lookup_join
from tidebook.storage.scratch import materialize
from tidebook.validation import require_positive

# Stopwords: articles, prepositions, conjunctions and auxiliaries of English, German, French and Spanish.
COMMON_WORDS = """
    a an and are as at be been by for from had has have in is it of on or that the this to was were will with
    als auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    au avec dans de du en est et la le les par pas pour que qui sur un une
    al con del el es las lo los no para por se su una y
""".split()

SIMILARITY_THRESHOLD = 0.8

# Six bytes encode to exactly eight base64 characters, so a fingerprint is a concatenation of its signatures.
_SIGNATURE_BYTES = 6
_MAX_GAP = 16


class SpotSigs(Matcher):
    """Near-duplicate matcher based on spot signatures.

    Words are runs of digits, letters and non-ASCII characters, with A to Z lowercased. A chain
    takes every ``distance``-th content word, up to ``chain`` words or the end of the text.

    Lists and unsupported languages contain no stopwords. To fingerprint them too, a text's first word is
    also an anchor, as is any word more than 16 words after the most recent stopword or first word.
    """

    def __init__(
        self,
        threshold: float = SIMILARITY_THRESHOLD,
        chain: int = 3,
        distance: int = 1,
        anchors: Iterable[str] = COMMON_WORDS,
    ) -> None:
        super().__init__(threshold)
        require_positive(chain=chain, distance=distance)
        self.chain, self.distance = chain, distance
        # The epsilon prevents rounding errors from separating two sizes whose ratio is exactly the threshold.
        self._partition_width = 1e-9 - math.log(self.threshold)
        self._anchors = split_words(
            pa.array(anchors, pa.string()), LETTERS_AND_DIGITS, lower=True
        ).hashes()

    def sets(self, texts: pa.Array) -> RaggedSets:
        """Return the distinct spot signatures of each text."""
        words = split_words(texts, LETTERS_AND_DIGITS, lower=True)
        hashes = words.hashes()
        row_indices = bounds_to_row_indices(words.bounds)
        positions = np.arange(len(hashes))
        is_stopword = pd.Index(hashes).isin(self._anchors)
        is_primary_anchor = is_stopword | (positions == words.bounds[row_indices])
        is_anchor = is_primary_anchor | (
            positions - np.maximum.accumulate(positions * is_primary_anchor) > _MAX_GAP
        )
        anchor_indices = np.flatnonzero(is_anchor)

        content_hashes = np.append(hashes[~is_stopword], np.uint64(0))
        content_offsets = lengths_to_bounds(~is_stopword)
        chain_start = content_offsets[anchor_indices + 1]
        text_end = content_offsets[words.bounds[row_indices[anchor_indices] + 1]]
        signatures = hashes[anchor_indices]
        for step in range(1, self.chain + 1):
            chain_index = chain_start + step * self.distance - 1
            signatures = combine_hashes(
                signatures,
                content_hashes[np.where(chain_index < text_end, chain_index, -1)],
            )
        signatures >>= np.uint64(64 - 8 * _SIGNATURE_BYTES)
        return deduplicate_per_row(
            signatures, lengths_to_bounds(row_sums(is_anchor, words.bounds))
        )

    def partitions(self, sizes: np.ndarray) -> np.ndarray:
        """Return the length partition of each set size. Matching sets are at most one partition apart."""
        return (np.log(np.maximum(sizes, 1)) / self._partition_width).astype(np.int64)

    def sketch(self, sets: RaggedSets) -> tuple[pa.ListArray, np.ndarray]:
        """Return all signatures as inverted index keys, since :meth:`prune` needs corpus-wide counts to filter them."""
        return to_list_array(sets.values.view(np.int64), sets.bounds), np.empty(
            (len(sets.sizes), 0), np.uint64
        )

    def prune(self, nodes: DataFrame) -> DataFrame:
        """Keep the sets with enough shared signatures to match, and index each in its own and the next partition."""
        sets = nodes.withColumnRenamed("buckets", "elements")
        size = col("set_size")
        exclusive_counts = sets.select("node", size).join(
            count_exclusive_elements(sets), "node", "left"
        )
        candidates = materialize(
            exclusive_counts.where(
                self.reaches(size - zeroifnull("n_private"), size)
            ).select("node")
        )
        sets = materialize(
            lookup_join(sets, candidates, "node", allowance=SMALL_TABLE_BYTES)
        )
        return materialize(sets.join(self._index_by_rarest(sets), "node"))

    def _index_by_rarest(self, sets: DataFrame) -> DataFrame:
        """Build each node's ``buckets`` from enough of its rarest signatures that any match must share one.

        All sets use the same signature ordering, so two matching sets both index their rarest shared signature.
        """
        entries = sets.select("node", "set_size", explode("elements").alias("element"))
        counts = materialize(entries.groupBy("element").count().where("count > 1"))
        rarest_first = sort_array(collect_list(struct("count", "element")))["element"]
        ranked = (
            lookup_join(entries, counts, "element")
            .groupBy("node", "set_size")
            .agg(rarest_first.alias("shared"))
        )
        size = col("set_size")
        prefix = F.filter(
            "shared",
            lambda _, index: self.reaches(
                (F.size("shared") - index).cast("long"), size
            ),
        )
        partition = floor(log(size) / self._partition_width)
        buckets = transform(
            prefix,
            lambda sig: array(xxhash64(sig, partition), xxhash64(sig, partition + 1)),
        )
        return ranked.select("node", flatten(buckets).alias("buckets"))

    def compare(
        self, left: RaggedSets, right: RaggedSets, *, pruned: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row-wise Jaccard similarity and whether it meets the threshold.

        If ``pruned``, pairs more than one partition apart are skipped and their similarity is NaN.
        """
        is_candidate = (
            np.abs(self.partitions(left.sizes) - self.partitions(right.sizes)) <= 1
        )
        compare_mask = is_candidate | (not pruned)
        intersection = np.array(
            [
                (
                    len(np.intersect1d(left_set, right_set, assume_unique=True))
                    if should_compare
                    else 0
                )
                for left_set, right_set, should_compare in zip(
                    left.rows(), right.rows(), compare_mask
                )
            ]
        )
        union = left.sizes + right.sizes - intersection
        similarity = np.divide(
            intersection, union, out=np.ones(len(union)), where=union > 0
        )
        return np.where(compare_mask, similarity, np.nan), is_candidate & self.reaches(
            intersection, union
        )


def with_fingerprints(
    docs: DataFrame,
    matcher: SpotSigs | None = None,
    *,
    pruned: bool = False,
    **versions: Column,
) -> DataFrame:
    """Add each text's ``fingerprint``, ``n_signatures`` and ``length_partition``.

    Each entry in ``versions`` is another text column to compare against, such as an earlier crawl. It adds
    ``NAME_fingerprint``, ``near_NAME`` (the similarity, from 0 to 1) and ``matches_NAME`` (whether the
    similarity meets the matcher's threshold). With ``pruned``, the similarity is null where the length
    partitions alone rule out a match.

    A fingerprint depends only on its text. It consists of the sorted signatures in base64, eight
    characters each. A text that is null or has no words gets an empty fingerprint, which only matches
    other empty fingerprints. Long texts are not truncated, other columns pass through unless an output
    column overwrites them, and empty input produces empty output.
    """
    fields = ["fingerprint string, n_signatures long, length_partition long"]
    fields += [
        f"{name}_fingerprint string, near_{name} double, matches_{name} boolean"
        for name in versions
    ]
    fingerprint_udf = make_text_udf(
        partial(
            _compute_fingerprint_fields, matcher or SpotSigs(), list(versions), pruned
        ),
        ", ".join(fields),
    )
    return flatten_struct(
        docs,
        fingerprint_udf(
            text(), *[version.cast("string") for version in versions.values()]
        ),
    )


def _compute_fingerprint_fields(
    matcher: SpotSigs,
    names: Sequence[str],
    pruned: bool,
    texts: pa.Array,
    *versions: pa.Array,
) -> Fields:
    signatures = matcher.sets(texts)
    fields = {
        "fingerprint": _encode_base64(signatures),
        "n_signatures": signatures.sizes,
        "length_partition": matcher.partitions(signatures.sizes),
    }
    for name, version in zip(names, versions):
        version_signatures = matcher.sets(version)
        similarity, fields[f"matches_{name}"] = matcher.compare(
            signatures, version_signatures, pruned=pruned
        )
        fields[f"near_{name}"] = np.ma.masked_invalid(similarity)
        fields[f"{name}_fingerprint"] = _encode_base64(version_signatures)
    return fields


def _encode_base64(sets: RaggedSets) -> list[bytes]:
    as_bytes = (
        sets.values.astype(">u8").view(np.uint8).reshape(-1, 8)[:, -_SIGNATURE_BYTES:]
    )
    return [
        base64.b64encode(row.tobytes())
        for row in RaggedSets(as_bytes, sets.bounds).rows()
    ]


def group_by_fingerprint(docs: DataFrame, matcher: SpotSigs | None = None) -> DataFrame:
    """Group documents into connected components of matching fingerprints, with no false negatives.

    Returns one row per input row: its key, ``n_signatures``, the group's smallest ``doc_id`` as
    ``component_id``, and ``is_first``. Unlike in :func:`with_fingerprints`, texts without words never match.
    """
    return cluster_by_similarity(docs, matcher or SpotSigs()).withColumnRenamed(
        "set_size", "n_signatures"
    )


def run_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the spot signature fingerprint of every document."""
    docs = with_fingerprints(read_corpus_table(spark, data_dir))
    return docs.select("doc_id", "fingerprint", "n_signatures", "length_partition")


def run_fingerprint_groups(
    spark: SparkSession, data_dir: str, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Assign every document to a near-duplicate group based on its body text."""
    groups = group_by_fingerprint(
        read_corpus_table(spark, data_dir), SpotSigs(threshold)
    )
    return groups.select(
        "doc_id", "n_signatures", "component_id", col("is_first").alias("kept")
    )
