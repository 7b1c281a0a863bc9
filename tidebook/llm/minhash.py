"""Near-duplicate detection with b-bit MinHash (Li and Koenig, "b-Bit minwise hashing", 2010).

LSH banding on the full MinHash values generates candidate pairs. After that, only the low bits of
each value are kept, packed into a signature of a few 64-bit words. Comparing two signatures bitwise
estimates their similarity, and candidates that pass this filter are verified on their full shingle sets.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tidebook.llm.arrays import (
    lengths_to_bounds,
    combine_hashes,
    concat_ranges,
    mix64,
    hash_spans,
    to_list_array,
)
from tidebook.llm.documents import read_corpus_table, materialize_and_clean_up
from tidebook.llm.linking import keep_first_per_group, cluster_by_similarity
from tidebook.llm.sets import Matcher, RaggedSets, deduplicate_per_row
from tidebook.llm.words import split_words
from tidebook.validation import require_positive, require_fraction

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD = 0.8

_MIN_NUM_HASHES = 256
_WORD_BITS = 64


class BitMinHash(Matcher):
    """Match texts by the Jaccard similarity of their word shingle sets.

    Texts are split on ASCII whitespace, and A-Z is lowercased. A text shorter than the shingle size
    yields a single shingle of all its words, and a text with no words yields none.

    The number of bands and the estimate cutoff are both derived from ``miss_chance``, the maximum
    false negative rate of each of the two stages for a pair exactly at the threshold. The rate is far
    lower for more similar pairs.
    """

    def __init__(
        self,
        threshold: float = SIMILARITY_THRESHOLD,
        shingle_words: int = SHINGLE_WORDS,
        bits: int = 2,
        band_rows: int = 6,
        miss_chance: float = 1e-7,
    ) -> None:
        super().__init__(threshold)
        require_positive(shingle_words=shingle_words, band_rows=band_rows)
        require_fraction(miss_chance=miss_chance)
        if bits not in (1, 2, 4, 8):
            raise ValueError(f"bits must be 1, 2, 4 or 8, got {bits}")
        self.shingle_words = shingle_words
        self.bits = bits
        self.band_rows = band_rows
        band_miss_prob = max(1 - threshold**band_rows, miss_chance / 2)
        self.n_bands = max(1, math.ceil(math.log(miss_chance, band_miss_prob)))
        self.n_minima = _WORD_BITS * math.ceil(
            max(_MIN_NUM_HASHES, self.n_bands * band_rows) / _WORD_BITS
        )
        self.least_estimate = self._corrected(
            self._fewest_agreements(threshold, miss_chance)
        )

    def sets(self, texts: pa.Array) -> RaggedSets:
        """Return the distinct shingle hashes of each text."""
        words = split_words(texts, lower=True)
        widths = np.minimum(words.counts, self.shingle_words)
        n_shingles = np.where(widths > 0, words.counts - widths + 1, 0)
        starts = concat_ranges(words.bounds[:-1], n_shingles)
        shingles = hash_spans(
            words.hashes(), starts, starts + np.repeat(widths, n_shingles)
        )
        return deduplicate_per_row(shingles, lengths_to_bounds(n_shingles))

    def sketch(self, sets: RaggedSets) -> tuple[pa.ListArray, np.ndarray]:
        """Return each set's LSH buckets (one per band) and its packed b-bit signature."""
        minhashes = self._minima(sets)
        n_sets = len(minhashes)
        bands = minhashes[:, : self.n_bands * self.band_rows].reshape(
            n_sets, self.n_bands, self.band_rows
        )
        buckets = to_list_array(
            bands.sum(axis=2).view(np.int64).ravel(),
            np.arange(n_sets + 1) * self.n_bands,
        )
        # Pack by bit plane (bit 0 of every hash, then bit 1, ...) so signatures compare 64 bits at a time.
        bit_planes = [
            np.packbits(minhashes.astype(np.uint8) >> bit & 1, axis=1)
            for bit in range(self.bits)
        ]
        return buckets, np.ascontiguousarray(np.hstack(bit_planes)).view(np.uint64)

    def estimate(self, signature: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Return an unbiased estimate of the Jaccard similarity between ``signature`` and each of ``others``."""
        bit_planes = (signature ^ others).reshape(
            len(others), self.bits, self.n_minima // _WORD_BITS
        )
        n_mismatches = np.bitwise_count(np.bitwise_or.reduce(bit_planes, axis=1)).sum(
            axis=1, dtype=np.int64
        )
        return self._corrected(self.n_minima - n_mismatches)

    def may_reach(self, signature: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Return a mask of the pairs whose estimate is consistent with a similarity at or above the threshold."""
        return self.estimate(signature, others) >= self.least_estimate

    def _minima(self, sets: RaggedSets) -> np.ndarray:
        """Compute each set's MinHash value per permutation, rehashed so that all bits are uniformly distributed."""
        permutations = np.arange(1, self.n_minima + 1)
        multipliers = mix64(permutations).astype(np.uint32) | 1
        values = sets.values.astype(np.uint32)
        non_empty = sets.sizes > 0
        starts = sets.bounds[:-1][non_empty]
        permuted = np.empty_like(values)
        minhashes = np.zeros((len(non_empty), self.n_minima), np.uint64)
        minhashes[non_empty] = np.column_stack(
            [
                np.minimum.reduceat(np.multiply(values, factor, out=permuted), starts)
                for factor in multipliers
            ]
        )
        return combine_hashes(minhashes, permutations)

    def _corrected(self, n_matches: np.ndarray | int) -> np.ndarray | float:
        """Convert a match count to a similarity estimate, correcting for random collisions in the low bits."""
        collision_prob = 2.0**-self.bits
        return (n_matches / self.n_minima - collision_prob) / (1 - collision_prob)

    def _fewest_agreements(self, similarity: float, miss_chance: float) -> int:
        """Return the ``miss_chance`` quantile of the binomial match count for a pair with the given similarity."""
        match_prob = similarity + (1 - similarity) * 2.0**-self.bits
        n = self.n_minima
        if match_prob == 1:
            return n
        k = np.arange(n + 1)
        log_binom_coeffs = np.append(0, np.log((n - k[:-1]) / k[1:]).cumsum())
        pmf = np.exp(
            log_binom_coeffs
            + k * math.log(match_prob)
            + (n - k) * math.log(1 - match_prob)
        )
        return min(n, int(pmf.cumsum().searchsorted(miss_chance)))


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Cluster documents into connected components of pairs with Jaccard similarity of at least ``threshold``.

    Returns one row per input row: its key, ``n_shingles``, the cluster's smallest ``doc_id`` as
    ``component_id``, and ``is_first``, which flags the cluster's representative document.

    Null, empty and blank texts each form a singleton cluster. Duplicate rows share a cluster. Null
    ids sort last, and a cluster with only null ids has a null ``component_id``. Long texts are not
    truncated, other columns are ignored, and empty input produces empty output.
    """
    clusters = cluster_by_similarity(docs, BitMinHash(threshold, shingle_words))
    return clusters.withColumnRenamed("set_size", "n_shingles")


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Keep exactly one unmodified row from each cluster found by :func:`find_near_duplicates`."""
    clusters = materialize_and_clean_up(
        docs.sparkSession, lambda: find_near_duplicates(docs, threshold, shingle_words)
    )
    return keep_first_per_group(docs, clusters)


def run_near_duplicates(
    spark: SparkSession,
    data_dir: str,
    threshold: float = 0.85,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Assign every document to a near-duplicate cluster and flag the one to keep from each cluster."""
    clusters = find_near_duplicates(
        read_corpus_table(spark, data_dir), threshold, shingle_words
    )
    is_representative = col("doc_id").eqNullSafe(col("component_id"))
    return clusters.select(
        "doc_id", "n_shingles", "component_id", is_representative.alias("kept")
    )
