"""Represent texts as sets of hashes, and match sets by exact Jaccard similarity within a single task."""

import math
from abc import ABC, abstractmethod
from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple, TypeVar

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tidebook.llm.arrays import (
    lengths_to_bounds,
    from_list_array,
    concat_ranges,
    row_sums,
    bounds_to_row_indices,
    is_run_start,
)
from tidebook.validation import require_fraction

Counts = TypeVar("Counts", np.ndarray, Column)

_ELEMENTS_PER_PARTITION = 2_000_000


class RaggedSets(NamedTuple):
    """A ragged array with one sorted set per row."""

    values: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The number of elements in each set."""
        return np.diff(self.bounds)

    def rows(self) -> list[np.ndarray]:
        """Return each set as a separate array."""
        return np.split(self.values, self.bounds[1:])[:-1]


def deduplicate_per_row(values: np.ndarray, bounds: np.ndarray) -> RaggedSets:
    """Return the distinct values of each row. Each row of ``values`` is sorted in place."""
    for row in RaggedSets(values, bounds).rows():
        row.sort()
    is_first = is_run_start(values, bounds_to_row_indices(bounds))
    return RaggedSets(values[is_first], lengths_to_bounds(row_sums(is_first, bounds)))


def count_exclusive_elements(sets: DataFrame) -> DataFrame:
    """Count, as ``n_private``, the ``elements`` found only in each ``node``. Nodes with none are omitted.

    Most elements occur once, so map-side aggregation over a whole task would need a huge hash table and save
    little. Frequent elements are pre-aggregated per batch instead, and the number of partitions scales with
    the sum of ``set_size``.
    """
    n_elements = sets.agg(F.sum("set_size")).first()[0] or 0
    n_cores = sets.sparkSession.sparkContext.defaultParallelism
    return (
        sets.select("node", "elements")
        .mapInArrow(_deduplicate_batches, "element long, node long, n_sets long")
        .repartition(
            max(math.ceil(n_elements / _ELEMENTS_PER_PARTITION), n_cores), "element"
        )
        .groupBy("element")
        .agg(F.min("node").alias("node"), F.sum("n_sets").alias("n_sets"))
        .where("n_sets = 1")
        .groupBy("node")
        .agg(count("*").alias("n_private"))
    )


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values, bounds = from_list_array(batch["elements"])
        codes, uniques = pd.factorize(values)
        node_ids = np.empty(len(uniques), np.int64)
        node_ids[codes] = batch["node"].to_numpy()[bounds_to_row_indices(bounds)]
        yield pa.record_batch(
            {"element": uniques, "node": node_ids, "n_sets": np.bincount(codes)}
        )


class Matcher(ABC):
    """Base class for converting texts to sets and generating candidate pairs for a Jaccard threshold."""

    def __init__(self, threshold: float) -> None:
        require_fraction(threshold=threshold)
        self.threshold = Fraction(threshold).limit_denominator(10**6)

    def reaches(self, intersection_size: Counts, union_size: Counts) -> Counts:
        """Return whether the Jaccard similarity meets the threshold, using exact arithmetic."""
        return (
            intersection_size * self.threshold.denominator
            >= union_size * self.threshold.numerator
        )

    @abstractmethod
    def sets(self, texts: pa.Array) -> RaggedSets:
        """Convert each text to a set of unsigned 64-bit hashes."""

    @abstractmethod
    def sketch(self, sets: RaggedSets) -> tuple[pa.ListArray, np.ndarray]:
        """Return each set's buckets and a matrix of signature words. Similar sets share a bucket."""

    def prune(self, nodes: DataFrame) -> DataFrame:
        """Given the sketches of all distinct sets, drop the nodes and ``buckets`` that no match depends on.

        The result may include ``elements``, which avoids reading the texts again.
        """
        return nodes

    def may_reach(
        self, signature: np.ndarray, candidate_signatures: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the candidate signatures that are close enough to need an exact comparison."""
        return np.ones(len(candidate_signatures), bool)


class _OverlapCounter:
    """Counts how many values one row of a list column shares with other rows."""

    def __init__(self, lists: pa.ChunkedArray) -> None:
        values, self.bounds = from_list_array(lists)
        self.numbers, uniques = pd.factorize(values)
        self.sizes = np.diff(self.bounds)
        self._marks = np.zeros(len(uniques), bool)

    def between(self, row: int, other_rows: np.ndarray) -> np.ndarray:
        row_codes = self.numbers[self.bounds[row] : self.bounds[row + 1]]
        self._marks[row_codes] = True
        is_shared = self._marks[
            self.numbers[concat_ranges(self.bounds[other_rows], self.sizes[other_rows])]
        ]
        self._marks[row_codes] = False
        return row_sums(is_shared, lengths_to_bounds(self.sizes[other_rows]))


def find_connected_components(matcher: Matcher, tile: pa.Table) -> np.ndarray:
    """Return, for each row, the ``label`` of the highest-ranked row in its connected component.

    Rows with the same label start out connected, and connected rows are never compared. Other pairs must
    pass a size filter, share a bucket and have close signatures before their ``elements`` are compared.
    Rows are ranked by descending ``precedence`` and then by how common their elements are, so a cluster of
    near-duplicates merges around its original in a single pass.
    """
    element_overlap = _OverlapCounter(tile["elements"])
    bucket_overlap = _OverlapCounter(tile["buckets"])
    signatures = (
        from_list_array(tile["signature"])[0].view(np.uint64).reshape(len(tile), -1)
    )
    labels = tile["label"].to_numpy()
    sizes = element_overlap.sizes
    centrality = row_sums(
        np.bincount(element_overlap.numbers)[element_overlap.numbers],
        element_overlap.bounds,
    ) / (sizes + sizes.mean())
    order = np.lexsort(
        [tile["node"].to_numpy(), -centrality, -tile["precedence"].to_numpy()]
    )

    components = np.empty(len(tile), np.int64)
    components[order], component_labels = pd.factorize(labels[order])
    for n_visited, row in enumerate(order, 1):
        candidates = order[n_visited:][components[order[n_visited:]] != components[row]]
        candidates = candidates[
            matcher.reaches(
                np.minimum(sizes[candidates], sizes[row]),
                np.maximum(sizes[candidates], sizes[row]),
            )
        ]
        if not len(candidates):
            continue
        candidates = candidates[bucket_overlap.between(row, candidates) > 0]
        candidates = candidates[
            matcher.may_reach(signatures[row], signatures[candidates])
        ]
        overlaps = element_overlap.between(row, candidates)
        to_merge = components[
            np.append(
                candidates[
                    matcher.reaches(overlaps, sizes[row] + sizes[candidates] - overlaps)
                ],
                row,
            )
        ]
        components[np.isin(components, to_merge)] = to_merge.min()
    return component_labels[components]
