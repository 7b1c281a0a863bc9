"""Shared utilities for the NumPy models: sampling, flat parameter vectors, optimizers and distributed averaging."""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

DELTA_SCHEMA = "index long, change double"
BLOCK_DELTA_SCHEMA = "block long, weight double, change binary"

_BLOCK_SIZE = 8192

Shapes = Sequence[tuple[int, ...]]


def bounded_sample(df: DataFrame, limit: int, *keys: str) -> DataFrame:
    """Return the ``limit`` rows with the smallest hash of their unique ``keys``, ordered by that hash.

    Prefilters on a loose hash threshold, as every partition would otherwise send ``limit`` rows to one task.
    """
    key_hash = xxhash64(*keys)
    fraction = (2 * limit + 100) / max(df.count(), 1)
    return (
        df.filter(key_hash <= (fraction - 0.5) * 2.0**64).orderBy(key_hash).limit(limit)
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def unflatten_parameters(parameters: np.ndarray, shapes: Shapes) -> list[np.ndarray]:
    """Split a flat parameter vector into views with the given shapes."""
    end_offsets = np.cumsum([math.prod(shape) for shape in shapes])
    return [
        chunk.reshape(shape)
        for chunk, shape in zip(np.split(parameters, end_offsets[:-1]), shapes)
    ]


def flatten(*arrays: np.ndarray) -> np.ndarray:
    """Concatenate arrays into a flat float32 vector, the inverse of :func:`unflatten_parameters`."""
    return np.concatenate([array.ravel() for array in arrays], dtype=np.float32)


def embedding_gradient(
    table: np.ndarray, indices: np.ndarray, gradients: np.ndarray
) -> np.ndarray:
    """Return the flattened gradient of ``table``, given the gradient of ``table[indices]``."""
    table_gradient = np.zeros(table.size, gradients.dtype)
    np.add.at(
        table_gradient,
        (indices.reshape(-1, 1) * table.shape[1] + np.arange(table.shape[1])).ravel(),
        gradients.ravel(),
    )
    return table_gradient


class Adam:
    """The Adam optimizer (Kingma and Ba, 2015), which updates the given parameters in place."""

    def __init__(self, parameters: np.ndarray, learning_rate: float) -> None:
        self.rate = learning_rate
        self._parameters = parameters
        self._mean = np.zeros_like(parameters)
        self._square = np.zeros_like(parameters)
        self._steps = 0

    def step(self, gradient: np.ndarray) -> None:
        """Apply one gradient descent update."""
        self._steps += 1
        # The offset keeps the moments of zero-gradient parameters from decaying into slow subnormal floats.
        gradient = gradient + np.float32(1e-15)
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.001 * (gradient * gradient - self._square)
        step_size = (
            self.rate * math.sqrt(1 - 0.999**self._steps) / (1 - 0.9**self._steps)
        )
        self._parameters -= step_size * self._mean / (np.sqrt(self._square) + 1e-8)


class RowAdagrad:
    """Row-wise Adagrad. Applies sparse in-place updates to a float32 table with an even number of columns."""

    def __init__(self, table: np.ndarray, learning_rate: float) -> None:
        self._table, self._rate = table, learning_rate
        self._squares = np.ones(len(table), table.dtype)

    def step(
        self, indices: np.ndarray, vectors: np.ndarray, factors: np.ndarray | float = 1
    ) -> None:
        """Apply one update, where the gradient of ``table[indices[..., i]]`` is ``factors[..., i] * vectors[i]``."""
        np.add.at(
            self._squares,
            indices.ravel(),
            (factors * factors * np.einsum("rw,rw->r", vectors, vectors)).ravel(),
        )
        updates = np.einsum(
            "...r,rw->...rw",
            -self._rate * factors / np.sqrt(self._squares[indices]),
            vectors,
        )
        # Scatter-add cost is per element, so each pair of floats is added as one complex number.
        complex_view = self._table.view(np.complex64)
        flat_indices = indices.reshape(-1, 1) * complex_view.shape[1] + np.arange(
            complex_view.shape[1]
        )
        np.add.at(
            complex_view.reshape(-1),
            flat_indices.ravel(),
            updates.ravel().view(np.complex64),
        )


def encode_sparse_delta(delta: np.ndarray, weight: float) -> pa.RecordBatch:
    """Encode one task's delta as sparse rows for :func:`average_sparse_deltas`, with the weight at the last index."""
    weighted = np.append(delta.ravel().astype(np.float64), 1) * weight
    nonzero_indices = np.flatnonzero(weighted)
    return pa.record_batch(
        {"index": nonzero_indices, "change": weighted[nonzero_indices]}
    )


def average_sparse_deltas(deltas: DataFrame, size: int) -> np.ndarray:
    """Return the weighted mean of all tasks' deltas. They are summed in Spark, so only one vector is collected."""
    sums = deltas.groupBy("index").agg(F.sum("change").alias("change")).toArrow()
    total = np.zeros(size + 1)
    total[sums["index"].to_numpy()] = sums["change"].to_numpy()
    return total[:-1] / (total[-1] or 1)


def encode_block_delta(delta: np.ndarray, weight: float) -> pa.RecordBatch:
    """Encode one task's large, mostly dense delta as half-precision blocks for :func:`average_block_deltas`."""
    blocks = [
        chunk.tobytes()
        for chunk in np.split(
            delta.astype(np.float16), range(_BLOCK_SIZE, len(delta), _BLOCK_SIZE)
        )
    ]
    return pa.record_batch(
        {
            "block": np.arange(len(blocks)),
            "weight": [float(weight)] * len(blocks),
            "change": blocks,
        }
    )


def average_block_deltas(deltas: DataFrame, size: int) -> np.ndarray:
    """Like :func:`average_sparse_deltas`, but for rows produced by :func:`encode_block_delta`."""

    def average_block(block: pa.Table) -> pa.Table:
        weights = block["weight"].to_numpy()
        task_deltas = np.stack(
            [
                np.frombuffer(buffer, np.float16)
                for buffer in block["change"].to_pylist()
            ]
        )
        mean = (weights @ task_deltas / (weights.sum() or 1)).astype(np.float32)
        return pa.table({"block": block["block"][:1], "change": [mean.tobytes()]})

    mean_delta = np.zeros(size, np.float32)
    for block_id, delta_bytes in (
        deltas.groupBy("block")
        .applyInArrow(average_block, "block long, change binary")
        .collect()
    ):
        mean_delta[block_id * _BLOCK_SIZE : (block_id + 1) * _BLOCK_SIZE] = (
            np.frombuffer(delta_bytes, np.float32)
        )
    return mean_delta
