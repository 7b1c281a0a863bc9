"""A character-level convolutional network that classifies a string given its surrounding context.

Each input row has three regions: the left context, a chunk of the string, and the right context.
A single convolution runs over the row, and its output is pooled separately for each region.
"""

from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tidebook.llm.arrays import lengths_to_bounds, row_sums, bounds_to_row_indices
from tidebook.llm.learning import (
    Adam,
    embedding_gradient,
    flatten,
    unflatten_parameters,
    sigmoid,
)

BEFORE, PIECE, AFTER = 32, 48, 16

StringWithContext = tuple[str, str, str]

_INPUT_LENGTH = BEFORE + PIECE + AFTER
_KERNEL = 5
_EMBEDDING = 12
_FILTERS = 48
_HIDDEN = 32
_N_OUTPUTS = _INPUT_LENGTH - _KERNEL + 1
_CHUNK_SLICE = slice(BEFORE - _KERNEL // 2, BEFORE + PIECE - _KERNEL // 2)
_POOLING_REGIONS = (
    slice(0, _CHUNK_SLICE.start),
    _CHUNK_SLICE,
    slice(_CHUNK_SLICE.stop, _N_OUTPUTS),
)
_POOLED_SIZE = (len(_POOLING_REGIONS) + 1) * _FILTERS
_PARAMETER_SHAPES = [
    (256, _EMBEDDING),
    (_KERNEL * _EMBEDDING, _FILTERS),
    (_FILTERS,),
    (_POOLED_SIZE, _HIDDEN),
    (_HIDDEN,),
    (_HIDDEN,),
    (1,),
]
_BATCH_SIZE = 64
_LEARNING_RATE = 0.005


def encode(strings: Sequence[StringWithContext]) -> tuple[np.ndarray, np.ndarray]:
    """Encode ``(before, string, after)`` triples, returning the input rows and each triple's row bounds.

    A long string is split across several rows instead of being truncated. Its last chunk may overlap the previous one.
    """
    rows, chunk_counts = [], []
    for before, string, after in strings:
        last_start = max(len(string) - PIECE, 0)
        chunks = [
            string[start : start + PIECE].ljust(PIECE, "\0")
            for start in [*range(0, last_start, PIECE), last_start]
        ]
        rows += [
            before[-BEFORE:].rjust(BEFORE, "\0")
            + chunk
            + after[:AFTER].ljust(AFTER, "\0")
            for chunk in chunks
        ]
        chunk_counts.append(len(chunks))
    # Non-ASCII characters share one code. Chunk codes are offset by 128 to distinguish them from the context.
    codes = (
        np.frombuffer("".join(rows).encode("utf-32-le"), "<u4")
        .clip(max=127)
        .astype(np.uint8)
        .reshape(-1, _INPUT_LENGTH)
    )
    codes[:, BEFORE : BEFORE + PIECE] += 128
    return codes, lengths_to_bounds(np.array(chunk_counts, np.int64))


def predict_logits(
    parameters: np.ndarray, strings: Sequence[StringWithContext]
) -> np.ndarray:
    """Return an uncalibrated logit for each string, averaged over its chunks."""
    codes, bounds = encode(strings)
    batch_logits = [
        _forward(parameters, codes[start : start + _BATCH_SIZE])[-1]
        for start in range(0, len(codes), _BATCH_SIZE)
    ]
    return row_sums(np.concatenate([[], *batch_logits]), bounds, np.float64) / np.diff(
        bounds
    )


def train(
    strings: Sequence[StringWithContext], labels: np.ndarray, epochs: int, seed: int
) -> np.ndarray:
    """Train the network on labelled strings by minimising logistic loss, and return its parameters."""
    rng = np.random.default_rng(seed)
    codes, bounds = encode(strings)
    targets = labels[bounds_to_row_indices(bounds)].astype(np.float32)
    parameters = initial(rng)
    optimizer = Adam(parameters, _LEARNING_RATE)
    for epoch in range(epochs):
        optimizer.rate = _LEARNING_RATE * (1 - epoch / epochs)
        order = rng.permutation(len(codes))
        for batch in np.split(order, range(_BATCH_SIZE, len(order), _BATCH_SIZE)):
            optimizer.step(gradient(parameters, codes[batch], targets[batch]))
    return parameters


def initial(rng: np.random.Generator) -> np.ndarray:
    """Initialise parameters randomly. Embeddings start out similar within digits, lowercase and uppercase letters."""
    (
        embedding_shape,
        filter_shape,
        filter_bias_shape,
        dense_shape,
        dense_bias_shape,
        output_shape,
        output_bias_shape,
    ) = _PARAMETER_SHAPES
    characters = [chr(code % 128) for code in range(embedding_shape[0])]
    char_classes = np.array(
        [(char.isdigit(), char.islower(), char.isupper()) for char in characters]
    )
    return flatten(
        rng.normal(0, 0.3, embedding_shape)
        + char_classes @ rng.normal(0, 0.5, (3, _EMBEDDING)),
        rng.normal(0, np.sqrt(2 / filter_shape[0]), filter_shape),
        np.zeros(filter_bias_shape),
        rng.normal(0, np.sqrt(1 / dense_shape[0]), dense_shape),
        np.zeros(dense_bias_shape),
        rng.normal(0, np.sqrt(1 / output_shape[0]), output_shape),
        np.zeros(output_bias_shape),
    )


def gradient(
    parameters: np.ndarray, codes: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Compute the gradient of the mean logistic loss over a batch of input rows."""
    embeddings, filters, _, dense, _, output, _ = unflatten_parameters(
        parameters, _PARAMETER_SHAPES
    )
    windows, convolved, pooled, hidden, logits = _forward(parameters, codes)
    grad_logits = (sigmoid(logits) - targets) / len(targets)
    grad_hidden = grad_logits[:, None] * output * (hidden > 0)
    *grad_max_pools, grad_mean_pool = np.split(
        (grad_hidden @ dense.T)[:, None, :], len(_POOLING_REGIONS) + 1, axis=2
    )

    grad_convolved = np.zeros_like(convolved)
    for region, grad_max_pool in zip(_POOLING_REGIONS, grad_max_pools):
        np.put_along_axis(
            grad_convolved[:, region],
            convolved[:, region].argmax(axis=1, keepdims=True),
            grad_max_pool,
            axis=1,
        )
    grad_convolved[:, _CHUNK_SLICE] += grad_mean_pool / PIECE
    grad_convolved = (grad_convolved * (convolved > 0)).reshape(-1, _FILTERS)

    grad_windows = (grad_convolved @ filters.T).reshape(
        len(codes), _N_OUTPUTS, _KERNEL, _EMBEDDING
    )
    grad_embedded = np.zeros((*codes.shape, _EMBEDDING), grad_windows.dtype)
    for offset in range(_KERNEL):
        grad_embedded[:, offset : offset + _N_OUTPUTS] += grad_windows[:, :, offset]
    return flatten(
        embedding_gradient(embeddings, codes.astype(np.int64), grad_embedded),
        windows.T @ grad_convolved,
        grad_convolved.sum(axis=0),
        pooled.T @ grad_hidden,
        grad_hidden.sum(axis=0),
        hidden.T @ grad_logits,
        grad_logits.sum(keepdims=True),
    )


def _forward(parameters: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, ...]:
    embeddings, filters, filter_bias, dense, dense_bias, output, output_bias = (
        unflatten_parameters(parameters, _PARAMETER_SHAPES)
    )
    windows = embeddings.take(
        sliding_window_view(codes, _KERNEL, axis=1), axis=0
    ).reshape(-1, len(filters))
    convolved = np.maximum(windows @ filters + filter_bias, 0).reshape(
        len(codes), _N_OUTPUTS, _FILTERS
    )
    pooled = np.hstack(
        [
            *[convolved[:, region].max(axis=1) for region in _POOLING_REGIONS],
            convolved[:, _CHUNK_SLICE].mean(axis=1),
        ]
    )
    hidden = np.maximum(pooled @ dense + dense_bias, 0)
    return windows, convolved, pooled, hidden, hidden @ output + output_bias
