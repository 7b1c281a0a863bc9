"""Balanced sampling by the cube method (Deville and Tille, "Efficient balanced sampling", 2004).

Each unit has an inclusion probability, a document count and a word count. The *flight phase* is an
unbiased random walk that moves the probabilities towards 0 and 1 while preserving the expected
document and word totals. The *landing phase* rounds the few remaining probabilities.

The flight phase only needs three units at a time. Each stratum is therefore split into blocks that run
in separate tasks, and only undecided units are regrouped for the next round, so a large stratum never
has to fit in one task.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, pmod

from tidebook.storage.scratch import materialize

BLOCK_UNITS = 2048
LANDING_UNITS = 12

_EPSILON = 1e-9
# Word count error allowed above the best rounding's, as a fraction of the smallest undecided unit's word count.
_LANDING_TOLERANCE = 0.05


def balanced_sample(units: DataFrame, block_units: int = BLOCK_UNITS) -> DataFrame:
    """Draw a balanced sample and return the units with every ``probability`` resolved to 0 or 1.

    Each unit needs a ``stratum``, the stratum size ``n_units``, the balancing variables ``n_rows`` and
    ``n_words``, and a hash ``draw`` that is the only source of randomness. Other columns pass through.
    """
    if block_units < 2 * LANDING_UNITS:
        raise ValueError(
            f"block_units must be at least {2 * LANDING_UNITS}, got {block_units}"
        )
    is_decided = col("probability").isin(0, 1)
    units = units.withColumn("n_blocks", ceil(col("n_units") / block_units))
    decided_dfs = [units.filter(is_decided)]
    while not (undecided_df := units.filter(~is_decided)).isEmpty():
        blocks = undecided_df.groupBy("stratum", pmod("draw", "n_blocks"))
        units = materialize(
            blocks.applyInArrow(_sample_block, undecided_df.schema.toNullable())
        )
        decided_dfs.append(units.filter(is_decided))
        units = units.withColumn(
            "n_blocks", ceil(col("n_blocks") * LANDING_UNITS / block_units)
        )
    return reduce(DataFrame.unionByName, decided_dfs).drop("n_blocks")


def _sample_block(block: pa.Table) -> pa.Table:
    block = block.sort_by("draw")
    rng = np.random.default_rng(block["draw"].to_numpy().view(np.uint64).sum())
    totals = np.column_stack(
        [block["n_rows"].to_numpy(), block["n_words"].to_numpy()]
    ).astype(np.float64)
    probabilities = flight_phase(block["probability"].to_numpy(), totals, rng)
    if block["n_blocks"][0].as_py() == 1:
        probabilities = landing_phase(probabilities, totals, rng)
    return pa.table(
        {**dict(zip(block.column_names, block.columns)), "probability": probabilities}
    )


def _undecided_indices(probabilities: np.ndarray) -> np.ndarray:
    return np.flatnonzero((probabilities > 0) & (probabilities < 1))


def flight_phase(
    probabilities: np.ndarray, totals: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Resolve probabilities to 0 or 1 until at most ``LANDING_UNITS`` units are undecided.

    Preserves ``probabilities @ totals`` and the expected value of each probability. Each step updates
    many disjoint triples at once, moving each until one of its units reaches 0 or 1.
    """
    probabilities = probabilities.copy()
    while len(undecided := _undecided_indices(probabilities)) > LANDING_UNITS:
        n_triples = min(len(undecided) // 3, len(undecided) - LANDING_UNITS)
        triples = rng.permutation(undecided)[: 3 * n_triples].reshape(-1, 3)
        current = probabilities[triples]
        direction = _null_vectors(totals[triples])
        max_forward = _max_step_sizes(current, direction)
        max_backward = _max_step_sizes(current, -direction)
        step = np.where(
            rng.random(n_triples) * (max_forward + max_backward) < max_backward,
            max_forward,
            -max_backward,
        )
        updated = current + step[:, None] * direction
        probabilities[triples] = np.where(
            np.abs(updated - updated.round()) < _EPSILON,
            np.abs(updated.round()),
            updated,
        )
    return probabilities


def _null_vectors(totals: np.ndarray) -> np.ndarray:
    """Return, for each triple, a direction orthogonal to both its document counts and its word counts."""
    doc_counts = totals[:, :, 0]
    word_counts = totals[:, :, 1]
    directions = np.cross(doc_counts, word_counts)
    # With equal document lengths the two constraints are collinear, so shifting probability between two units suffices.
    is_collinear = ~directions.any(axis=1)
    directions[is_collinear] = np.cross(doc_counts[is_collinear], [0, 0, 1])
    return directions


def _max_step_sizes(probabilities: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Return the largest step each triple can take along its direction without leaving the unit cube."""
    distances = np.where(directions > 0, 1 - probabilities, probabilities)
    return 1 / (np.abs(directions) / distances).max(axis=1)


def landing_phase(
    probabilities: np.ndarray, totals: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Round the undecided units by enumerating all 0/1 assignments.

    Candidates are filtered by word count error and then by document count error, and one is sampled in
    proportion to its likelihood. For these few units, balance takes priority over exact inclusion probabilities.
    """
    undecided = _undecided_indices(probabilities)
    if not len(undecided):
        return probabilities
    current = probabilities[undecided]
    candidates = (
        np.arange(2 ** len(undecided))[:, None] >> np.arange(len(undecided)) & 1
    )
    document_error, word_error = np.abs((candidates - current) @ totals[undecided]).T
    within_tolerance = (
        word_error <= word_error.min() + _LANDING_TOLERANCE * totals[undecided, 1].min()
    )
    candidates = candidates[
        within_tolerance
        & (document_error < document_error[within_tolerance].min() + 1 - _EPSILON)
    ]
    likelihood = np.where(candidates, current, 1 - current).prod(axis=1)
    rounded = probabilities.copy()
    rounded[undecided] = rng.choice(candidates, p=likelihood / likelihood.sum())
    return rounded
