"""Splitting ledger rows into training and test sets, and into load batches."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from tidebook.functions.dates import utc_midnight

TRAIN, TEST = "train", "test"


def assign_holdout_split(random_value: Column, weights: Sequence[float]) -> Column:
    """Map a random value in [0, 1) to ``train`` or ``test``, in proportion to the two weights."""
    if len(weights) != 2 or min(weights) < 0 or sum(weights) <= 0:
        raise ValueError(
            f"expected two non-negative weights that are not both 0, got {weights}"
        )
    return when(random_value < weights[0] / sum(weights), TRAIN).otherwise(TEST)


def split_load_batches(
    ledger: DataFrame, cutoffs: Sequence[date]
) -> dict[int, DataFrame]:
    """Split the ledger into load batches, numbered from 1.

    A new batch starts at midnight UTC on each cutoff. Rows with a null ``loaded_at`` go in the first batch.
    """
    if list(cutoffs) != sorted(set(cutoffs)):
        raise ValueError("load cutoffs must be strictly ascending")
    loaded_at = col("loaded_at")
    start_filters = [lit(True), *[loaded_at >= utc_midnight(day) for day in cutoffs]]
    end_filters = [
        *[loaded_at.isNull() | (loaded_at < utc_midnight(day)) for day in cutoffs],
        lit(True),
    ]
    return {
        n: ledger.filter(start & end)
        for n, (start, end) in enumerate(zip(start_filters, end_filters), 1)
    }
