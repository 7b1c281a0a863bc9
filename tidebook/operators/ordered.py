"""Order-dependent operations on groups too large for one task.

A window function sorts each group in a single task. Here the rows are range-partitioned into
blocks instead. Each block runs its own window, and one summary row per block propagates
totals or last values to subsequent blocks.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lag,
    max_by,
    row_number,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from tidebook.operators.joins import lookup_join
from tidebook.operators.skew import split_hot_rows
from tidebook.storage.scratch import materialize

_BLOCK_COL = "_block"
_STEP_COL = "_step"


def sort_balanced(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Sort globally, allowing any number of tied rows to be spread over adjacent partitions.

    The input partition ID is the tiebreaker. It separates even exact duplicates, and is deterministic
    across task retries.
    """
    return (
        df.withColumn(_BLOCK_COL, spark_partition_id())
        .orderBy(*order, _BLOCK_COL)
        .drop(_BLOCK_COL)
    )


def _in_blocks(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Tag each row with its group and range partition. Materialized because range bounds vary between runs."""
    block_id = struct(*keys, spark_partition_id().alias("number"))
    return materialize(
        df.repartitionByRange(*keys, *order).withColumn(_BLOCK_COL, block_id)
    )


def _block_summary_window(keys: Sequence[str]) -> WindowSpec:
    """Return an ordered window over a group's block summaries, at most one row per shuffle partition."""
    return Window.partitionBy(*[f"{_BLOCK_COL}.{key}" for key in keys]).orderBy(
        f"{_BLOCK_COL}.number"
    )


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    totals: Mapping[str, Column],
) -> DataFrame:
    """Add running sums of non-null values per group. Rows must be unique on ``keys`` and ``order``."""
    blocks_df = _in_blocks(df, keys, order)
    preceding_blocks = _block_summary_window(keys).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = (
        blocks_df.groupBy(_BLOCK_COL)
        .agg(*[F.sum(value).alias(name) for name, value in totals.items()])
        .select(
            _BLOCK_COL,
            *[
                zeroifnull(F.sum(name).over(preceding_blocks)).alias(name)
                for name in totals
            ],
        )
    )
    running_window = (
        Window.partitionBy(_BLOCK_COL)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sums = {
        name: col(name) + F.sum(value).over(running_window)
        for name, value in totals.items()
    }
    return (
        blocks_df.join(offsets_df, _BLOCK_COL)
        .withColumns(running_sums)
        .drop(_BLOCK_COL)
    )


def with_previous_value(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``value_col`` from the group's previous row. Rows must be unique on ``keys`` and ``order``."""
    blocks_df = _in_blocks(df, keys, order)
    previous_block_df = (
        blocks_df.groupBy(_BLOCK_COL)
        .agg(max_by(value_col, struct(*order)).alias(output_col))
        .withColumn(output_col, lag(output_col).over(_block_summary_window(keys)))
    )
    block_window = Window.partitionBy(_BLOCK_COL).orderBy(*order)
    is_first_in_block = row_number().over(block_window) == 1
    previous_value = when(is_first_in_block, col(output_col)).otherwise(
        lag(value_col).over(block_window)
    )
    return (
        blocks_df.join(previous_block_df, _BLOCK_COL)
        .withColumn(output_col, previous_value)
        .drop(_BLOCK_COL)
    )


def with_running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the running sum of ``value_col`` per group; tied rows get the same sum. Values must not be null.

    Non-skewed groups take one shuffle and a window. Hot groups are pre-aggregated to one row per
    sort key, summed in blocks, and joined back to their original rows.
    """
    regular_df, hot_df = split_hot_rows(df, keys)
    result = regular_df.withColumn(
        output_col, F.sum(value_col).over(Window.partitionBy(*keys).orderBy(*order))
    )
    if hot_df is None:
        return result
    subtotals_df = hot_df.groupBy(*keys, *order).agg(F.sum(value_col).alias(value_col))
    join_key = struct(*keys, *order).alias(_STEP_COL)
    sums_df = materialize(
        with_running_totals(
            subtotals_df, keys, order, {output_col: col(value_col)}
        ).select(join_key, output_col)
    )
    return result.unionByName(
        lookup_join(hot_df.select("*", join_key), sums_df, _STEP_COL).drop(_STEP_COL)
    )
