"""Joins between a large, skewed table and a lookup table of unknown size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from tidebook.operators.skew import detect_hot_keys, key_hash
from tidebook.storage.scratch import materialize

# Broadcast allowance for tables that are tiny relative to the other join side. Fits on any executor.
SMALL_TABLE_BYTES = 32 * 2**20

# Spark's size estimates are based on file size; the data may expand by this factor in memory.
_COMPRESSION_RATIO = 8
_ROW_PRESERVING_JOINS = ("inner", "left", "left_semi", "left_anti")
_MAX_PUSHDOWN_KEYS = 1000
_SALT_COL = "_salt"
_WORD_BYTES = 8


def fits_broadcast(df: DataFrame, allowance: int = 0) -> bool:
    """Whether ``frame`` is within the session's ``autoBroadcastJoinThreshold`` or ``allowance`` bytes.

    Spark's estimate ignores filters and aggregation, so a frame it deems too large is measured.
    """
    if _is_estimated_small(df, allowance):
        return True
    row_overhead = _WORD_BYTES * (len(df.columns) + 1)
    row_bytes = octet_length(struct("*").cast("string")) + row_overhead
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= max(
        _get_broadcast_threshold(df), allowance
    )


def materialise_unless_small(lookup: DataFrame) -> DataFrame:
    """Materialize ``lookup`` unless estimated small, to avoid computing it for both the size check and the join."""
    return (
        lookup
        if _is_estimated_small(lookup, SMALL_TABLE_BYTES)
        else materialize(lookup)
    )


def _get_broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _is_estimated_small(df: DataFrame, allowance: int) -> bool:
    estimated_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return estimated_bytes <= max(
        _get_broadcast_threshold(df), allowance // _COMPRESSION_RATIO
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    allowance: int = 0,
    *,
    lookup_bytes: int | None = None,
    may_be_skewed: bool = True,
) -> DataFrame:
    """Join ``rows`` to a lookup table with few rows per key, without sending a hot key to a single task.

    A lookup that passes :func:`fits_broadcast` is broadcast and ``rows`` is not shuffled at all.
    Larger lookups use a salted join. Filter ``rows`` first: predicates are not pushed down past the salt.

    Measuring the lookup and detecting hot keys each take a pass. Skip the first with ``lookup_bytes``,
    an upper bound on the lookup's size, and the second with ``may_be_skewed=False``.
    """
    if how not in _ROW_PRESERVING_JOINS:
        raise ValueError(
            f"a lookup join is one of {_ROW_PRESERVING_JOINS}, not {how!r}"
        )
    keys = [on] if isinstance(on, str) else list(on)
    if lookup_bytes is None:
        can_broadcast = fits_broadcast(lookup, allowance)
    else:
        can_broadcast = lookup_bytes <= max(_get_broadcast_threshold(lookup), allowance)
    if can_broadcast:
        return rows.join(broadcast(lookup), keys, how)
    return (
        _salted_join(rows, lookup, keys, how)
        if may_be_skewed
        else rows.join(lookup, keys, how)
    )


def calendar_join(
    rows: DataFrame, daily_df: DataFrame, how: str, on: str = "report_date"
) -> DataFrame:
    """Join ``rows`` to a table with one row per day using :func:`lookup_join`.

    Such a table does not grow with the ledger, and a shuffle by date would make every key hot. It
    is therefore broadcast even if the session's threshold is lower, for up to centuries of daily rows.
    """
    return lookup_join(rows, daily_df, on, how, SMALL_TABLE_BYTES)


def filter_by_keys(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose integer ``key`` occurs in ``keys_df``.

    A small key set is pushed down to the scan as a filter, which skips non-matching files and row groups.
    """
    non_null_keys = keys_df.select(key).dropna()
    if len(key_rows := non_null_keys.take(_MAX_PUSHDOWN_KEYS + 1)) > _MAX_PUSHDOWN_KEYS:
        return rows.join(non_null_keys, key, "left_semi")
    return rows.filter(
        f"{key} IN ({', '.join(f'{value}L' for (value,) in key_rows)})"
        if key_rows
        else "FALSE"
    )


def _salted_join(
    rows: DataFrame, lookup: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Join with each hot key salted across several tasks, replicating only the hot keys' lookup rows.

    The salt is derived from the input partition ID. Unlike a row hash it also separates exact
    duplicates, and unlike a random number it is deterministic across task retries.
    """
    hot_keys = detect_hot_keys(rows, keys)
    if not hot_keys:
        return rows.join(lookup, keys, how)
    salt_counts_by_hash = expr(
        f"map({', '.join(f'{key}L, {n}' for key, n in hot_keys.items())})"
    )
    left_types = dict(rows.dtypes)

    def get_salt_count(df: DataFrame) -> Column:
        # Hashes depend on the data type, so both sides hash their keys using the left side's types.
        types = dict(df.dtypes)
        hash_col = key_hash(
            [
                k if types[k] == left_types[k] else col(k).try_cast(left_types[k])
                for k in keys
            ]
        )
        return when(hash_col.isin(*hot_keys), salt_counts_by_hash[hash_col]).otherwise(
            1
        )

    salted_df = rows.withColumn(
        _SALT_COL, pmod(spark_partition_id(), get_salt_count(rows))
    )
    replicated_lookup = lookup.withColumn(
        _SALT_COL, explode(sequence(lit(0), get_salt_count(lookup) - 1))
    )
    return salted_df.join(replicated_lookup, [*keys, _SALT_COL], how).drop(_SALT_COL)
