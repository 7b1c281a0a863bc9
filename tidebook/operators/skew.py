"""Detection of hot keys, which have too many rows for one task."""

import math
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, count, desc, xxhash64

from tidebook.storage.scratch import materialize

HOT_KEY_ROWS_CONF = "spark.tidebook.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 50_000
_SAMPLED_ROWS_AT_THRESHOLD = 100
# Splits are hash-partitioned, so several per partition are needed to balance the load.
_SPLITS_PER_PARTITION = 8


def key_hash(keys: Sequence[Column | str]) -> Column:
    """Return the hash that identifies a hot key. A collision only causes a regular key to be treated as hot."""
    return xxhash64(*keys)


def detect_hot_keys(
    df: DataFrame, keys: Sequence[str], max_rows_per_key: float = math.inf
) -> dict[int, int]:
    """Map the hash of each hot key to the number of splits for its rows.

    A key is hot at about ``spark.tidebook.hotKeyRows`` rows or more, estimated from a sample of the key
    columns. At most one key per shuffle partition is returned, largest first; any other key has fewer
    rows than an average task. The output only affects the query plan and never changes a query result.
    Pass ``max_rows_per_key`` to use a lower threshold than the configured one.
    """
    max_splits = _SPLITS_PER_PARTITION * _get_shuffle_partitions(df)
    hot_keys = _collect_hot_keys(
        df.select(key_hash(keys).alias("hash")), max_rows_per_key
    )
    return {key.hash: min(math.ceil(key.load) + 1, max_splits) for key in hot_keys}


def split_hot_rows(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into regular rows and hot-key rows (``None`` if there are none). Keys must be plain columns.

    Hot rows are filtered by key value, which lets the scan skip data, and are materialized
    because every consumer makes several passes over them.
    """
    hot_keys = _collect_hot_keys(df.select(*keys))
    if not hot_keys:
        return df, None
    predicates = [
        reduce(operator.and_, [col(key).eqNullSafe(row[key]) for key in keys])
        for row in hot_keys
    ]
    while len(predicates) > 1:
        predicates = [
            reduce(operator.or_, predicates[i : i + 2])
            for i in range(0, len(predicates), 2)
        ]
    return df.filter(~predicates[0]), materialize(df.filter(predicates[0]))


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _collect_hot_keys(
    keys_df: DataFrame, max_rows_per_key: float = math.inf
) -> list[Row]:
    """Collect the hot keys, each with ``load``, its estimated row count as a multiple of the threshold."""
    threshold = min(
        int(
            keys_df.sparkSession.conf.get(HOT_KEY_ROWS_CONF, str(_DEFAULT_HOT_KEY_ROWS))
        ),
        max_rows_per_key,
    )
    fraction = min(1.0, _SAMPLED_ROWS_AT_THRESHOLD / threshold)
    return (
        keys_df.sample(fraction=fraction, seed=0)
        .groupBy(*keys_df.columns)
        .agg((count("*") / (fraction * threshold)).alias("load"))
        .filter("load >= 1")
        .orderBy(desc("load"))
        .take(_get_shuffle_partitions(keys_df))
    )
