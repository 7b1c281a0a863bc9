"""Whole-row upserts by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import max_by, struct


def upsert(
    target_df: DataFrame, changes_df: DataFrame, key: str, order: Sequence[str]
) -> DataFrame:
    """Upsert the latest change for each key, as determined by ``order``, into ``target_df``.

    ``outcome`` marks each row as ``inserted``, ``updated`` or ``unchanged``. Changes are deduplicated
    by aggregation, so a key with many updates is reduced map-side before the shuffle.
    """
    value_struct = struct(*[name for name in target_df.columns if name != key])
    latest_df = changes_df.groupBy(key).agg(
        max_by(value_struct, struct(*order)).alias("changed")
    )
    outcome = """CASE WHEN stored IS NULL THEN 'inserted'
                      WHEN changed IS NULL OR changed <=> stored THEN 'unchanged'
                      ELSE 'updated' END"""
    return (
        target_df.select(key, value_struct.alias("stored"))
        .join(latest_df, key, "full")
        .selectExpr(key, "coalesce(changed, stored) AS merged", f"{outcome} AS outcome")
        .select(key, "merged.*", "outcome")
    )
