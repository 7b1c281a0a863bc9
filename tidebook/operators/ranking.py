"""Dense ranking by descending measure: ties share a rank, ranks have no gaps, and nulls sort last."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    dense_rank,
    desc_nulls_last,
    lit,
    spark_partition_id,
    struct,
)

from tidebook.operators.joins import SMALL_TABLE_BYTES, lookup_join
from tidebook.operators.ordered import with_running_totals
from tidebook.storage.scratch import materialize
from tidebook.validation import require_positive

_SPLIT_COL = "_piece"


def _filter_top_ranks(
    df: DataFrame, keys: Sequence[str], measure: str, ranks: int, rank_col: str
) -> DataFrame:
    """Keep each group's top ranks. Spark also filters before the shuffle, so map tasks send only their top rows."""
    rank_window = Window.partitionBy(*keys).orderBy(desc_nulls_last(measure))
    return df.withColumn(rank_col, dense_rank().over(rank_window)).filter(
        col(rank_col) <= ranks
    )


def get_top_ranked(
    df: DataFrame,
    keys: Sequence[str],
    measure: str,
    ranks: int,
    rank_col: str = "user_rank",
) -> DataFrame:
    """Return the rows with one of their group's top ``ranks`` distinct values, along with their rank.

    Candidates are first selected within each input partition. Only their distinct values are ranked
    in a single task, so neither a large group nor a large number of ties ends up in one partition.
    """
    require_positive(ranks=ranks)
    tagged_df = df.withColumn(_SPLIT_COL, spark_partition_id())
    candidates_df = materialize(
        _filter_top_ranks(
            tagged_df, [*keys, _SPLIT_COL], measure, ranks, rank_col
        ).drop(_SPLIT_COL, rank_col)
    )
    top_values_df = _filter_top_ranks(
        candidates_df.select(*keys, measure).distinct(), keys, measure, ranks, rank_col
    )
    join_key = struct(*keys, measure).alias("level")
    keyed_df = candidates_df.select("*", join_key)
    rank_lookup = top_values_df.select(join_key, rank_col)
    return lookup_join(
        keyed_df, rank_lookup, "level", allowance=SMALL_TABLE_BYTES
    ).drop("level")


def rank_distinct_values(
    df: DataFrame, keys: Sequence[str], measure: str, rank_col: str = "user_rank"
) -> DataFrame:
    """Rank the distinct values of each group, in range-partitioned blocks rather than in a single task.

    The keys and the value are returned as one struct, ``level``, which serves as a null-safe join key.
    """
    distinct_df = df.select(*keys, measure).distinct()
    ranked_df = with_running_totals(
        distinct_df, keys, [desc_nulls_last(measure)], {rank_col: lit(1)}
    )
    return ranked_df.select(struct(*keys, measure).alias("level"), rank_col)


def with_dense_rank(
    df: DataFrame, keys: Sequence[str], measure: str, rank_col: str = "user_rank"
) -> DataFrame:
    """Add each row's dense rank within its group, with no limit on ranks or ties. ``df`` is read twice."""
    ranks = materialize(rank_distinct_values(df, keys, measure, rank_col))
    return lookup_join(
        df.withColumn("level", struct(*keys, measure)), ranks, "level"
    ).drop("level")
