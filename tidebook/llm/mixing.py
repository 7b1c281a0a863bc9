"""Mix sources to target weights by repeating documents and drawing a balanced sample for the remainder."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    explode,
    floor,
    isnull,
    least,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)

from tidebook.llm.batches import Fields, make_text_udf
from tidebook.llm.cube import BLOCK_UNITS, balanced_sample
from tidebook.llm.documents import (
    DOC_KEY_COLUMNS,
    join_results,
    select_keyed_text,
    read_corpus_table,
)
from tidebook.llm.words import split_words
from tidebook.operators.joins import lookup_join
from tidebook.operators.ordered import with_running_totals
from tidebook.storage.scratch import materialize
from tidebook.validation import require_positive

Weights = Mapping[str | None, float] | Sequence[float]

WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3


def plan_mix(
    docs: DataFrame,
    weights: Weights = WEIGHTS,
    total_share: float = 1.0,
    max_repeats: int = MAX_REPEATS,
    seed: int = 0,
    block_units: int = BLOCK_UNITS,
) -> DataFrame:
    """Compute the ``copies`` of each row for a mix of ``total_share`` times the corpus word count.

    ``weights`` maps each ``source`` to its weight; unlisted sources have weight zero. A sequence is
    instead assigned round-robin to the sources in code point order, nulls last. A source's ``target``
    is capped at ``max_repeats`` times its ``source_size``, and the excess is redistributed by weight.

    Every document in a source gets ``floor(target / source_size)`` copies. The cube method samples
    the documents that get one extra, balancing on both word count and document count.

    Returns the key, ``source``, ``size`` in words, ``source_size``, ``target`` and ``copies``. Rows with
    the same key and source are collapsed into one, counted in ``n_rows``, and ``copies`` applies to each
    of them. A null source is treated like any other. Null texts and texts with no words get zero copies,
    and long texts are never split. Other columns are ignored, and empty input produces empty output. The
    result is deterministic for given rows and seed, regardless of row order or partitioning.
    """
    require_positive(total_share=total_share, max_repeats=max_repeats)
    word_count = make_text_udf(_count_words, "size long")("text")["size"]
    doc_sizes = select_keyed_text(docs, _source_column().alias("source")).select(
        *DOC_KEY_COLUMNS, struct("source").alias("stratum"), word_count.alias("size")
    )
    units = materialize(
        doc_sizes.groupBy(*doc_sizes.columns).agg(count("*").alias("n_rows"))
    )
    units = units.withColumn("n_words", col("size") * col("n_rows"))
    sources = units.groupBy("stratum").agg(
        F.sum("n_words").alias("source_size"), count("*").alias("n_units")
    )
    targets = _with_targets(
        materialize(_with_weights(materialize(sources), weights)),
        total_share,
        max_repeats,
    )

    sampling_rate = when(col("size") > 0, col("target") / col("source_size")).otherwise(
        0.0
    )
    sampling_frame = lookup_join(units, targets, "stratum").withColumns(
        {
            "whole": floor(sampling_rate),
            "probability": sampling_rate - floor(sampling_rate),
            "draw": xxhash64(
                lit(seed), *DOC_KEY_COLUMNS, "stratum", isnull("stratum.source")
            ),
        }
    )
    copies = col("whole") + col("probability").cast("long")
    return balanced_sample(sampling_frame, block_units).select(
        *DOC_KEY_COLUMNS,
        "stratum.source",
        "n_rows",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row according to a :func:`plan_mix` result, numbering the copies from 1 in ``copy``."""
    copy_counts = plan.filter("copies > 0").select(
        *DOC_KEY_COLUMNS, "source", col("copies").alias("copy")
    )
    sampled_docs = join_results(docs, copy_counts, "inner", source=_source_column())
    return sampled_docs.withColumn("copy", explode(sequence(lit(1), "copy")))


def _source_column() -> Column:
    return col("source").cast("string")


def _count_words(texts: pa.Array) -> Fields:
    return {"size": split_words(texts).counts}


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    values = [
        float(weight)
        for weight in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or not all(weight >= 0 for weight in values):
        raise ValueError(
            f"weights must be given and must not be negative, got {weights}"
        )
    if isinstance(weights, Mapping):
        rows = [((source,), weight) for source, weight in zip(weights, values)]
        weights_df = sources.sparkSession.createDataFrame(
            rows, "stratum struct<source: string>, weight double"
        )
        return sources.join(weights_df, "stratum", "left").fillna(0.0, ["weight"])
    ranked = with_running_totals(
        sources, [], [asc_nulls_last("stratum.source")], {"rank": lit(1)}
    )
    return ranked.withColumn(
        "weight", lit(values)[((col("rank") - 1) % len(values)).cast("int")]
    ).drop("rank")


def _with_targets(
    sources: DataFrame, total_share: float, max_repeats: int
) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit weight until uncapped sources absorb the rest."""
    cap = col("source_size") * float(max_repeats)
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = col("weight") * words_per_weight >= cap
        n_capped, remaining_words, remaining_weight = sources.agg(
            count_if(is_capped),
            F.sum("source_size") * total_share
            - F.sum(when(is_capped, cap).otherwise(0.0)),
            F.sum(when(~is_capped, col("weight").cast("decimal(38, 18)"))),
        ).first()
        if n_capped == prev_n_capped or not remaining_weight:
            return sources.withColumn(
                "target", least(cap, col("weight") * words_per_weight)
            ).drop("weight")
        words_per_weight = max(
            words_per_weight, remaining_words / float(remaining_weight)
        )
        prev_n_capped = n_capped


def run_source_mix(
    spark: SparkSession,
    data_dir: str,
    weights: Sequence[float] = WEIGHTS,
    total_share: float = 1.0,
    max_repeats: int = MAX_REPEATS,
    seed: int = 0,
) -> DataFrame:
    """Mix the sources to their target weights and report how many words each document contributes."""
    plan = plan_mix(
        read_corpus_table(spark, data_dir), weights, total_share, max_repeats, seed
    )
    return plan.withColumn("row", explode(sequence(lit(1), "n_rows"))).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("size") * col("copies")).alias("taken"),
        "source",
        "copies",
    )
