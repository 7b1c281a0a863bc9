"""Tests for source mixing targets and for the balance and unbiasedness of cube sampling."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from tests.brute_force import group_rows
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    make_df,
    read_sample_rows,
    tokenize,
)
from tidebook.llm.cube import LANDING_UNITS, flight_phase, landing_phase
from tidebook.llm.mixing import apply_mix, plan_mix, run_source_mix


def make_docs_with_sizes(spark, sizes_by_source):
    doc_specs = [
        (source, size) for source, sizes in sizes_by_source.items() for size in sizes
    ]
    rows = [
        (doc_id, "w " * size, source) for doc_id, (source, size) in enumerate(doc_specs)
    ]
    return make_df(spark, rows, doc_id=pa.int64(), text=pa.string(), source=pa.string())


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = np.random.default_rng(0)
    inclusion_probs = rng.uniform(0.05, 0.95, 60)
    balancing_vars = np.column_stack(
        [np.ones(60), np.append(rng.integers(1, 500, 40), [7] * 20)]
    )
    samples = np.array(
        [flight_phase(inclusion_probs, balancing_vars, rng) for _ in range(1500)]
    )
    assert np.allclose(samples @ balancing_vars, inclusion_probs @ balancing_vars)
    assert ((samples > 0) & (samples < 1)).sum(axis=1).max() <= LANDING_UNITS
    assert np.abs(samples.mean(axis=0) - inclusion_probs).max() < 0.045


def test_landing_phase_prioritizes_word_count_over_document_count():
    balancing_vars = np.column_stack([np.ones(5), [60, 40, 50, 30, 20]])
    assert (
        landing_phase(
            np.array([0.9, 0.4, 0.4, 0.2, 0.2]),
            balancing_vars,
            np.random.default_rng(0),
        )
        @ balancing_vars[:, 1]
        == 100
    )
    assert (
        landing_phase(
            np.array([0.5, 0.5, 1, 0, 0]), balancing_vars, np.random.default_rng(0)
        ).sum()
        == 2
    )


def test_default_weights_cycle_in_code_point_order_and_excess_is_redistributed(spark):
    docs = make_docs_with_sizes(
        spark, {"B": [10], "a": [90], "￮": [500], "🌱": [300], None: [900]}
    )
    targets = dict(plan_mix(docs).select("source", "target").collect())
    assert targets == pytest.approx({"B": 30, "a": 270, "￮": 200, "🌱": 900, None: 400})


def test_explicit_weights_exclude_unlisted_sources(spark):
    docs = make_docs_with_sizes(spark, {"web": [10] * 8, None: [10], "spam": [10] * 3})
    mixed_df = apply_mix(docs, plan_mix(docs, {"web": 2, None: 1}, total_share=0.5))
    assert Counter(mixed_df.select("source", "copy").collect()) == {
        ("web", 1): 4,
        (None, 1): 1,
        (None, 2): 1,
    }


@pytest.mark.usefixtures("at_scale")
def test_blockwise_sampling_of_large_source_is_balanced_and_partition_independent(
    spark,
):
    rng = random.Random(5)
    sizes = [
        [int(rng.lognormvariate(4, 1)) + 1 for _ in range(n_docs)]
        for n_docs in (900, 150, 150)
    ]
    docs = make_docs_with_sizes(spark, dict(zip("abc", sizes)))
    plan_rows = plan_mix(docs, block_units=64).collect()
    for rows in group_rows(plan_rows, lambda row: row.source).values():
        rate = rows[0].target / rows[0].source_size
        assert {row.copies for row in rows} == {int(rate), int(rate) + 1}
        assert sum(row.copies * row["size"] for row in rows) == pytest.approx(
            rows[0].target, rel=0.002
        )
        assert sum(row.copies for row in rows) == pytest.approx(rate * len(rows), abs=3)
    assert_same_rows(plan_mix(docs.repartition(3), block_units=64), plan_rows)


def test_handles_edge_case_rows(odd_docs):
    docs = odd_docs.withColumn("source", when(col("doc_id") > 9, "long"))
    plan_df = plan_mix(docs, total_share=3)
    expected_sizes = [
        (doc_id, n_rows, len(tokenize(text)))
        for (doc_id, text), n_rows in Counter(EDGE_CASE_ROWS).items()
    ]
    assert_same_rows(plan_df.select("doc_id", "n_rows", "size"), expected_sizes)
    mixed_df = apply_mix(docs, plan_df)
    expected = [
        (*row, copy) for row in EDGE_CASE_ROWS if tokenize(row[1]) for copy in (1, 2, 3)
    ]
    assert_same_rows(mixed_df.select("doc_id", "text", "copy"), expected)
    assert_extra_columns_preserved(mixed_df)


@pytest.mark.parametrize("sizes", [[], [0, 0]])
def test_handles_input_without_words(spark, sizes):
    assert plan_mix(make_docs_with_sizes(spark, {"a": sizes})).select(
        "target", "copies"
    ).collect() == [(0, 0)] * len(sizes)


def test_job_meets_source_targets_within_tolerance(spark, small_dir):
    rows = run_source_mix(spark, small_dir).collect()
    sizes = {
        doc_id: len(tokenize(text)) for doc_id, text in read_sample_rows(small_dir)
    }
    assert_same_rows([row[:2] for row in rows], sizes.items())
    source_groups = group_rows(rows, lambda row: row.source).values()
    assert sum(group[0].target for group in source_groups) == pytest.approx(
        sum(sizes.values())
    )
    assert all(
        sum(row.taken for row in group) == pytest.approx(group[0].target, rel=0.005)
        for group in source_groups
    )
    assert all(row.taken <= 3 * row["size"] for row in rows)
