"""Tests that b-bit MinHash finds the same clusters as a brute-force pairwise comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SHARED_TEXT,
    assert_extra_columns_preserved,
    brute_force_components,
    replace_random_words,
    make_df,
    generate_text,
    read_sample_rows,
    tokenize,
)
from tidebook.llm import linking
from tidebook.llm.components import connected_components
from tidebook.llm.minhash import (
    BitMinHash,
    drop_near_duplicates,
    find_near_duplicates,
    run_near_duplicates,
)

GROUP_COLUMNS = ("doc_id", "set_size", "component_id")


def shingles(text):
    words = tokenize(text, lower=True)
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


@pytest.mark.parametrize("bits", [1, 2, 8])
def test_corrected_jaccard_estimate_is_unbiased(bits):
    matcher, errors = BitMinHash(bits=bits), []
    for seed in range(200):
        texts = [
            original := generate_text(seed, 200),
            replace_random_words(original, seed, seed % 50),
        ]
        _, signatures = matcher.sketch(matcher.sets(pa.array(texts)))
        left, right = map(shingles, texts)
        errors.append(
            matcher.estimate(signatures[0], signatures[1:])[0]
            - len(left & right) / len(left | right)
        )
    assert signatures[0].nbytes * 8 == bits * matcher.n_minima
    assert abs(np.mean(errors)) < 0.012 and np.std(errors) < 0.06


def test_pairs_at_threshold_pass_lsh_banding_and_estimate_filter():
    matcher = BitMinHash(0.85)
    texts = [
        " ".join(f"w{seed}x{n}" for n in range(length))
        for seed in range(3000)
        for length in (24, 21)
    ]
    buckets, signatures = matcher.sketch(matcher.sets(pa.array(texts)))
    buckets = buckets.to_pylist()
    for i in range(0, len(texts), 2):
        assert set(buckets[i]) & set(buckets[i + 1])
        assert matcher.may_reach(
            signatures[i], signatures[[i + 1, i - 1]]
        ).tolist() == [True, False]


def test_threshold_is_inclusive_and_clustering_is_transitive(spark):
    def make_text(prefix, n_shingles):
        return " ".join(f"{prefix}{n}" for n in range(n_shingles + 4))

    doc_specs = {1: ("a", 100), 2: ("a", 85), 3: ("A", 73), 4: ("b", 100), 5: ("b", 84)}
    docs = make_df(
        spark, [(doc_id, make_text(*spec)) for doc_id, spec in doc_specs.items()]
    )
    clusters_df = find_near_duplicates(docs, 0.85).select(
        "doc_id", "n_shingles", "component_id"
    )
    assert_same_rows(
        clusters_df, [(1, 100, 1), (2, 85, 1), (3, 73, 1), (4, 100, 4), (5, 84, 5)]
    )


def test_clusters_spanning_multiple_blocks_match_brute_force(spark):
    rng = random.Random(2)
    original = generate_text("original", 150)
    boilerplate = generate_text("boilerplate", 80)
    texts = [replace_random_words(original, n, rng.randint(0, 4)) for n in range(120)]
    texts += [
        f"{boilerplate} {generate_text(n, rng.randint(3, 30))}" for n in range(60)
    ]
    texts += [
        " ".join(generate_text("chain", 900).split()[start : start + 100])
        for start in range(0, 420, 7)
    ]
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    clusters_df = linking.cluster_by_similarity(
        make_df(spark, rows), BitMinHash(0.85), block_elements=6000
    )
    assert_same_rows(
        clusters_df.select(*GROUP_COLUMNS), brute_force_components(rows, shingles, 85)
    )


@pytest.mark.parametrize(
    "n_edits", [1, 6], ids=["near each other", "near only the original"]
)
def test_large_cluster_avoids_pairwise_block_comparison(spark, monkeypatch, n_edits):
    monkeypatch.delattr(linking._Linker, "_tiles")
    original = generate_text("original", 300)
    docs = make_df(
        spark,
        [
            (400, original),
            *[(n, replace_random_words(original, n, n_edits)) for n in range(400)],
        ],
    )
    clusters_df = linking.cluster_by_similarity(
        docs, BitMinHash(), block_elements=20_000
    )
    assert clusters_df.groupBy("component_id").count().collect() == [(0, 401)]


def test_handles_edge_case_rows(odd_docs):
    clusters_df = find_near_duplicates(odd_docs)
    expected = brute_force_components(EDGE_CASE_ROWS, shingles, 80)
    assert_same_rows(
        clusters_df.select("doc_id", "n_shingles", "component_id"), expected
    )

    deduplicated_df = linking.keep_first_per_group(odd_docs, clusters_df)
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        set(EDGE_CASE_ROWS) - {(6, SHARED_TEXT), (None, SHARED_TEXT)},
    )
    assert_extra_columns_preserved(deduplicated_df)


def test_duplicate_rows_with_near_duplicate_do_not_fan_out(spark):
    text = generate_text("repeated", 60)
    clusters_df = find_near_duplicates(
        make_df(spark, [(2, text), (2, text), (1, f"{text} more")])
    )
    assert_same_rows(
        clusters_df.select("doc_id", "component_id"), [(2, 1), (2, 1), (1, 1)]
    )


def test_handles_empty_input(no_docs):
    assert drop_near_duplicates(no_docs).collect() == []


def test_job_matches_brute_force_on_sample_data(spark, tiny_dir):
    expected = brute_force_components(read_sample_rows(tiny_dir), shingles, 85)
    assert_same_rows(
        run_near_duplicates(spark, tiny_dir),
        [(*row, row[0] == row[2]) for row in expected],
    )


def test_connected_components_on_shuffled_chain_and_star_graphs(spark):
    chain = random.Random(4).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *[(99, leaf) for leaf in range(50, 99)],
        (200, 200),
    ]
    labels_df = connected_components(
        make_df(spark, edges, node=pa.int64(), label=pa.int64())
    )
    assert_same_rows(
        labels_df,
        [
            *[(node, 0) for node in range(1, 40)],
            *[(node, 50) for node in range(51, 100)],
        ],
    )
