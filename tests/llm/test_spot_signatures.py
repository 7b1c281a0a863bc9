"""Tests for SpotSigs against a pure-Python reference implementation."""

import base64
import random
import re

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SHARED_TEXT,
    assert_extra_columns_preserved,
    brute_force_components,
    replace_random_words,
    make_df,
    generate_text,
)
from tidebook.llm import linking
from tidebook.llm.spot_signatures import (
    COMMON_WORDS,
    SpotSigs,
    group_by_fingerprint,
    run_fingerprints,
    with_fingerprints,
)


def signatures(text, chain=3, distance=1):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    content_words = [word for word in words if word not in COMMON_WORDS]
    result = set()
    last_stopword_pos = 0
    n_content = 0
    for pos, word in enumerate(words):
        last_stopword_pos = pos if word in COMMON_WORDS else last_stopword_pos
        n_content += word not in COMMON_WORDS
        if not 0 < pos - last_stopword_pos <= 16:
            result.add(
                (
                    word,
                    *content_words[
                        n_content
                        + distance
                        - 1 : n_content
                        + chain * distance : distance
                    ],
                )
            )
    return result


def jaccard(left, right):
    return len(left & right) / len(left | right) if left or right else 1.0


def test_chains_skip_stopwords():
    text = "A rally to kick off the weeklong campaign"
    expected = {
        ("a", "rally", "kick"),
        ("to", "kick", "off"),
        ("the", "weeklong", "campaign"),
    }
    assert signatures(text, chain=2) == expected
    assert SpotSigs(chain=2).sets(pa.array([text])).sizes.tolist() == [3]


@pytest.mark.parametrize(("chain", "distance"), [(3, 1), (2, 2)])
def test_similarity_equals_jaccard_of_signature_sets(spark, chain, distance):
    stopword_free_text = " ".join(f"item{n}" for n in range(60))
    pairs = [
        (generate_text(n, 80), replace_random_words(generate_text(n, 80), n, n))
        for n in range(20)
    ] + [(stopword_free_text, stopword_free_text[:250]), ("a", "b")]
    docs = make_df(spark, pairs, text=pa.string(), old=pa.string())
    for row in with_fingerprints(
        docs, SpotSigs(0.7, chain, distance), old=col("old")
    ).collect():
        text_sigs, old_sigs = (
            signatures(text, chain, distance) for text in (row.text, row.old)
        )
        assert (
            row.n_signatures
            == len(text_sigs)
            == len(base64.b64decode(row.fingerprint)) / 6
        )
        assert (row.near_old, row.matches_old) == (
            jaccard(text_sigs, old_sigs),
            jaccard(text_sigs, old_sigs) >= 0.7,
        )


def test_pruning_skips_only_pairs_that_cannot_match(spark):
    docs = make_df(
        spark,
        [(generate_text(1, 200), generate_text(1, n)) for n in range(0, 400, 10)],
        text=pa.string(),
        old=pa.string(),
    )
    rows = with_fingerprints(docs, pruned=True, old=col("old")).collect()
    assert all(
        row.matches_old == (jaccard(signatures(row.text), signatures(row.old)) >= 0.8)
        for row in rows
    )
    assert 10 < sum(row.near_old is None for row in rows) < 35


def test_clusters_match_brute_force(spark):
    rng = random.Random(8)
    texts = [
        replace_random_words(
            generate_text(n % 6, rng.randint(100, 160)), n, rng.randint(0, 4)
        )
        for n in range(90)
    ]
    rows = [*enumerate(texts, 100), *EDGE_CASE_ROWS[:-1]]
    clusters_df = group_by_fingerprint(make_df(spark, rows)).select(
        "doc_id", "n_signatures", "component_id"
    )
    assert_same_rows(clusters_df, brute_force_components(rows, signatures, 80))


def test_shared_boilerplate_does_not_group_unrelated_documents(spark, monkeypatch):
    monkeypatch.delattr(linking._Linker, "_tiles")
    texts = [
        f"{generate_text('notice', 60)} {replace_random_words(generate_text(n // 2, 100), n, n % 2)}"
        for n in range(120)
    ]
    rows = list(enumerate(texts))
    clusters_df = linking.cluster_by_similarity(
        make_df(spark, rows), SpotSigs(), block_elements=3000
    )
    assert_same_rows(
        clusters_df.select("doc_id", "set_size", "component_id"),
        brute_force_components(rows, signatures, 80),
    )


def test_similarity_threshold_is_inclusive(spark):
    doc_specs = [
        ("a", 5),
        ("a", 4),
        ("b", 100),
        ("b", 80),
        ("b", 64),
        ("c", 100),
        ("c", 79),
    ]
    texts = [
        " ".join(f"the {prefix}{n} x z" for n in range(size))
        for prefix, size in doc_specs
    ]
    clusters_df = group_by_fingerprint(make_df(spark, enumerate(texts))).select(
        "doc_id", "component_id"
    )
    assert_same_rows(clusters_df, list(enumerate([0, 0, 2, 2, 2, 5, 6])))


def test_handles_edge_case_rows(odd_docs):
    result = with_fingerprints(
        odd_docs, same=col("text"), shared=lit(SHARED_TEXT), nothing=lit(None)
    )
    expected = [
        (
            doc_id,
            len(text_sigs := signatures(text)),
            1.0,
            jaccard(text_sigs, signatures(SHARED_TEXT)),
            float(not text_sigs),
            "",
        )
        for doc_id, text in EDGE_CASE_ROWS
    ]
    columns = (
        "doc_id",
        "n_signatures",
        "near_same",
        "near_shared",
        "near_nothing",
        "nothing_fingerprint",
    )
    assert_same_rows(result.select(*columns), expected)
    assert_extra_columns_preserved(result)


def test_handles_empty_input(no_docs):
    assert with_fingerprints(no_docs).collect() == []


def test_identical_texts_have_identical_fingerprints_in_sample_data(spark, tiny_dir):
    joined_df = run_fingerprints(spark, tiny_dir).join(
        spark.read.parquet(f"{tiny_dir}/documents.parquet"), "doc_id"
    )
    pairs = set(joined_df.select("text", "fingerprint").collect())
    assert len(pairs) == len({text for text, _ in pairs}) < joined_df.count()
