"""Tests that recompression finds the same duplicate passages as a brute-force comparison of all windows."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    assert_matches_corpus_sql,
    make_df,
    generate_text,
    tokenize,
)
from tidebook.llm import occurrences
from tidebook.llm.recompression import select_anchors, recompress
from tidebook.llm.substring_dedup import (
    KEPT_WORDS_SQL,
    remove_repeated_passages,
    run_substring_dedup,
)
from tidebook.llm.words import split_words


def brute_force_substring_dedup(rows, window=13):
    ranked_docs = [
        (float("inf") if doc_id is None else doc_id, tokenize(text))
        for doc_id, text in rows
    ]
    min_rank_by_ngram = {}
    for rank, words in sorted(ranked_docs, reverse=True):
        min_rank_by_ngram |= {
            tuple(words[start : start + window]): rank
            for start in range(len(words) - window + 1)
        }
    expected = []
    for (doc_id, _), (rank, words) in zip(rows, ranked_docs):
        duplicate_starts = [
            pos
            for pos in range(len(words) - window + 1)
            if min_rank_by_ngram[tuple(words[pos : pos + window])] < rank
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        expected.append(
            (
                doc_id,
                len(words),
                len(removed_positions),
                [w for pos, w in enumerate(words) if pos not in removed_positions],
            )
        )
    return expected


def summary(df):
    return [
        (row.doc_id, row.n_words, row.n_removed, tokenize(row.text))
        for row in df.collect()
    ]


def generate_repetitive_texts(seed, n_texts):
    """Generate texts from a tiny vocabulary, with many runs, periodic patterns and accidental repeats."""
    rng = random.Random(seed)
    fragment_factories = [
        lambda: rng.choices("ab", k=rng.randint(1, 3)) * rng.randint(1, 12),
        lambda: rng.choices("abcde", k=9),
    ]
    fragments = [rng.choice(fragment_factories)() for _ in range(25)]
    return [
        " ".join(sum(rng.choices(fragments, k=rng.randint(0, 8)), []))
        for _ in range(n_texts)
    ]


def test_identical_passages_have_identical_interior_symbols():
    passage = generate_text("passage", 300)
    texts = [f"{generate_text(n, n)} {passage} {generate_text(-n, n)}" for n in (7, 20)]
    parses = [
        recompress(split_words(pa.array([text])).hashes(), rounds=5) for text in texts
    ]
    interior_symbols = [
        parse.names[
            (parse.decided_from[:-1] >= n) & (parse.decided_to[1:] <= n + 300)
        ].tolist()
        for n, parse in zip((7, 20), parses)
    ]
    assert (
        interior_symbols[0] == interior_symbols[1]
        and 30 < len(interior_symbols[0]) < 110
    )


@pytest.mark.parametrize("window", [1, 2, 5, 8, 13, 50])
def test_each_window_has_one_anchor_shared_by_identical_windows(window):
    texts = [
        *generate_repetitive_texts(window, 300),
        *[f"{generate_text(n, n)} {generate_text('shared', 90)}" for n in range(20)],
    ]
    words = split_words(pa.array(texts))
    tokens = words.strings().to_pylist()
    anchor_by_ngram = {}
    positions = []
    for anchor, start, end in zip(
        *select_anchors(words.hashes(), words.bounds, window)
    ):
        for pos in range(start, end):
            assert (
                anchor_by_ngram.setdefault(tuple(tokens[pos : pos + window]), anchor)
                == anchor
            )
            positions.append(pos)
    doc_spans = zip(words.bounds, words.bounds[1:])
    assert sorted(positions) == [
        pos
        for doc_start, end in doc_spans
        for pos in range(doc_start, end - window + 1)
    ]


def test_anchors_are_sparse_relative_to_windows():
    words = split_words(pa.array([generate_text("sparse", 20_000)]))
    assert len(select_anchors(words.hashes(), words.bounds, 13).names) < 20_000 / 4


@pytest.mark.usefixtures("at_scale")
@pytest.mark.parametrize("window", [4, 13])
def test_matches_brute_force_on_repetitive_text(spark, monkeypatch, window):
    monkeypatch.setattr(occurrences, "_BUFFERED_ROWS", 50)
    rows = list(
        zip(
            np.random.default_rng(1).permutation(150).tolist(),
            generate_repetitive_texts("corpus", 150),
        )
    )
    assert_same_rows(
        summary(remove_repeated_passages(make_df(spark, rows), window)),
        brute_force_substring_dedup(rows, window),
    )


def test_matches_brute_force_with_multi_level_shuffle(spark, monkeypatch):
    monkeypatch.setattr(occurrences, "_FAN_OUT", 5)
    rows = list(
        zip(
            np.random.default_rng(2).permutation(150).tolist(),
            generate_repetitive_texts("relayed", 150),
        )
    )
    assert len(occurrences._bucket_counts_per_level(64)) == 3
    assert_same_rows(
        summary(remove_repeated_passages(make_df(spark, rows))),
        brute_force_substring_dedup(rows),
    )


def test_reports_removed_spans_and_preserves_remaining_whitespace(spark):
    rows = [
        (1, "x a b c y a b c"),
        (2, " p\n\nq a  b\tc r\n"),
        (3, "p q a b c"),
        (4, "A b c a b"),
    ]
    result = (
        remove_repeated_passages(make_df(spark, rows), 3)
        .orderBy("doc_id")
        .select("text", "removed")
        .collect()
    )
    assert result == [
        (rows[0][1], []),
        (" p\n\nq r\n", [(2, 5)]),
        ("", [(0, 5)]),
        (rows[3][1], []),
    ]


def test_handles_edge_case_rows(odd_docs):
    result = remove_repeated_passages(odd_docs).cache()
    assert_same_rows(summary(result), brute_force_substring_dedup(EDGE_CASE_ROWS))
    assert result.filter("doc_id = 1").first().text is None
    assert_extra_columns_preserved(result, "removed")


def test_handles_empty_input(no_docs):
    assert remove_repeated_passages(no_docs).collect() == []


def test_job_matches_reference_sql(spark, tiny_dir):
    assert_matches_corpus_sql(
        run_substring_dedup(spark, tiny_dir), KEPT_WORDS_SQL, tiny_dir
    )
