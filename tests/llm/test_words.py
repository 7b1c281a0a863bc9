"""Tests for word tokenization, hashing and the underlying array helpers."""

import os
import subprocess
import sys

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle

from tests.llm.corpus import tokenize
from tidebook.llm.arrays import merge_spans, slice_by_weight, hash_spans
from tidebook.llm.minhash import BitMinHash
from tidebook.llm.words import split_words

TEXTS = st.lists(st.none() | st.text("aAb \t\n\x0b\x1c\0é🌱 ", max_size=40), max_size=6)
hypothesis_settings = settings(deadline=None, database=None, derandomize=True)


@hypothesis_settings
@given(TEXTS, st.booleans())
def test_split_words_matches_reference_tokenizer_without_hash_collisions(texts, lower):
    words = split_words(pa.array(texts, pa.string()), lower=lower)
    expected = [tokenize(text, lower=lower) for text in texts]
    tokens = words.strings().to_pylist()
    hashes = words.hashes().tolist()
    assert tokens == sum(expected, [])
    assert words.counts.tolist() == [len(doc_tokens) for doc_tokens in expected]
    assert len(set(tokens)) == len(set(hashes)) == len(set(zip(tokens, hashes)))


def test_long_word_hash_depends_on_every_byte():
    variants = ["x" * pos + "y" + "x" * (99 - pos) for pos in range(100)] + [
        "x" * n for n in range(1, 101)
    ]
    assert len(set(split_words(pa.array(variants)).hashes())) == len(variants)


def test_span_hash_is_position_independent():
    hashes = split_words(pa.array(["a b c a b c b a c"])).hashes()
    original, duplicate, reordered, shorter = hash_spans(
        hashes, np.array([0, 3, 6, 0]), np.array([3, 6, 9, 2])
    )
    assert original == duplicate and len({original, reordered, shorter}) == 3


@hypothesis_settings
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 20), st.integers(1, 5))))
def test_merged_spans_preserve_coverage_and_are_not_adjacent(spans):
    doc_ids, starts, lengths = np.array(spans, np.int64).reshape(-1, 3).T
    span_indexes, merged_starts, merged_ends = merge_spans(
        doc_ids, starts, starts + lengths
    )
    covered = {
        (doc_id, pos)
        for doc_id, start, length in spans
        for pos in range(start, start + length)
    }
    merged = list(zip(doc_ids[span_indexes], merged_starts, merged_ends))
    assert [
        (doc_id, pos) for doc_id, start, end in merged for pos in range(start, end)
    ] == sorted(covered)
    assert not covered & {(doc_id, end) for doc_id, _, end in merged}


def test_slice_by_weight_respects_limit_and_keeps_oversized_items():
    assert list(slice_by_weight(np.array([2, 2, 9, 1, 3, 1]), 4)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
        slice(5, 6),
    ]


def test_pickled_task_code_runs_without_package_installed(tmp_path):
    script = "import pickle, sys, pyarrow; print(pickle.load(sys.stdin.buffer).sets(pyarrow.array(['a b'])).sizes)"
    subprocess_kwargs = {
        "cwd": tmp_path,
        "env": os.environ | {"PYTHONPATH": ""},
        "capture_output": True,
    }
    result = subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(BitMinHash()),
        **subprocess_kwargs
    )
    assert result.stdout.strip() == b"[1]", result.stderr
