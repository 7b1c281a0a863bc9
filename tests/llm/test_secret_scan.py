"""Tests for secret scanning. All credentials in this module are synthetic."""

import hashlib
import random
import re
import string

import numpy as np
import pyarrow as pa
import pytest
from tests.llm.corpus import EDGE_CASE_ROWS, make_df, generate_text
from tidebook.llm import character_network

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
TEXT_FRAGMENTS = [
    "Token",
    "api_key",
    "ſecret",
    "=",
    ": ",
    '"',
    "AKIA",
    "ABCDEF7",
    "0123abcd",
    "🌱",
    "-",
]


def random_token(seed):
    return "".join(
        random.Random(seed).choices(
            string.ascii_letters + string.digits, k=24 + seed % 40
        )
    )


def make_finding(seed):
    """Build a labeled finding. Credentials differ from checksums only by context, and from paths only by value."""
    key_prefix, value, is_secret = [
        ("auth: ", random_token(seed), True),
        ("checksum: ", random_token(seed), False),
        ("auth: ", f"/etc/app/config{seed}.yaml", False),
    ][seed % 3]
    left_context = f"{generate_text(seed, seed % 7)} {key_prefix}"
    return (
        f"{left_context}{value} {generate_text(-seed, seed % 5)}",
        len(left_context),
        len(left_context) + len(value),
        is_secret,
    )


def make_findings_df(spark, rows):
    return make_df(
        spark,
        rows,
        text=pa.string(),
        start=pa.int64(),
        end=pa.int64(),
        is_secret=pa.bool_(),
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    parameters = character_network.initial(rng).astype(np.float64)
    examples = [
        (generate_text(n, 9), random_token(n), generate_text(-n, 9)) for n in range(6)
    ]
    labels = np.arange(6) % 2

    def loss(delta):
        logits = character_network.predict_logits(parameters + delta, examples)
        return (np.logaddexp(0, logits) - labels * logits).mean()

    gradient = character_network.gradient(
        parameters, character_network.encode(examples)[0], labels
    )
    for step in rng.normal(0, 1e-8, (5, len(parameters))):
        assert gradient @ step == pytest.approx(
            (loss(step) - loss(-step)) / 2, rel=1e-3, abs=0
        )
