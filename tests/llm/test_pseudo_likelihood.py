"""Tests that the masked language model uses bidirectional context and returns valid log-probabilities."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    make_df,
    read_sample_rows,
    tokenize,
)
from tidebook.llm import pseudo_likelihood
from tidebook.llm.pseudo_likelihood import (
    compute_pseudo_likelihoods,
    run_pseudo_likelihood,
    train_language_model,
    with_pseudo_likelihood,
)
from tidebook.llm.window_network import WindowNetwork
from tidebook.llm.word_network import Masked, WordNetwork


def generate_word_pairs(seed, n_pairs):
    """Generate random "openN closeN" pairs, so each word is predictable only from the other word in its pair."""
    rng = random.Random(seed)
    return " ".join(f"open{n} close{n}" for n in rng.choices(range(20), k=n_pairs))


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = WindowNetwork(n_inputs=9, n_classes=5, embedding=3, hidden=4)
    parameters = rng.normal(0, 0.5, len(network.initial(np.full(5, 0.2), 0)))
    batch = rng.integers(0, 9, (30, 4)), rng.integers(0, 5, 30)

    def loss(delta):
        return -network.log_probabilities(parameters + delta, *batch).mean()

    numerical_gradient = [
        (loss(step) - loss(-step)) / 2e-6 for step in np.eye(len(parameters)) * 1e-6
    ]
    assert network.gradient(parameters, *batch) == pytest.approx(
        numerical_gradient, abs=1e-5
    )


def test_predicts_unseen_text_from_bidirectional_context(spark):
    train_df = make_df(
        spark, [(n, generate_word_pairs(n, 200)) for n in range(300)]
    ).coalesce(2)
    model = train_language_model(train_df, masked_share=1)
    shuffled_text = " ".join(
        random.Random(0).sample(generate_word_pairs("unseen", 200).split(), 400)
    )
    test_df = make_df(
        spark,
        [
            (1, generate_word_pairs("unseen", 200)),
            (2, shuffled_text),
            (3, "never seen before"),
        ],
    )
    scored_rows = sorted(with_pseudo_likelihood(test_df, model).collect())
    fluent_ppl, shuffled_ppl, oov_ppl = (row.pseudo_perplexity for row in scored_rows)
    # With one-sided context, every other word would have probability 1/20, giving a perplexity of sqrt(20).
    assert fluent_ppl < 1.5 < math.sqrt(20) < 40 < shuffled_ppl
    assert 40 < oov_ppl < math.inf


def test_class_probability_is_split_among_words_including_out_of_vocabulary(
    spark, tiny_dir
):
    rows = read_sample_rows(tiny_dir)
    rows += [rows[0], rows[0], (None, rows[1][1])]
    counts = Counter(word for _, text in rows for word in tokenize(text, lower=True))
    docs = make_df(spark, rows)
    truncated_model, full_model = (
        train_language_model(docs, vocabulary_size=size, rounds=1)
        for size in (2100, len(counts))
    )
    assert truncated_model.vocabulary.counts.tolist() == [
        count for _, count in counts.most_common(2100)
    ]
    assert sum(count > 1 for _, count in counts.most_common()[2100:]) > 100

    _, classes, in_class_probs, _ = full_model.vocabulary.encode(
        pseudo_likelihood._hash_tokens(pa.array(list(counts)))[0]
    )
    class_totals = np.bincount(classes, in_class_probs)[np.bincount(classes) >= 50]
    assert len(class_totals) > 30 and np.all(
        (class_totals > 0.97) & (class_totals <= 1)
    )
    assert_same_rows(
        compute_pseudo_likelihoods(docs, truncated_model),
        compute_pseudo_likelihoods(docs, full_model).collect(),
        tolerance=1e-6,
    )


def test_distinguishes_rare_words_with_same_suffix_by_context(spark):
    def generate_suffixed_pairs(seed, shift=0):
        return " ".join(
            f"a{n}ing b{(n + shift) % 40}ing"
            for n in random.Random(seed).choices(range(40), k=200)
        )

    frequent_words = " ".join(f"w{n}" for n in range(2100))
    rows = [(n, generate_suffixed_pairs(n)) for n in range(60)] + [
        (n, f"{frequent_words} {n}") for n in range(60, 460)
    ]
    model = train_language_model(make_df(spark, rows).coalesce(1), masked_share=1)
    test_df = make_df(
        spark,
        [
            (1, generate_suffixed_pairs("unseen")),
            (2, generate_suffixed_pairs("unseen", shift=1)),
        ],
    )
    fluent_ppl, mismatched_ppl = (
        row.pseudo_perplexity
        for row in sorted(with_pseudo_likelihood(test_df, model).collect())
    )
    assert 2 * fluent_ppl < mismatched_ppl


def test_leaf_and_singleton_class_probabilities_sum_to_one():
    rng = np.random.default_rng(0)
    counts = rng.integers(1, 99, (2, 8))
    network = WordNetwork.over(
        WindowNetwork(n_inputs=9, n_classes=3, embedding=3, hidden=4), counts.ravel(), 3
    )
    parameters = rng.normal(0, 0.7, len(network.initial(np.full(3, 1 / 3), 0)))
    contexts = np.tile(rng.integers(0, 9, 4), (17, 1))
    log_gains = network.log_gains(
        parameters,
        Masked(contexts, contexts, np.repeat(range(3), [1, 8, 8]), np.arange(-1, 16)),
    )
    assert np.exp(log_gains) @ np.append(
        1, counts / counts.sum(axis=1, keepdims=True)
    ) == pytest.approx(1)
    assert len(set(log_gains)) == 17


def test_outperforms_unigram_baseline_on_sample_data(spark, small_dir):
    counts = Counter(
        word
        for _, text in read_sample_rows(small_dir)
        for word in tokenize(text, lower=True)
    )
    unigram_log_likelihood = sum(
        count * math.log(count) for count in counts.values()
    ) - counts.total() * math.log(counts.total())
    rows = run_pseudo_likelihood(spark, small_dir).collect()
    assert sum(row.n_tokens for row in rows) == counts.total()
    assert (
        sum(row.pseudo_log_likelihood for row in rows)
        > unigram_log_likelihood + 0.2 * counts.total()
    )


def test_handles_edge_case_rows(spark, odd_docs):
    model = train_language_model(odd_docs, rounds=2)
    result = with_pseudo_likelihood(odd_docs, model)
    rows = result.collect()
    assert_same_rows(
        [(row.doc_id, row.n_tokens) for row in rows],
        [(i, len(tokenize(text))) for i, text in EDGE_CASE_ROWS],
    )
    assert all(
        (row.pseudo_log_likelihood, row.pseudo_perplexity) == (0, None)
        for row in rows
        if not row.n_tokens
    )
    standalone_score = (
        with_pseudo_likelihood(make_df(spark, [(4, "word")]), model)
        .first()
        .pseudo_log_likelihood
    )
    assert [row.pseudo_log_likelihood for row in rows if row.doc_id == 4] == [
        pytest.approx(standalone_score)
    ]
    assert_extra_columns_preserved(result)


def test_model_trained_on_empty_input_returns_finite_scores(spark, no_docs):
    model = train_language_model(no_docs, rounds=1)
    assert with_pseudo_likelihood(no_docs, model).collect() == []
    assert math.isfinite(
        with_pseudo_likelihood(make_df(spark, [(1, "a b")]), model)
        .first()
        .pseudo_perplexity
    )
