"""A quality classifier: logistic regression on hashed word n-grams.

The model is trained with FTRL-Proximal (McMahan et al., "Ad click prediction: a view from the
trenches", 2013). Shards of the labelled documents train in parallel from a common state, and their
states are averaged after each round. Scoring is one sparse dot product per document.

Low quality affects most of a text, whereas toxicity can come from a few words anywhere in it. N-grams
are therefore weighted by relative frequency for the ``quality`` label, and by presence for ``toxic``.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    col,
    count,
    crc32,
    explode,
    lit,
    log,
    octet_length,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)

from tidebook.llm.arrays import (
    combine_hashes,
    row_sums,
    bounds_to_row_indices,
    mix64,
    to_list_array,
)
from tidebook.llm.batches import Fields, make_text_udf, split_text_batches
from tidebook.llm.documents import doc_id, read_corpus_table, text, flatten_struct
from tidebook.llm.learning import (
    DELTA_SCHEMA,
    bounded_sample,
    average_sparse_deltas,
    sigmoid,
    encode_sparse_delta,
)
from tidebook.llm.words import LETTERS_AND_DIGITS, TokenizedTexts, split_words
from tidebook.operators.joins import SMALL_TABLE_BYTES, lookup_join
from tidebook.storage.scratch import materialize
from tidebook.validation import require_positive

MIN_SCORE = 0.7
MAX_EXAMPLES = 20_000
N_FEATURES = 2**18
ROUNDS, EPOCHS = 3, 3

_SHARD_BYTES = 4 * 2**20
_TOXIC_PENALTIES = 1, 3, 9, 27
_N_FOLDS = 4
_DEFAULT_MARGIN = 1.0
# Critical value of the log-likelihood ratio at a significance level of about 0.001.
_SIGNIFICANCE_THRESHOLD = 5.4
# Word shapes reduce letters to their case, map all digits to one symbol, and leave punctuation unchanged.
_BYTE_TO_SHAPE = np.arange(256, dtype=np.uint64)
_BYTE_TO_SHAPE[ord("0") : ord("9") + 1] = ord("0")
_BYTE_TO_SHAPE[ord("A") : ord("Z") + 1] = ord("A")
_BYTE_TO_SHAPE[ord("a") : ord("z") + 1] = _BYTE_TO_SHAPE[128:] = ord("a")


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal with learning rate ``alpha / (beta + sqrt(squared gradients))`` and L1 and L2 penalties."""

    alpha: float = 1.0
    beta: float = 0.5
    l1: float = 0.02
    l2: float = 0.01

    def summed_over(self, n_shards: int) -> "Ftrl":
        """Rescale the hyperparameters so that averaging ``n_shards`` states amounts to summing their gradients."""
        scale = math.sqrt(n_shards)
        return Ftrl(
            self.alpha * scale,
            self.beta / scale,
            self.l1 / n_shards,
            self.l2 / n_shards,
        )

    def weights(self, z: np.ndarray, squared_grads: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the regularised loss so far. Most are exactly zero."""
        shrunk_z = z - np.clip(z, -self.l1, self.l1)
        return -shrunk_z / ((self.beta + np.sqrt(squared_grads)) / self.alpha + self.l2)

    def update(
        self, state: np.ndarray, features: np.ndarray, values: np.ndarray, label: float
    ) -> None:
        """Update ``state`` in place from one example. Its rows are FTRL's ``z`` and the summed squared gradients."""
        z = state[0][features]
        squared_grads = state[1][features]
        weights = self.weights(z, squared_grads)
        gradient = (sigmoid(weights @ values) - label) * values
        new_squared_grads = squared_grads + gradient * gradient
        state[0][features] = (
            z
            + gradient
            - (np.sqrt(new_squared_grads) - np.sqrt(squared_grads))
            / self.alpha
            * weights
        )
        state[1][features] = new_squared_grads


class Features(NamedTuple):
    """Sparse vectors stored as two ragged arrays with the same bounds. Feature 0 is the intercept."""

    indexes: np.ndarray
    values: np.ndarray
    bounds: np.ndarray


Featurizer = Callable[[pa.Array, int], Features]


class QualityModel(NamedTuple):
    """A trained classifier: feature weights, number of training examples, featurizer and decision threshold."""

    weights: np.ndarray
    n_examples: int
    features: Featurizer
    threshold: float = MIN_SCORE


def hashed_features(texts: pa.Array, n_features: int) -> Features:
    """Extract hashed unigrams and bigrams of both words and word shapes.

    Shapes generalise patterns of case, punctuation and repetition to unseen words. Each value is the
    square root of the feature's relative frequency, so scores do not depend on text length.
    """
    words = split_words(texts)
    word_hashes = words.hashes()
    shapes = _shapes(words, repeats=word_hashes == _lag_tokens(words, word_hashes))
    ngrams = [*_hash_ngrams(words, word_hashes), *_hash_ngrams(words, shapes)]
    feature_ids = [
        ((ngram >> 32) * (n_features - 1) >> 32).view(np.int64) + 1 for ngram in ngrams
    ]
    indexes, counts, bounds = _count_features(words, feature_ids, n_features)
    values = np.sqrt(
        counts / np.maximum(words.counts, 1)[bounds_to_row_indices(bounds)]
    )
    values[bounds[:-1]] = 1
    return Features(indexes, values, bounds)


def presence_features(known: pd.Index, texts: pa.Array, n_features: int) -> Features:
    """Extract binary features for the ``known`` unigrams and bigrams, so that long texts do not dilute them.

    N-grams are matched on their full hash, since a long text would hit any hash bucket through collisions.
    """
    words, ngrams = _hash_normalized_ngrams(texts)
    indexes, _, bounds = _count_features(
        words, [known.get_indexer(ngram) + 1 for ngram in ngrams], n_features
    )
    return Features(indexes, np.ones(len(indexes)), bounds)


def select_significant_ngrams(examples: DataFrame) -> pd.Index:
    """Select the unigrams and bigrams significantly associated with ``label`` 1, for :func:`presence_features`."""

    def extract_ngrams(texts: pa.Array) -> Fields:
        words, ngrams = _hash_normalized_ngrams(texts)
        return {"grams": to_list_array(ngrams.T.ravel(), len(ngrams) * words.bounds)}

    base_rate = examples.agg(avg("label")).first()[0]
    if base_rate in (None, 0, 1):
        return pd.Index([], np.int64)
    ngram_lists = examples.select(
        "label",
        make_text_udf(extract_ngrams, "grams array<long>")(text())["grams"].alias(
            "grams"
        ),
    )
    ngrams = ngram_lists.select("label", explode(array_distinct("grams")).alias("gram"))
    ngram_stats = ngrams.groupBy("gram").agg(
        count("*").alias("n"), avg("label").alias("share")
    )
    n, pos_rate = col("n"), col("share")
    log_likelihood_ratio = n * (
        pos_rate * log(pos_rate / base_rate)
        + zeroifnull((1 - pos_rate) * log((1 - pos_rate) / (1 - base_rate)))
    )
    significant = ngram_stats.where(
        (n * pos_rate > 1)
        & (pos_rate > base_rate)
        & (log_likelihood_ratio > _SIGNIFICANCE_THRESHOLD)
    )
    return pd.Index(np.sort(significant.select("gram").toArrow()["gram"].to_numpy()))


def _hash_normalized_ngrams(texts: pa.Array) -> tuple[TokenizedTexts, np.ndarray]:
    """Return the lowercased words without punctuation, and a two-row array of their unigram and bigram hashes."""
    words = split_words(texts, LETTERS_AND_DIGITS, lower=True)
    return words, np.stack(_hash_ngrams(words, words.hashes())).view(np.int64)


def _hash_ngrams(
    words: TokenizedTexts, tokens: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return tokens, combine_hashes(_lag_tokens(words, tokens), tokens)


def _count_features(
    words: TokenizedTexts, feature_ids: list[np.ndarray], n_features: int
) -> Features:
    """Count the occurrences of each feature per text, given arrays with one feature ID per word."""
    row_starts = np.arange(len(words.bounds)) * n_features
    offsets = row_starts[bounds_to_row_indices(words.bounds)]
    flat_indexes = np.concatenate(
        [row_starts[:-1], *[offsets + ids for ids in feature_ids]]
    )
    flat_indexes, counts = np.unique(flat_indexes, return_counts=True)
    bounds = flat_indexes.searchsorted(row_starts)
    return Features(
        flat_indexes - row_starts[bounds_to_row_indices(bounds)], counts, bounds
    )


def _lag_tokens(words: TokenizedTexts, tokens: np.ndarray) -> np.ndarray:
    shifted = np.roll(tokens, 1)
    shifted[words.bounds[:-1][words.counts > 0]] = 0
    return shifted


def _shapes(words: TokenizedTexts, repeats: np.ndarray) -> np.ndarray:
    """Hash the character classes of each word's first, middle and last byte, and whether it repeats the previous word."""
    data = np.frombuffer(words.data, np.uint8)
    positions = words.starts, (words.starts + words.ends - 1) // 2, words.ends - 1
    first, middle, last = (_BYTE_TO_SHAPE[data[position]] for position in positions)
    return mix64(first << 24 | middle << 16 | last << 8 | repeats)


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    *,
    max_examples: int = MAX_EXAMPLES,
    features: Featurizer = hashed_features,
    n_features: int = N_FEATURES,
    rounds: int = ROUNDS,
    epochs: int = EPOCHS,
    optimizer: Ftrl = Ftrl(),
) -> QualityModel:
    """Train a text classifier on the binary column ``label_col`` of ``labels``, joined on ``doc_id``.

    At most ``max_examples`` labelled IDs are sampled by hash. Each round makes ``epochs`` passes over
    them. Null labels, null IDs and labels without a matching document are ignored. Multiple labels for
    one ID are averaged, and documents are deduplicated. With no examples, all weights are 0.
    """
    require_positive(
        max_examples=max_examples,
        n_features=n_features - 1,
        rounds=rounds,
        epochs=epochs,
    )
    shards, n_examples = _shard_examples(docs, labels, label_col, max_examples)
    (weights,) = _train(
        shards, features, n_features, [optimizer], rounds if n_examples else 0, epochs
    )
    return QualityModel(weights, n_examples, features)


def _shard_examples(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_examples: int,
    *extra_cols: Column,
) -> tuple[DataFrame, int]:
    """Return the training examples, each with a ``shard`` and a sort key ``turn``, and the number of examples."""
    texts = docs.select(doc_id().alias("doc_id"), text().alias("text"), *extra_cols)
    labelled = (
        labels.groupBy(doc_id().alias("doc_id"))
        .agg(avg(col(label_col).cast("double")).alias("label"))
        .where(col("label").between(0, 1))
        .join(texts, "doc_id", "left_semi")
    )
    sampled = bounded_sample(labelled, max_examples, "doc_id")
    examples = materialize(
        lookup_join(
            texts, materialize(sampled), "doc_id", allowance=SMALL_TABLE_BYTES
        ).distinct()
    )
    n_examples, n_bytes = examples.agg(count("*"), F.sum(octet_length("text"))).first()
    sort_key = xxhash64("doc_id", "text")
    shard = pmod(sort_key, lit(math.ceil((n_bytes or 1) / _SHARD_BYTES)))
    return (
        examples.withColumns({"turn": sort_key, "shard": shard}).drop("doc_id"),
        n_examples,
    )


def _train(
    shards: DataFrame,
    features: Featurizer,
    n_features: int,
    optimizers: Sequence[Ftrl],
    rounds: int,
    epochs: int,
) -> list[np.ndarray]:
    """Train one weight vector per optimizer."""
    state = np.zeros((len(optimizers), 2, n_features))
    for _ in range(rounds):
        state = state + _train_round(shards, state, features, optimizers, epochs)
    return [
        optimizer.weights(*optimizer_state).astype(np.float32)
        for optimizer, optimizer_state in zip(optimizers, state)
    ]


def _train_round(
    shards: DataFrame,
    state: np.ndarray,
    features: Featurizer,
    optimizers: Sequence[Ftrl],
    epochs: int,
) -> np.ndarray:
    """Train on every shard and return the mean delta of each optimizer's state."""
    broadcast_state = shards.sparkSession.sparkContext.broadcast(state)

    def train_shard(shard: pa.Table) -> pa.Table:
        local_state = broadcast_state.value.copy()
        examples = []
        for batch in split_text_batches(shard.sort_by("turn").to_batches()):
            indexes, values, bounds = features(batch["text"], local_state.shape[-1])
            examples += zip(
                np.split(indexes, bounds[1:]),
                np.split(values, bounds[1:]),
                batch["label"].to_pylist(),
            )
        for optimizer, optimizer_state in zip(optimizers, local_state):
            for example in examples * epochs:
                optimizer.update(optimizer_state, *example)
        return pa.Table.from_batches(
            [encode_sparse_delta(local_state - broadcast_state.value, len(examples))]
        )

    mean_delta = average_sparse_deltas(
        shards.groupBy("shard").applyInArrow(train_shard, DELTA_SCHEMA), state.size
    )
    broadcast_state.destroy()
    return mean_delta.reshape(state.shape)


def with_quality_score(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Add a ``score`` from 0 to 1 for each full text, and ``predicted``: 1 if it is at least ``min_score``, else 0.

    Null and empty texts are scored by the intercept alone. Identical texts get identical scores, regardless
    of length. Existing columns with the same names are replaced, and empty input gives an empty result.
    """
    weights = docs.sparkSession.sparkContext.broadcast(model.weights)
    score_udf = make_text_udf(
        partial(_score_batch, weights, model.features, min_score),
        "score double, predicted int",
    )
    return flatten_struct(docs, score_udf(text()))


def _score_batch(
    weights: Broadcast, features: Featurizer, min_score: float, texts: pa.Array
) -> Fields:
    indexes, values, bounds = features(texts, len(weights.value))
    scores = sigmoid(row_sums(weights.value[indexes] * values, bounds, np.float64))
    return {"score": scores, "predicted": (scores >= min_score).astype(np.int32)}


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the documents scoring at least ``min_score``, unchanged. A model with no examples drops nothing."""
    return _filter_by_prediction(1, docs, model, min_score)


def drop_flagged(
    docs: DataFrame, model: QualityModel, min_score: float | None = None
) -> DataFrame:
    """Like :func:`drop_low_quality`, but keep documents scoring below ``min_score`` (default: the model's threshold)."""
    return _filter_by_prediction(
        0, docs, model, model.threshold if min_score is None else min_score
    )


def _filter_by_prediction(
    label: int, docs: DataFrame, model: QualityModel, min_score: float
) -> DataFrame:
    if not model.n_examples:
        return docs
    wrapped = docs.select(struct("*").alias("row"), "text")
    return (
        with_quality_score(wrapped, model, min_score)
        .where(col("predicted") == label)
        .select("row.*")
    )


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the fixed 25% holdout set used for evaluation. False for null IDs."""
    return (crc32(doc_id().cast("string")) % 4).eqNullSafe(2)


def train_on_label_table(
    docs: DataFrame, data_dir: str, max_examples: int = MAX_EXAMPLES
) -> QualityModel:
    """Train on the ``labels`` table in ``data_dir``, excluding the held-out IDs."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels")
    return train_classifier(
        docs, labels.where(~is_held_out()), max_examples=max_examples
    )


def train_on_toxic_labels(
    docs: DataFrame, data_dir: str, max_examples: int = MAX_EXAMPLES
) -> QualityModel:
    """Like :func:`train_on_label_table`, but for the ``toxic`` label. If that column is missing, there are no examples.

    Feature selection and regularisation apply across all examples rather than per shard, so more labels let
    the model learn rarer words. The L1 penalty and the threshold are tuned on a validation fold, with recall
    macro-averaged over ``lang`` if that column exists. The model is then refit on all examples, including
    that fold. A text without any significant unigram or bigram is never flagged.
    """
    require_positive(max_examples=max_examples)
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels").where(
        ~is_held_out()
    )
    if "toxic" not in labels.columns:
        labels = labels.withColumn("toxic", lit(None))
    language = (
        (col("lang") if "lang" in docs.columns else lit(None))
        .cast("string")
        .alias("lang")
    )
    shards, n_examples = _shard_examples(docs, labels, "toxic", max_examples, language)
    if not n_examples:
        return QualityModel(np.zeros(N_FEATURES, np.float32), 0, hashed_features)
    is_validation = pmod(xxhash64("turn"), lit(_N_FOLDS)) == 0
    penalty, margin = _tune_hyperparameters(
        shards.where(~is_validation), shards.where(is_validation)
    )
    features, (weights,) = _train_on_presence_features(shards, [penalty])
    return QualityModel(
        weights, n_examples, features, float(sigmoid(float(weights[0]) + margin))
    )


def _train_on_presence_features(
    shards: DataFrame, penalties: Sequence[float]
) -> tuple[Featurizer, list[np.ndarray]]:
    """Return the featurizer and one trained weight vector per L1 penalty."""
    significant_ngrams = select_significant_ngrams(shards)
    features = partial(presence_features, significant_ngrams)
    n_shards = max(shards.select("shard").distinct().count(), 1)
    optimizers = [
        Ftrl(beta=1, l1=penalty).summed_over(n_shards) for penalty in penalties
    ]
    return features, _train(
        shards, features, len(significant_ngrams) + 1, optimizers, ROUNDS, EPOCHS
    )


def _tune_hyperparameters(
    train_df: DataFrame, validation_df: DataFrame
) -> tuple[float, float]:
    """Return the best L1 penalty on the validation set, and the logit margin over the intercept that flags a text."""
    features, candidate_weights = _train_on_presence_features(
        train_df, _TOXIC_PENALTIES
    )

    def compute_logit_offsets(texts: pa.Array) -> Fields:
        indexes, _, bounds = features(texts, len(candidate_weights[0]))
        weight_sums = [
            row_sums(weights[indexes] * (indexes > 0), bounds, np.float64)
            for weights in candidate_weights
        ]
        return {"evidence": np.transpose(weight_sums).tolist()}

    logit_offsets_col = make_text_udf(compute_logit_offsets, "evidence array<double>")(
        text()
    )["evidence"].alias("evidence")
    rows = validation_df.select("label", "lang", logit_offsets_col).collect()
    labels = np.array([row.label for row in rows])
    languages = np.array([row.lang or "" for row in rows])
    logit_offsets = np.reshape(
        [row.evidence for row in rows], (len(rows), len(candidate_weights))
    )
    f1_scores, margins = zip(
        *[_find_best_margin(offsets, labels, languages) for offsets in logit_offsets.T]
    )
    best_index = np.argmax(f1_scores)
    return _TOXIC_PENALTIES[best_index], margins[best_index]


def _find_best_margin(
    logit_offsets: np.ndarray, labels: np.ndarray, languages: np.ndarray
) -> tuple[float, float]:
    """Return the best F1 score, with recall macro-averaged over languages, and the margin that achieves it."""
    thresholds, threshold_indexes = np.unique(
        np.append(logit_offsets.clip(min=0), 0), return_inverse=True
    )
    if not labels[logit_offsets > 0].any():
        return 0, _DEFAULT_MARGIN

    def sum_above_thresholds(values: np.ndarray) -> np.ndarray:
        return np.bincount(threshold_indexes[:-1], values)[:0:-1].cumsum()[::-1]

    language_ids = np.unique(languages, return_inverse=True)[1]
    n_toxic = np.bincount(language_ids, labels)
    recall = sum_above_thresholds(
        labels / np.where(n_toxic, n_toxic, 1)[language_ids]
    ) / np.count_nonzero(n_toxic)
    precision = sum_above_thresholds(labels) / sum_above_thresholds(
        np.ones(len(labels))
    )
    # Round so that floating-point error, which depends on row order, does not break ties.
    f1_scores = np.round(
        2 * precision * recall / np.maximum(precision + recall, 1e-12), 9
    )
    best_index = f1_scores.argmax()
    return f1_scores[best_index], float(thresholds[best_index : best_index + 2].mean())


def run_quality_scores(
    spark: SparkSession,
    data_dir: str,
    min_score: float = MIN_SCORE,
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Train on the quality labels of the 75% of IDs that are not held out, then score every document."""
    docs = read_corpus_table(spark, data_dir)
    scored = with_quality_score(
        docs, train_on_label_table(docs, data_dir, max_examples), min_score
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )
