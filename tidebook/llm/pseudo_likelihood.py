"""Score documents by masked pseudo-likelihood (Salazar et al., "Masked language model scoring", 2020).

Each word is masked in turn and predicted from its left and right context. The document's score is the
sum of those log-probabilities.

A hierarchical softmax keeps large vocabularies cheap: the network predicts a word's class, then the
path to the word in that class's tree. The most frequent words each get their own class. All others are
grouped by their last two bytes, which capture inflection and punctuation. Tree leaves and spelling
embeddings are indexed by independent hashes, and their number grows with the square root of the
vocabulary size. Words that collide in a leaf split its probability in proportion to their counts.

Word counts are exact. Counts of the most frequent words are broadcast to tasks, while those of the
long tail, which grows with the corpus, stay in a DataFrame and are joined.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    exp,
    explode,
    floor,
    isnull,
    lit,
    log,
    log2,
    pmod,
    shiftright,
    try_divide,
    xxhash64,
    zeroifnull,
)

from tidebook.llm.arrays import (
    lengths_to_bounds,
    row_sums,
    bounds_to_row_indices,
    mix64,
    to_list_array,
)
from tidebook.llm.batches import Fields, make_text_udf, split_text_batches
from tidebook.llm.documents import (
    DOC_KEY_COLUMNS,
    join_results,
    select_keyed_text,
    read_corpus_table,
    text,
)
from tidebook.llm.learning import (
    BLOCK_DELTA_SCHEMA,
    Adam,
    RowAdagrad,
    encode_block_delta,
    average_block_deltas,
)
from tidebook.llm.window_network import WindowNetwork
from tidebook.llm.word_network import Masked, WordNetwork
from tidebook.llm.words import split_words
from tidebook.operators.joins import lookup_join
from tidebook.storage.scratch import materialize
from tidebook.validation import require_positive, require_fraction

VOCABULARY_SIZE = 2**18
MASK_RATE = 0.15
ROUNDS = 4

_OWN_CLASSES, _ENDING_CLASSES = 64, 64
_OWN_INPUTS, _ENDINGS = 2048, 1024
_PADDING_ID = _OWN_INPUTS + _ENDINGS
_COUNT_BATCH_BYTES = 16 * 2**20
_TRAINING_BATCH, _SCORING_BATCH = 256, 1024
_LEARNING_RATE, _ROW_RATE_FACTOR = 0.01, 20
_LEAF_SHIFT, _SPELLING_SHIFT = 10, 36
_LEAVES_PER_ROOT = 16


class Vocabulary(NamedTuple):
    """The most frequent words in rank order, their counts, and the total token count of each class."""

    words: pd.Index
    counts: np.ndarray
    class_counts: np.ndarray

    def encode(
        self, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return each token's input ID, class ID, probability within its class, and in-vocabulary flag.

        Out-of-vocabulary (OOV) words are given a count of 1.
        """
        ranks = self.words.get_indexer(tokens)
        in_vocab = ranks >= 0
        input_ids = np.where(
            in_vocab & (ranks < _OWN_INPUTS),
            ranks,
            _OWN_INPUTS + (tokens & _ENDINGS - 1),
        )
        class_ids = np.where(
            in_vocab & (ranks < _OWN_CLASSES),
            ranks,
            _OWN_CLASSES + (tokens & _ENDING_CLASSES - 1),
        )
        counts = np.ones(len(tokens))
        counts[in_vocab] = self.counts[ranks[in_vocab]]
        return input_ids, class_ids, counts / self.class_counts[class_ids], in_vocab


class LanguageModel(NamedTuple):
    """A trained model that can score any documents. ``word_counts`` holds the count ``n`` of every ``word``."""

    vocabulary: Vocabulary
    word_counts: DataFrame
    network: WordNetwork
    parameters: np.ndarray


def train_language_model(
    docs: DataFrame,
    *,
    vocabulary_size: int = VOCABULARY_SIZE,
    radius: int = 2,
    masked_share: float = MASK_RATE,
    rounds: int = ROUNDS,
    seed: int = 0,
) -> LanguageModel:
    """Count the words in the corpus, then train the network for one epoch.

    Text is split on ASCII whitespace, and A to Z are lowercased. As usual for masked language models,
    training masks a random fraction (``masked_share``) of the words. The epoch is split into ``rounds``:
    in each, every task trains a local copy on a subset of its documents, and the copies are averaged.
    Training is deterministic for a given partitioning and seed. Duplicate rows are not removed.

    ``vocabulary_size`` is the number of word counts broadcast to tasks. It trades memory against shuffle
    size and does not affect scores.
    """
    require_positive(vocabulary_size=vocabulary_size, radius=radius, rounds=rounds)
    require_fraction(masked_share=masked_share)
    texts = docs.select(text().alias("text"))
    word_counts = materialize(
        texts.mapInArrow(_count_partition_tokens, "word long, n long")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )
    vocabulary = _build_vocabulary(word_counts, max(vocabulary_size, _OWN_INPUTS))
    network = _build_network(word_counts, vocabulary, radius)
    parameters = network.initial(
        vocabulary.class_counts / vocabulary.class_counts.sum(), seed
    )

    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(tuple(vocabulary))
    for round_index in range(rounds):
        round_texts = texts.where(pmod(xxhash64("text"), lit(rounds)) == round_index)
        learning_rate = _LEARNING_RATE * (1 - round_index / rounds)
        train_fn = partial(
            _train_partition,
            broadcast_vocab,
            network,
            parameters,
            masked_share,
            learning_rate,
            (seed, round_index),
        )
        parameters = parameters + average_block_deltas(
            round_texts.mapInArrow(train_fn, BLOCK_DELTA_SCHEMA), len(parameters)
        )
    return LanguageModel(vocabulary, word_counts, network, parameters)


def compute_pseudo_likelihoods(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's key, ``n_tokens``, total ``pseudo_log_likelihood`` and per-token ``pseudo_perplexity``.

    A text that is null or has no words gets a log-likelihood of 0 and a null perplexity. Words not seen
    in training get a count of 1. Long texts are not truncated, duplicate rows are preserved, other
    columns are ignored, and empty input gives an empty result.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(tuple(model.vocabulary))
    schema = "n_tokens long, partial_score double, unlisted array<long>"
    score_udf = make_text_udf(
        partial(_score_batch, broadcast_vocab, model.network, model.parameters), schema
    )
    scored = materialize(
        select_keyed_text(docs)
        .select(*DOC_KEY_COLUMNS, score_udf("text").alias("score"))
        .select(*DOC_KEY_COLUMNS, "score.*")
    )
    broadcast_vocab.destroy()

    oov_corrections = _compute_oov_correction(scored, model.word_counts)
    log_likelihood = col("partial_score") + zeroifnull("log_counts")
    return join_results(
        scored.drop("unlisted"), oov_corrections, text_hash=col("text_hash")
    ).select(
        *DOC_KEY_COLUMNS,
        "n_tokens",
        log_likelihood.alias("pseudo_log_likelihood"),
        exp(-try_divide(log_likelihood, "n_tokens")).alias("pseudo_perplexity"),
    )


def with_pseudo_likelihood(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the columns from :func:`compute_pseudo_likelihoods`, replacing existing columns of the same name."""
    return join_results(
        docs, compute_pseudo_likelihoods(docs, model).dropDuplicates(DOC_KEY_COLUMNS)
    )


def _compute_oov_correction(scored: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Compute each document's score correction from using the true counts of its OOV words instead of 1."""
    oov_words = scored.select(*DOC_KEY_COLUMNS, explode("unlisted").alias("word"))
    # Decimal sums are order-independent, so identical texts get identical corrections.
    log_counts = lookup_join(oov_words, word_counts.where("n > 1"), "word").select(
        *DOC_KEY_COLUMNS, log("n").cast("decimal(8, 6)")
    )
    # Duplicate rows each contribute their words. Add one null gain per row to count the copies and divide them out.
    combined = log_counts.toDF(*DOC_KEY_COLUMNS, "gain").unionByName(
        scored.select(*DOC_KEY_COLUMNS), allowMissingColumns=True
    )
    return combined.groupBy(*DOC_KEY_COLUMNS).agg(
        (F.sum("gain") / count_if(isnull("gain"))).cast("double").alias("log_counts")
    )


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return word hashes, with a hash of the word's suffix in the low bits, and their row bounds."""
    words = split_words(texts, lower=True)
    data = np.frombuffer(words.data, np.uint8)
    suffixes = (
        data[np.maximum(words.ends - 2, words.starts)].astype(np.uint64) << 8
        | data[words.ends - 1]
    )
    return (words.hashes() * _ENDINGS | mix64(suffixes) & _ENDINGS - 1).view(
        np.int64
    ), words.bounds


def _build_context_windows(
    input_ids: np.ndarray, bounds: np.ndarray, radius: int, positions: np.ndarray
) -> np.ndarray:
    """Return the input IDs on both sides of each position, padded so that no window crosses into another text."""
    padded_positions = (
        np.arange(len(input_ids)) + (bounds_to_row_indices(bounds) + 1) * radius
    )
    padded = np.full(len(input_ids) + len(bounds) * radius, _PADDING_ID)
    padded[padded_positions] = input_ids
    centres = padded_positions[positions]
    return np.column_stack(
        [padded[centres + offset] for offset in range(-radius, radius + 1) if offset]
    )


def _count_partition_tokens(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches, _COUNT_BATCH_BYTES):
        tokens = np.concatenate(
            [_hash_tokens(chunk["text"])[0] for chunk in split_text_batches([batch])]
        )
        yield pa.record_batch(
            list(np.unique(tokens, return_counts=True)), ["word", "n"]
        )


def _find_most_frequent_words(
    word_counts: DataFrame, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top words and their counts, prefiltering by histogram so the long tail is not sent to one task."""
    count_bin = floor(4 * log2("n")).alias("step")
    histogram = sorted(word_counts.groupBy(count_bin).count().collect(), reverse=True)
    running_totals = accumulate(n_words for _, n_words in histogram)
    min_bin = next(
        (row.step for row, total in zip(histogram, running_totals) if total >= size), 0
    )
    top_words = (
        word_counts.where(count_bin >= min_bin)
        .orderBy(desc("n"), "word")
        .limit(size)
        .toArrow()
    )
    return top_words["word"].to_numpy(), top_words["n"].to_numpy().astype(np.float64)


def _build_vocabulary(word_counts: DataFrame, size: int) -> Vocabulary:
    words, counts = _find_most_frequent_words(word_counts, size)
    # Add-one smoothing reserves probability mass for unseen words in every suffix class.
    suffix_counts = np.ones(_ENDING_CLASSES)
    for suffix_class, n_tokens in (
        word_counts.groupBy(pmod("word", lit(_ENDING_CLASSES))).sum("n").collect()
    ):
        suffix_counts[suffix_class] += n_tokens
    top_counts = counts[:_OWN_CLASSES]
    suffix_counts -= np.bincount(
        words[: len(top_counts)] % _ENDING_CLASSES, top_counts, _ENDING_CLASSES
    )
    class_counts = np.append(
        np.pad(top_counts, (0, _OWN_CLASSES - len(top_counts)), constant_values=1),
        suffix_counts,
    )
    return Vocabulary(pd.Index(words), counts, class_counts)


def _build_network(
    word_counts: DataFrame, vocabulary: Vocabulary, radius: int
) -> WordNetwork:
    depth = max(
        1,
        int(
            _LEAVES_PER_ROOT * math.sqrt(word_counts.count()) / _ENDING_CLASSES
        ).bit_length(),
    )
    suffix_class = pmod("word", lit(_ENDING_CLASSES))
    leaf = suffix_class * 2**depth + pmod(
        shiftright("word", _LEAF_SHIFT), lit(2**depth)
    )
    suffix_class_words = word_counts.where(
        ~col("word").isin(vocabulary.words[:_OWN_CLASSES].tolist())
    )
    leaf_totals = (
        suffix_class_words.groupBy(leaf.alias("leaf"))
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    # Spread each class's pseudocount for unseen words evenly over its leaves.
    leaf_counts = np.full(_ENDING_CLASSES << depth, 0.5**depth)
    leaf_counts[leaf_totals["leaf"].to_numpy()] += leaf_totals["n"].to_numpy()
    window_network = WindowNetwork(
        _PADDING_ID + 1, _OWN_CLASSES + _ENDING_CLASSES, radius
    )
    return WordNetwork.over(window_network, leaf_counts, depth)


def _build_masked_batch(
    network: WordNetwork,
    tokens: np.ndarray,
    bounds: np.ndarray,
    input_ids: np.ndarray,
    class_ids: np.ndarray,
    positions: np.ndarray,
) -> Masked:
    """Build the network inputs and targets for predicting the tokens at ``positions``."""
    input_id_mask = 2**_SPELLING_SHIFT - 1
    neighbours = _build_context_windows(
        tokens & ~input_id_mask | input_ids, bounds, network.window.radius, positions
    )
    contexts = neighbours & input_id_mask
    leaf_offsets = tokens[positions] >> _LEAF_SHIFT & 2**network.depth - 1
    leaves = np.maximum(
        class_ids[positions] - _OWN_CLASSES << network.depth | leaf_offsets, -1
    )
    return Masked(
        contexts,
        neighbours >> _SPELLING_SHIFT & len(network.odds) - 1,
        class_ids[positions],
        leaves,
    )


def _train_partition(
    shared: Broadcast,
    network: WordNetwork,
    start: np.ndarray,
    masked_share: float,
    rate: float,
    seed: tuple[int, int],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    vocabulary = Vocabulary(*shared.value)
    parameters = start.copy()
    dense, *tables = network.split(parameters)
    optimizers = Adam(dense, rate), *[
        RowAdagrad(table, _ROW_RATE_FACTOR * rate) for table in tables
    ]
    rng, n_masked = np.random.default_rng(seed), 0
    for batch in split_text_batches(batches):
        tokens, bounds = _hash_tokens(batch["text"])
        input_ids, class_ids, _, _ = vocabulary.encode(tokens)
        masked_positions = rng.permutation(
            np.flatnonzero(rng.random(len(tokens)) < masked_share)
        )
        for minibatch in _build_masked_batch(
            network, tokens, bounds, input_ids, class_ids, masked_positions
        ).batches(_TRAINING_BATCH):
            network.learn(parameters, minibatch, optimizers)
        n_masked += len(masked_positions)
    if n_masked:
        yield encode_block_delta(parameters - start, n_masked)


def _score_batch(
    shared: Broadcast, network: WordNetwork, parameters: np.ndarray, texts: pa.Array
) -> Fields:
    tokens, bounds = _hash_tokens(texts)
    input_ids, class_ids, in_class_probs, in_vocab = Vocabulary(*shared.value).encode(
        tokens
    )
    batches = _build_masked_batch(
        network, tokens, bounds, input_ids, class_ids, np.arange(len(tokens))
    ).batches(_SCORING_BATCH)
    scores = np.log(in_class_probs) + np.concatenate(
        [[], *[network.log_gains(parameters, batch) for batch in batches]]
    )
    return {
        "n_tokens": np.diff(bounds),
        "partial_score": row_sums(scores, bounds, np.float64),
        "unlisted": to_list_array(
            tokens[~in_vocab], lengths_to_bounds(~in_vocab)[bounds]
        ),
    }


def run_pseudo_likelihood(
    spark: SparkSession, data_dir: str, radius: int = 2, seed: int = 0
) -> DataFrame:
    """Train a masked language model on all documents, and score each by its pseudo-likelihood."""
    docs = read_corpus_table(spark, data_dir)
    return compute_pseudo_likelihoods(
        docs, train_language_model(docs, radius=radius, seed=seed)
    ).drop("text_hash")
