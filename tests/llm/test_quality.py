"""Tests for the quality classifier: FTRL updates, held-out accuracy and data leakage."""

import math
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    make_df,
    generate_text,
    read_sample_rows,
)
from tidebook.llm.documents import read_corpus_table
from tidebook.llm.quality import (
    Ftrl,
    drop_flagged,
    drop_low_quality,
    hashed_features,
    is_held_out,
    run_quality_scores,
    train_classifier,
    train_on_toxic_labels,
    with_quality_score,
)


def make_labels_df(spark, rows):
    return make_df(spark, rows, doc_id=pa.int64(), quality=pa.int32())


def make_junk_text(text):
    """Return a synthetic low-quality version of the text."""
    return text.upper().replace(" ", "!! ")


@pytest.fixture(scope="module")
def scores(spark, small_dir):
    return run_quality_scores(spark, small_dir).collect()


def test_ftrl_updates_match_hand_computed_values():
    optimizer = Ftrl(alpha=1, beta=1, l1=0.1, l2=0)
    state = np.zeros((2, 3))
    optimizer.update(state, np.array([0, 1]), np.array([1, 0.1]), 1)
    assert optimizer.weights(*state) == pytest.approx([0.4 / 1.5, 0, 0])
    optimizer.update(state, np.array([0]), np.array([1.0]), 0)
    gradient = 1 / (1 + math.exp(-0.4 / 1.5))
    squared_gradient_sum = 0.25 + gradient**2
    assert state[:, 0] == pytest.approx(
        [
            -0.5 + gradient - (math.sqrt(squared_gradient_sum) - 0.5) * 0.4 / 1.5,
            squared_gradient_sum,
        ]
    )


def test_features_depend_on_word_order_but_not_on_adjacent_rows():
    def get_last_row_features(*texts):
        indexes, values, offsets = hashed_features(pa.array(texts), 2**18)
        return dict(zip(indexes[offsets[-2] :], values[offsets[-2] :]))

    assert (
        get_last_row_features("a b c")
        == get_last_row_features("a", None, "a b c")
        != get_last_row_features("a c b")
    )


def test_predicts_held_out_labels(small_dir, scores):
    labels = dict(read_sample_rows(small_dir, "labels", ["doc_id", "quality"]))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in scores
    )
    assert all(row.predicted == (row.score >= 0.7) for row in scores)
    for label in (0, 1):
        predictions = [
            row.predicted
            for row in scores
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) > 0.9 * len(predictions)


def test_scores_are_independent_of_held_out_labels_and_extra_columns(
    spark, small_dir, tmp_path, scores
):
    flipped_quality = when(is_held_out(), 1 - col("quality")).otherwise(col("quality"))
    labels_df, docs = (
        read_corpus_table(spark, small_dir, name) for name in ("labels", "documents")
    )
    labels_df.withColumn("quality", flipped_quality).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs.select("doc_id", "text").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_same_rows(run_quality_scores(spark, tmp_path), scores)


def test_trains_on_capped_sample_across_multiple_shards(spark, monkeypatch):
    monkeypatch.setattr("tidebook.llm.quality._SHARD_BYTES", 10_000)
    docs = make_df(
        spark,
        [
            (n, generate_text(n, 50) if n % 3 else make_junk_text(generate_text(n, 50)))
            for n in range(300)
        ],
    )
    model = train_classifier(
        docs,
        make_labels_df(spark, [(n, int(n % 3 > 0)) for n in range(900)]),
        max_examples=120,
    )
    assert model.n_examples == 120
    assert sorted(row.doc_id for row in drop_low_quality(docs, model).collect()) == [
        n for n in range(300) if n % 3
    ]


def test_flags_toxic_word_at_any_text_length_despite_label_noise(spark, tmp_path):
    # The toxic word is synthetic. Documents 1 and 2 are deliberately mislabeled.
    docs = make_df(
        spark,
        [
            (n, generate_text(n, 40) + ("" if n % 5 else " snollygob"))
            for n in range(300)
        ],
    )
    labels = [(n, int(n % 5 == 0 or n in (1, 2))) for n in range(300)]
    make_df(spark, labels, doc_id=pa.int64(), toxic=pa.int32()).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    model = train_on_toxic_labels(docs, tmp_path)
    long_text = " ".join(f"word{n}" for n in range(400_000))
    test_df = make_df(
        spark,
        [
            (1, generate_text(1, 40)),
            (2, long_text),
            (3, None),
            (4, f"{long_text} SNOLLYGOB!"),
            (5, "you snollygob"),
        ],
    )
    assert sorted(row.doc_id for row in drop_flagged(test_df, model).collect()) == [
        1,
        2,
        3,
    ]


@pytest.mark.parametrize("shard_bytes", [20_000, 2**22])
def test_flags_rare_toxic_words_regardless_of_shard_size(
    spark, tmp_path, monkeypatch, shard_bytes
):
    # The toxic words are synthetic: one language has a single frequent word, the other has 30 rare ones.
    monkeypatch.setattr("tidebook.llm.quality._SHARD_BYTES", shard_bytes)
    toxic_word_by_doc = {
        n: f"grummel{n // 10 % 30}" if n % 10 else "snollygob"
        for n in range(0, 3300, 5)
    }
    rows = [
        (
            n,
            f"{generate_text(n, 20)} {toxic_word_by_doc.get(n, '')}",
            "de" if n % 2 else "en",
        )
        for n in range(3300)
    ]
    docs = make_df(spark, rows, doc_id=pa.int64(), text=pa.string(), lang=pa.string())
    labels = [(n, int(n in toxic_word_by_doc)) for n in range(3000)]
    make_df(spark, labels, doc_id=pa.int64(), toxic=pa.int32()).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    filtered_df = drop_flagged(
        docs.filter("doc_id >= 3000"), train_on_toxic_labels(docs, tmp_path)
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        n for n in range(3000, 3300) if n not in toxic_word_by_doc
    ]


@pytest.mark.parametrize("labels", [[(4, 1)], [(1, 0), (4, 0), (6, 1), (7, None)]])
def test_flags_nothing_when_no_word_predicts_toxic_label(
    spark, tmp_path, odd_docs, labels
):
    make_df(spark, labels, doc_id=pa.int64(), toxic=pa.int32()).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert drop_flagged(
        odd_docs, train_on_toxic_labels(odd_docs, tmp_path)
    ).count() == len(EDGE_CASE_ROWS)


def test_handles_edge_case_rows_and_labels(spark, odd_docs):
    labels_df = make_labels_df(
        spark,
        [(1, 0), (2, 0), (4, 0), (4, 1), (6, 1), (7, 1), (8, None), (None, 1), (99, 0)],
    )
    model = train_classifier(odd_docs, labels_df)
    assert model.n_examples == 5
    rows = with_quality_score(odd_docs, model).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and all(0 <= row.score <= 1 for row in rows)
    assert len({(row.text, row.score) for row in rows}) == len(
        {text for _, text in EDGE_CASE_ROWS}
    )
    assert len({row.score for row in rows if row.doc_id in (1, 2, 3)}) == 1

    filtered_df = drop_low_quality(odd_docs, model)
    assert_same_rows(
        filtered_df.select("doc_id", "text"),
        [(row.doc_id, row.text) for row in rows if row.predicted],
    )
    assert_extra_columns_preserved(filtered_df)


def test_keeps_all_rows_when_training_set_is_empty(spark, odd_docs, no_docs):
    model = train_classifier(no_docs, make_labels_df(spark, [(1, 1)]))
    assert with_quality_score(no_docs, model).collect() == []
    assert {row.score for row in with_quality_score(odd_docs, model).collect()} == {0.5}
    assert drop_low_quality(odd_docs, model).count() == len(EDGE_CASE_ROWS)
