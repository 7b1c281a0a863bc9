"""Tests for benchmark decontamination, checking positional index search against a brute-force scan."""

import random

import pyarrow as pa
import pytest

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SHARED_TEXT,
    assert_extra_columns_preserved,
    assert_matches_corpus_sql,
    make_df,
    tokenize,
)
from tidebook.llm.decontamination import (
    CONTAMINATION_SQL,
    measure_contamination,
    drop_contaminated,
    run_decontamination,
)
from tidebook.llm.positional_index import build_index, find_phrases


def make_items_df(spark, rows):
    return make_df(spark, rows, item_id=pa.int64(), text=pa.string())


def brute_force_hits(rows, items, window, slop):
    hits = set()
    for doc_id, words in ((doc_id, text.split()) for doc_id, text in rows):
        for item_id, item_words in ((item_id, text.split()) for item_id, text in items):
            for phrase in (
                item_words[i : i + window]
                for i in range(max(len(item_words) - window, 0) + 1)
            ):
                for start in (i for i, word in enumerate(words) if word == phrase[0]):
                    end, remaining = start, list(phrase)
                    while remaining and end < min(
                        len(words), start + len(phrase) + slop
                    ):
                        remaining, end = (
                            remaining[words[end] == remaining[0] :],
                            end + 1,
                        )
                    hits |= (
                        set()
                        if remaining
                        else {
                            (doc_id, item_id, position)
                            for position in range(start, end)
                        }
                    )
    return hits


@pytest.mark.parametrize("slop", [0, 2])
def test_block_search_of_persisted_multi_segment_index_matches_brute_force(
    spark, tmp_path, slop
):
    rng = random.Random(slop)
    rows = [
        (n, " ".join(rng.choices("aaabbcde", k=rng.randint(0, 30)))) for n in range(120)
    ]
    items = [
        (n, " ".join(rng.choices("aabcdef", k=rng.randint(1, 8)))) for n in range(30)
    ]
    build_index(make_df(spark, rows), tmp_path / "index", segment_bytes=500)
    index = spark.read.parquet(str(tmp_path / "index"))
    matches = find_phrases(
        index, make_items_df(spark, items), 4, slop, block_bytes=150
    ).collect()
    hits = [
        (row.doc_id, row.item_id, position)
        for row in matches
        for position in range(row.start, row.end)
    ]
    assert sorted(hits) == sorted(brute_force_hits(rows, items, 4, slop))


def test_handles_case_punctuation_and_document_boundaries(spark):
    rows = [
        (1, "x ONE, two... Three_four!"),
        (2, "y one two"),
        (3, "three z"),
        (4, "Été one"),
        (5, "été"),
    ]
    items = make_items_df(
        spark, [(10, "one two three four"), (9, "two three four"), (2, "été")]
    )
    result = measure_contamination(
        build_index(make_df(spark, rows).coalesce(1)), items, window=3
    ).drop("text_hash")
    clean_rows = [
        (doc_id, n_words, 0, [], []) for doc_id, n_words in ((2, 3), (3, 2), (4, 2))
    ]
    expected = [
        (1, 5, 4, [9, 10], [(1, 5, 10), (2, 5, 9)]),
        *clean_rows,
        (5, 1, 1, [2], [(0, 1, 2)]),
    ]
    assert result.orderBy("doc_id").collect() == expected


def test_handles_edge_case_documents_and_benchmark_items(spark, odd_docs):
    passage = " ".join(tokenize(SHARED_TEXT)[-12:])
    items = make_items_df(
        spark, [(1, passage), (1, passage), (2, None), (3, "?!"), (None, "WORD")]
    )
    result = measure_contamination(build_index(odd_docs), items).select(
        "doc_id", "n_hit", "item_ids"
    )
    hits_by_text = {
        SHARED_TEXT: (12, [1]),
        EDGE_CASE_ROWS[-1][1]: (12, [1]),
        "word": (1, []),
    }
    assert_same_rows(
        result,
        [(doc_id, *hits_by_text.get(text, (0, []))) for doc_id, text in EDGE_CASE_ROWS],
    )

    clean_df = drop_contaminated(odd_docs, items)
    assert_same_rows(
        clean_df.select("doc_id", "text"),
        [row for row in EDGE_CASE_ROWS if row[1] not in hits_by_text],
    )
    assert_extra_columns_preserved(clean_df)


def test_handles_empty_inputs(spark, no_docs):
    assert (
        measure_contamination(
            build_index(no_docs), make_items_df(spark, [(1, "a")])
        ).collect()
        == []
    )
    assert drop_contaminated(
        make_df(spark, [(1, "a")]), make_items_df(spark, [])
    ).collect() == [(1, "a")]


def test_job_matches_reference_sql(spark, small_dir):
    assert_matches_corpus_sql(
        run_decontamination(spark, small_dir), CONTAMINATION_SQL, small_dir
    )
