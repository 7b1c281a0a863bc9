"""Tests that line deduplication removes only the later occurrences of each three-line window."""

import random

import pytest

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    SHARED_TEXT,
    assert_extra_columns_preserved,
    make_df,
    read_sample_rows,
)
from tidebook.llm.line_dedup import (
    drop_repeated_lines,
    remove_repeated_lines,
    run_line_dedup,
)


def brute_force_line_dedup(rows):
    seen, expected = set(), []
    for doc_id, text in sorted(rows):
        lines = text.split("\n")
        non_blank = [
            (line_no, line.strip())
            for line_no, line in enumerate(lines)
            if line.strip()
        ]
        removed_line_nos = set()
        for (first, a), (_, b), (last, c) in zip(
            non_blank, non_blank[1:], non_blank[2:]
        ):
            if (a, b, c) in seen:
                removed_line_nos.update(range(first, last + 1))
            seen.add((a, b, c))
        deduped_text = "\n".join(
            line
            for line_no, line in enumerate(lines)
            if line_no not in removed_line_nos
        )
        expected.append(
            (doc_id, deduped_text, len(lines) if text else 0, len(removed_line_nos))
        )
    return expected


def test_removes_duplicate_windows(spark):
    rows = [
        (1, "a\nb\nc\nd"),
        (2, "x\n a\r\n\nb\nc\nd\ny"),
        (3, "a\nb\nz\nc\nd"),
        (4, "p\nq\nr\np\nq\nr\n"),
    ]
    result = (
        remove_repeated_lines(make_df(spark, rows))
        .orderBy("doc_id")
        .select("text", "removed")
        .collect()
    )
    assert result == [
        ("a\nb\nc\nd", []),
        ("x\ny", [(1, 6)]),
        ("a\nb\nz\nc\nd", []),
        ("p\nq\nr\n", [(3, 6)]),
    ]


@pytest.mark.usefixtures("at_scale")
def test_handles_skew_from_window_shared_by_most_documents(spark):
    rng = random.Random(3)
    fragments = ["a", "b", "c", "", " ", "hot\nline\nwindow", "hot\nline\nwindow"]
    rows = [
        (doc_id, "\n".join(rng.choices(fragments, k=rng.randint(0, 9))))
        for doc_id in range(400, 0, -1)
    ]
    assert_same_rows(
        remove_repeated_lines(make_df(spark, rows)).drop("removed"),
        brute_force_line_dedup(rows),
    )


def test_job_matches_brute_force_on_sample_data(spark, tiny_dir):
    assert_same_rows(
        run_line_dedup(spark, tiny_dir),
        brute_force_line_dedup(read_sample_rows(tiny_dir)),
    )


def test_handles_edge_case_rows(odd_docs):
    changed_texts = {
        (6, SHARED_TEXT): "",
        (None, SHARED_TEXT): "",
        EDGE_CASE_ROWS[-1]: LONG_TEXT,
    }
    result = remove_repeated_lines(odd_docs)
    assert_same_rows(
        result.select("doc_id", "text"),
        [(row[0], changed_texts.get(row, row[1])) for row in EDGE_CASE_ROWS],
    )
    assert (
        result.filter("doc_id IN (1, 2)").select("n_lines", "n_lines_removed").collect()
        == [(0, 0)] * 2
    )
    assert_extra_columns_preserved(result, "removed", "n_lines")


def test_drop_repeated_lines_preserves_schema_and_updates_n_chars(odd_docs):
    docs = odd_docs.selectExpr("*", "-1 AS n_chars")
    result = drop_repeated_lines(docs)
    unchanged_rows = [
        (doc_id, -1)
        for doc_id, text in EDGE_CASE_ROWS[:-1]
        if text != SHARED_TEXT or doc_id == -5
    ]
    assert result.dtypes == docs.dtypes
    assert_same_rows(
        result.select("doc_id", "n_chars"), [*unchanged_rows, (2**62, len(LONG_TEXT))]
    )
    assert_extra_columns_preserved(result)


def test_handles_empty_input(no_docs):
    assert remove_repeated_lines(no_docs).collect() == []
