"""End-to-end tests on a synthetic corpus: every stage is applied and clean documents are retained."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size, split

import corpus_pipeline
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    replace_random_words,
    make_df,
    lines,
    generate_text,
    tokenize,
)
from tidebook.llm.documents import read_corpus_table
from tidebook.storage.scratch import materialize

CLEAN_DOCS = {doc_id: lines(doc_id, 12) for doc_id in range(60)} | {
    60: generate_text("one line", 200)
}
JUNK_DOCS = {
    doc_id: generate_text(doc_id, 90).upper().replace(" ", "!! ")
    for doc_id in range(100, 120)
}
TOXIC_DOCS = {doc_id: f"{lines(doc_id, 12)} snollygob" for doc_id in range(61, 100)}
EXACT_COPY = 200
QUOTING = 201
NEAR_COPY = 202
LEAKING = 203
BENCHMARK_QUESTION = generate_text("question", 30)
INJECTED_DOCS = {
    EXACT_COPY: CLEAN_DOCS[1],
    QUOTING: f"{lines(2, 4)}\n{lines('own', 9)}",
    NEAR_COPY: replace_random_words(CLEAN_DOCS[60], 0, 2),
    LEAKING: f"{lines('leak', 9)} {' '.join(tokenize(BENCHMARK_QUESTION)[5:15])}",
}


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        (n, text, "en", f"source{n % 3}", len(text))
        for n, text in (CLEAN_DOCS | TOXIC_DOCS | JUNK_DOCS | INJECTED_DOCS).items()
    ]
    string_columns = dict.fromkeys(["text", "lang", "source"], pa.string())
    labels = [
        (n, int(n not in JUNK_DOCS), int(n in TOXIC_DOCS)) for n in range(20, 115)
    ]
    tables = {
        "documents": make_df(
            spark, rows, doc_id=pa.int64(), **string_columns, n_chars=pa.int64()
        ),
        "labels": make_df(
            spark, labels, doc_id=pa.int64(), quality=pa.int32(), toxic=pa.int32()
        ),
        "benchmark": make_df(
            spark, [(1, BENCHMARK_QUESTION)], item_id=pa.int64(), text=pa.string()
        ),
    }
    for name, df in tables.items():
        df.coalesce(2).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_removes_only_expected_documents(spark, data, monkeypatch):
    stage_inputs = []

    def spy_on(stage):
        def wrapper(session, docs, data_dir):
            assert docs.dtypes == read_corpus_table(spark, data).dtypes
            stage_inputs.append(
                dict(
                    docs.filter("n_chars = length(text)")
                    .select("doc_id", "text")
                    .collect()
                )
            )
            return stage(session, docs, data_dir)

        return wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    mixed_df = corpus_pipeline.run(spark, data)
    removed_ids = [
        before.keys() - after.keys()
        for before, after in zip(stage_inputs, stage_inputs[1:])
    ]
    assert removed_ids == [
        {*JUNK_DOCS, *TOXIC_DOCS},
        {EXACT_COPY},
        {NEAR_COPY},
        {LEAKING},
    ]
    assert stage_inputs[-1] == CLEAN_DOCS | {QUOTING: lines("own", 9)}

    n_words = sum(len(tokenize(text)) for text in stage_inputs[-1].values())
    source_shares = mixed_df.groupBy("source").agg(
        F.sum(size(split("text", r"\s"))) / n_words
    )
    assert_same_rows(
        source_shares,
        [("source0", 5 / 8), ("source1", 2 / 8), ("source2", 1 / 8)],
        tolerance=0.01,
    )


def test_quality_stage_uses_one_python_worker_per_task(spark, data, capsys):
    corpus_pipeline.filter_by_quality(
        spark, read_corpus_table(spark, data), data
    ).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_all_stages_handle_edge_case_rows_and_preserve_extra_columns(
    spark, data, odd_docs, tmp_path
):
    read_corpus_table(spark, data, "labels").limit(0).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    read_corpus_table(spark, data, "benchmark").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    docs = odd_docs.selectExpr("*", "string(NULL) AS source", "bigint(NULL) AS n_chars")
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, str(tmp_path)))
    assert_same_rows(
        docs.select("doc_id", "copy"),
        [(doc_id, 1) for doc_id in (4, -5, 7, 8, 8, 9, 2**62)],
    )
    assert_extra_columns_preserved(docs)


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_empty_input(spark, data, name):
    empty_df = materialize(read_corpus_table(spark, data).limit(0))
    assert dict(corpus_pipeline.STAGES)[name](spark, empty_df, data).collect() == []
