"""Tests for scratch storage and versioned tables."""

from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tests.compare import assert_same_rows
from tidebook.storage.files import HadoopPath
from tidebook.storage.scratch import (
    CHECKPOINT_DIR_KEY,
    materialize,
    get_scratch_root,
    scratch_scope,
)
from tidebook.storage.stored_table import VersionedTable


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, tmp_path / "numbers", "id bigint")


def reopen_table(table):
    return VersionedTable(table.spark, table.path, "id bigint")


def test_materialize_writes_to_session_checkpoint_dir(spark):
    file, *_ = materialize(spark.range(3)).inputFiles()
    assert get_scratch_root(spark).removeprefix("file:") in file


def test_scratch_scope_deletes_only_its_own_files(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        file, *_ = materialize(spark.range(3)).inputFiles()
        assert HadoopPath(spark, file).exists()
    assert not HadoopPath(spark, file).exists()
    assert outer_df.count() == 3


def test_cluster_requires_shared_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda key, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_scratch_root(spark)


def test_new_table_is_empty(table):
    assert table.batches() == table.read().collect() == []


def test_append_and_replace_commit_batches(spark, table):
    table.append(spark.range(2), "first")
    table.append(spark.range(1), "second")
    assert_same_rows(table.read(), [(0,), (0,), (1,)])
    table.replace(table.read().selectExpr("id + 10 AS id").distinct(), 3)
    assert_same_rows(reopen_table(table).read(), [(10,), (11,)])
    assert reopen_table(table).batches() == ["first", "second", "3"]


def test_existing_table_opens_without_explicit_schema(spark, table):
    with pytest.raises(FileNotFoundError):
        VersionedTable(spark, table.path)
    table.append(spark.range(1), "first")
    assert VersionedTable(spark, table.path).read().collect() == [(0,)]


def test_failed_batch_leaves_table_unchanged(spark, table):
    table.replace(spark.range(1), "good")
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(100).selectExpr("IF(id = 99, raise_error('stop'), id) AS id"),
            "bad",
        )
    assert reopen_table(table).batches() == ["good"]
    assert_same_rows(reopen_table(table).read(), [(0,)])


def test_second_concurrent_writer_fails_on_commit_conflict(spark, table, monkeypatch):
    reopen_table(table).append(spark.range(1), "winner")
    monkeypatch.setattr(table, "_count_commits", lambda: 0)
    with pytest.raises(Py4JJavaError, match="already exists"):
        table.append(spark.range(5), "loser")
    assert reopen_table(table).batches() == ["winner"]


def test_writer_deletes_only_its_own_superseded_versions(spark, table):
    reopen_table(table).replace(spark.range(1), "earlier run")
    (previous_run_dir,) = table.folders()
    for batch_id in range(4):
        table.replace(spark.range(1), batch_id)
    assert Path(table.path, previous_run_dir).exists()
    assert len(list(Path(table.path).glob("version=*"))) == 3
    assert reopen_table(table).superseded_folders() == [previous_run_dir]


def test_opening_table_reads_only_active_commits(spark, table, monkeypatch):
    for batch_id in range(6):
        table.replace(spark.range(batch_id), batch_id, note={"n": batch_id})
        assert reopen_table(table).last_commit().note == {"n": batch_id}
    read_paths = []
    original_read_text = HadoopPath.read_text
    monkeypatch.setattr(
        HadoopPath,
        "read_text",
        lambda path: read_paths.append(path) or original_read_text(path),
    )
    assert reopen_table(table).read().count() == 5 and len(read_paths) == 1
