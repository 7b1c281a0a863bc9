"""Tests for running corpus jobs from the CLI."""

import inspect

from tidebook import llm
from tidebook.catalog import discover_jobs
from tidebook.cli import main


def test_discovers_only_entry_points_as_jobs():
    assert {
        tuple(inspect.signature(job).parameters)[:2]
        for job in discover_jobs(llm).values()
    } == {("spark", "data_dir")}


def test_job_reads_csv_input_with_arbitrary_file_name(spark, tmp_path):
    (tmp_path / "crawl.txt").write_text('doc_id,text\n1,"a\nb"\n2,"x\na\nb"\n')
    options = [
        "--input",
        f"documents={tmp_path}/crawl.txt",
        "--window",
        "2",
        "--result",
        f"{tmp_path}/left",
    ]
    main(["line_dedup", *options], discover_jobs(llm))
    assert sorted(spark.read.parquet(f"{tmp_path}/left").collect()) == [
        (1, "a\nb", 2, 0),
        (2, "x", 3, 2),
    ]
