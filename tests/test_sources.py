"""Tests for readers, writers and schema validation."""

import random
from datetime import date

import pytest

from tests.builders import (
    read_part_file_lines,
    make_raw_line_rows,
    record,
    write_tables,
)
from tests.compare import assert_same_rows
from tidebook import SchemaMismatch
from tidebook.plans.features.lagged import run_daily_feature_table
from tidebook.plans.loading.export import export_ledger, run_ledger_csv_export
from tidebook.sources import writers
from tidebook.sources.readers import read_csv, read_ledger, read_lines
from tidebook.sources.records import dated
from tidebook.sources.schemas import TENOR_COLUMNS, YIELDS


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "2000"})
    files = {
        "big.csv": [f"line {n}" * (n % 4) for n in range(1, 1500)],
        "in folder/a+b 100%.csv": ["é", "", "x"],
    }
    for name, lines in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text("\r\n".join(lines), encoding="utf-8")
    assert_same_rows(
        read_lines(spark, tmp_path), [row.values() for row in make_raw_line_rows(files)]
    )
    assert read_lines(spark, tmp_path / "big.csv").select(
        "file_name"
    ).distinct().collect() == [("big.csv",)]


def test_read_lines_is_lazy_and_keeps_line_numbers_when_split_size_changes(
    spark, tmp_path, configure
):
    (tmp_path / "a.csv").write_text("".join(f"old {n}\n" for n in range(1, 900)))
    configure({"spark.sql.files.maxPartitionBytes": "2000"})
    lines_df = read_lines(spark, tmp_path).filter("line_no > 1")
    configure({"spark.sql.files.maxPartitionBytes": "700"})
    (tmp_path / "a.csv").write_text("".join(f"new {n}\n" for n in range(1, 900)))
    assert_same_rows(lines_df, [("a.csv", n, f"new {n}") for n in range(2, 900)])


def test_csv_columns_are_strings_unless_types_are_inferred(spark, tmp_path):
    (tmp_path / "t.csv").write_text('a,b,c\n1,2.5,"x,""y"""\n3000000000,,z\n')
    assert read_csv(spark, tmp_path).collect() == [
        ("1", "2.5", 'x,"y"'),
        ("3000000000", None, "z"),
    ]
    inferred_df = read_csv(spark, tmp_path, infer_types=True)
    assert dict(inferred_df.dtypes) == {"a": "bigint", "b": "double", "c": "string"}


def test_jobs_resolve_csv_column_names_case_insensitively(spark, tmp_path):
    tenors = ",".join(TENOR_COLUMNS).title()
    header = "User_Id,extra,REPORT_DATE,balance,total_purchase_amt,total_redeem_amt"
    tables = {
        "ledger": f"{header}\n1,x,20140801,0,5,N/A\n",
        "fund_yields": "mfd_date,mfd_daily_yield\n20140801,1.5\n",
        "bank_rates": f"mfd_date,{tenors}\n20140801,2,3,4,5,6,7,8,9\n",
    }
    for name, text in tables.items():
        (tmp_path / f"{name}.csv").write_text(text)
    expected = [(date(2014, 8, 1), 5.0, None, 1.5, 2.0, 5.0, 5.0, None, None)]
    assert_same_rows(run_daily_feature_table(spark, tmp_path), expected)


def test_schema_mismatch_lists_missing_and_ambiguous_columns(spark):
    with pytest.raises(
        SchemaMismatch, match="mfd_date is ambiguous, mfd_daily_yield is missing"
    ):
        YIELDS.conform(spark.range(1).selectExpr("id AS mfd_date", "id AS MFD_DATE"))


def test_missing_table_error_includes_file_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="ledger.parquet"):
        read_ledger(spark, tmp_path)


def test_single_file_write_overwrites_and_cleans_up_temp_files(spark, tmp_path):
    path = tmp_path / "report.csv"
    writers.write_single_csv(spark.range(9), path, ["id"])
    writers.write_single_csv(spark.range(3, 0, -1), path, ["id"])
    assert path.read_text() == "id\n1\n2\n3\n"
    writers.write_single_csv(spark.range(0), path, ["id"])
    assert path.read_text() == "id\n"
    assert [
        entry.name for entry in tmp_path.iterdir() if not entry.name.startswith(".")
    ] == ["report.csv"]


def test_single_file_write_does_not_overwrite_directory(spark, tmp_path):
    with pytest.raises(IsADirectoryError):
        writers.write_number(spark, 1, tmp_path)


def test_single_file_write_enforces_max_rows(spark, tmp_path):
    with pytest.raises(ValueError, match="too many"):
        writers.write_single_csv(
            spark.range(11), tmp_path / "t.csv", ["id"], max_rows=10
        )


def test_export_round_trips_memos_with_special_characters(spark, tmp_path):
    # Generate synthetic memos from characters that CSV readers treat specially.
    rng = random.Random(5)
    memos = [
        "".join(rng.choices(' ,"\\\n\r\t\0#﻿a', k=rng.randrange(6)))
        for _ in range(3000)
    ]
    memos += [None, "null", "\\N", '"x"' * 20_000]
    data_dir = write_tables(
        tmp_path,
        ledger=[record(n, "20140801", memo=memo) for n, memo in enumerate(memos)],
    )
    assert_same_rows(
        run_ledger_csv_export(spark, data_dir).select("user_id", "memo"),
        enumerate(memos),
    )


def test_export_with_multiline_memos_is_readable_as_ledger(
    spark, awkward_dir, tmp_path
):
    ledger_df = read_ledger(spark, awkward_dir)
    export_ledger(ledger_df, tmp_path / "ledger.csv")
    columns = ["user_id", "balance"]
    assert_same_rows(
        read_ledger(spark, tmp_path).select(columns),
        dated(ledger_df).select(columns).collect(),
    )


@pytest.mark.usefixtures("at_scale")
def test_export_is_globally_sorted_with_header_in_each_part_file(spark, tmp_path):
    rng = random.Random(6)
    rows = [
        record(rng.choice([None, *range(20)]), f"201408{rng.randint(10, 20)}")
        for _ in range(900)
    ]
    data_dir = write_tables(tmp_path / "data", ledger=rows)
    run_ledger_csv_export(spark, data_dir, tmp_path)
    files = read_part_file_lines(tmp_path / "ledger_export")
    assert len(files) > 1
    assert all(file[0].startswith("report_date,user_id,") for file in files)
    sort_keys = [
        (f[0], int(f[1] or -1))
        for file in files
        for f in (line.split(",") for line in file[1:])
    ]
    assert sort_keys == sorted(sort_keys) and len(sort_keys) == len(rows)
    with pytest.raises(FileExistsError):
        run_ledger_csv_export(spark, data_dir, tmp_path)
