"""Tests for the command-line interface."""

from datetime import date

import pytest

from tidebook import Period
from tidebook.cli import build_parser, main


def test_options_are_parsed_as_job_parameter_types():
    parse = build_parser().parse_args
    args = parse(
        "report_batch_run data --out-dir out --day 2014-03-02 --month 2014-07 --ranks 2".split()
    )
    assert (args.day, args.month, args.ranks) == (
        date(2014, 3, 2),
        Period.month(2014, 7),
        2,
    )
    assert parse(
        "holdout_split data --out-dir out --weights 0.8 0.2".split()
    ).weights == [0.8, 0.2]


def test_help_lists_job_descriptions(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "Show the earliest ledger records." in capsys.readouterr().out


def test_job_result_is_written_and_printed(spark, tiny_dir, tmp_path, capsys):
    main(
        [
            "ledger_preview",
            tiny_dir,
            "--n-rows",
            "3",
            "--result",
            str(tmp_path / "preview"),
        ]
    )
    assert "row_no" in capsys.readouterr().out
    assert spark.read.parquet(str(tmp_path / "preview")).count() == 3


def test_job_with_file_output_requires_out_dir(capsys):
    with pytest.raises(SystemExit):
        main(["daily_fund_flow", "data"])
    assert "--out-dir" in capsys.readouterr().err


def test_inputs_and_views_accept_arbitrary_names(spark, tmp_path):
    (tmp_path / "march export.txt").write_text(
        "user_id,report_date,balance\n1,20140301,250\n"
    )
    (tmp_path / "people").write_text("CITY,USER_ID\n100,1\n")
    paths = f"ledger={tmp_path}/march export.txt", f"user_profiles={tmp_path}/people"
    main(
        [
            "city_average_balance",
            "--input",
            paths[0],
            "--input",
            paths[1],
            "--result",
            f"{tmp_path}/report",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/report").collect() == [(100, 250.0)]
    query_args = [
        "--views",
        f"folk={tmp_path}/people",
        "--statement",
        "SELECT city FROM folk",
    ]
    main(["sql_over_files", *query_args, "--result", f"{tmp_path}/answer"])
    assert spark.read.parquet(f"{tmp_path}/answer").collect() == [("100",)]


def test_missing_input_exits_with_error_message(spark, tmp_path, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(["ledger_preview", str(tmp_path)])
    assert exc_info.value.code == 1
    assert "ledger.parquet" in capsys.readouterr().err
