"""Tests for the standard reports and their output files, using a dataset small enough to verify by hand."""

from datetime import date

import pytest
from pyspark.errors import ParseException

from tests.builders import (
    LEDGER_HEADER,
    read_part_file_lines,
    make_raw_line_rows,
    make_profile,
    record,
    write_tables,
)
from tests.compare import assert_same_rows
from tests.stops import SimulatedCrash, crash_before_commit
from tidebook import Period, SchemaMismatch
from tidebook.plans.basics import daily_steps, totals
from tidebook.plans.reports import delivered
from tidebook.plans.reports.adhoc import query_tables, query_views, run_adhoc_sql
from tidebook.plans.reports.batch import run_report_batch_run
from tidebook.sources.records import StarSchema

CITIES = {1: 100, 2: 100, 3: 100, 4: 100, 5: 100, 6: 200, 7: 300}
# Fields: user ID, report date, balance, purchase amount, redemption amount.
RECORDS = [
    (1, "20140301", 100, 10, 0),
    (2, "20140301", 301, 0, 5),
    (3, "20140301", None, 0, 0),
    (6, "20140301", 500, 7, 0),
    (9, "20140301", 999, 1, 1),
    (1, "20140731", 0, 1000, 0),
    (1, "20140801", 0, 10, 10),
    (1, "20140802", 0, 20, 0),
    (1, "20140803", 0, 0, 20),
    (1, "20140804", 0, 40, 0),
    (1, "20140831", 0, 0, 0),
    (2, "20140801", 0, 25, 0),
    (2, "20140801", 0, 25, 0),
    (2, "20140802", 0, 25, 0),
    (2, "20140803", 0, 0, 25),
    (2, "20140804", 0, 0, 0),
    (3, "20140801", 0, 90, 0),
    (4, "20140802", 0, 0, 80),
    (5, "20140803", 0, 70, 0),
    (6, "20140804", 0, 3_000_000_000, 0),
    (6, "20140831", 0, 5, None),
]
DAILY_LINES = [
    "20140301 18 6",
    "20140731 1000 0",
    "20140801 150 10",
    "20140802 45 80",
    "20140803 70 45",
    "20140804 3000000040 0",
    "20140831 5 0",
]
# Synthetic, intentionally malformed input lines.
BAD_LINES = ["# end of export", "8,20140230,0,0,1,0,0,0,1,"]


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    lines = [
        "{},{},{},0,{},0,0,0,{},".format(*row).replace("None", "") for row in RECORDS
    ]
    return write_tables(
        tmp_path_factory.mktemp("hand_checked"),
        ledger=[record(*row) for row in RECORDS],
        user_profiles=[make_profile(*item) for item in CITIES.items()],
        ledger_lines=make_raw_line_rows(
            {"ledger.csv": [LEDGER_HEADER, *BAD_LINES, *lines, LEDGER_HEADER]}
        ),
        profile_lines=make_raw_line_rows(
            {"users.csv": ["user_id,city", *[f"{u},{c}" for u, c in CITIES.items()]]}
        ),
    )


@pytest.mark.usefixtures("at_scale")
def test_daily_flow_is_sorted_by_date_and_quarantines_bad_lines(spark, data, tmp_path):
    delivered.run_daily_fund_flow(spark, data, tmp_path)
    assert sum(read_part_file_lines(tmp_path / "daily_fund_flow"), []) == DAILY_LINES
    quarantined_df = spark.read.parquet(str(tmp_path / "bad_lines"))
    assert_same_rows(
        quarantined_df,
        [("ledger.csv", 2, BAD_LINES[0]), ("ledger.csv", 3, BAD_LINES[1])],
    )
    with pytest.raises(FileExistsError):
        delivered.run_daily_fund_flow(spark, data, tmp_path)


def test_decimal_amounts_are_summed_exactly_before_truncation(spark, tmp_path):
    (tmp_path / "ledger_lines.csv").write_text(
        LEDGER_HEADER + "\n1,20140801,,,0.1,,,,-0.19" * 10
    )
    assert (
        delivered.run_daily_fund_flow(spark, tmp_path).first().report_line
        == "20140801 1 -1"
    )


def test_reports_accept_csv_tables(spark, tmp_path):
    (tmp_path / "ledger.csv").write_text(f"{LEDGER_HEADER}\n1,20140301,250,,,,,,,\n")
    (tmp_path / "user_profiles.csv").write_text(
        "user_id,sex,city,constellation\n1,0,100,leo\n"
    )
    assert delivered.run_city_average_balance(spark, tmp_path).collect() == [
        (100, 250.0)
    ]


def test_active_user_count_uses_distinct_days_and_overwrites_output(
    spark, data, tmp_path
):
    delivered.run_active_user_count(spark, data, tmp_path)
    assert (tmp_path / "active_users.txt").read_text() == "1"
    assert (tmp_path / "bad_line_count.txt").read_text() == "2"
    delivered.run_active_user_count(
        spark, data, tmp_path, month=Period.month(2014, 3), min_days=1
    )
    assert (tmp_path / "active_users.txt").read_text() == "5"


def test_city_balances_are_sorted_descending(spark, data):
    assert delivered.run_city_average_balance(spark, data).collect() == [
        (200, 500.0),
        (100, 200.5),
    ]
    assert delivered.run_city_average_balance(
        spark, data, day=date(2014, 7, 31)
    ).collect() == [(100, 0.0)]


def test_top_users_are_sorted_by_city_and_rank_including_ties(spark, data):
    expected = [
        (100, 1, 100),
        (100, 2, 100),
        (100, 3, 90),
        (100, 4, 80),
        (200, 6, 3_000_000_000),
    ]
    assert delivered.run_city_top_users(spark, data).collect() == expected
    march_df = delivered.run_city_top_users(
        spark, data, month=Period.month(2014, 3), ranks=1
    )
    assert march_df.collect() == [(100, 1, 10), (200, 6, 7)]


def test_sort_jobs_return_rows_in_expected_order(spark, data):
    days = [
        f"{row.report_date:%Y%m%d}"
        for row in daily_steps.run_sort_by_key(spark, data).collect()
    ]
    assert days == [line.split()[0] for line in DAILY_LINES]
    assert [
        row.user_id for row in totals.run_sort_descending(spark, data).collect()
    ] == [6, 1, 2, 3, 4, 5, 9]
    assert [
        row.user_id for row in totals.run_sort_multi_key(spark, data).collect()
    ] == [1, 2, 3, 6]


def test_loaded_and_delivered_totals_match(spark, data):
    rows = daily_steps.run_join_series(spark, data).collect()
    assert len(rows) == len(DAILY_LINES)
    assert all(
        (r.purchase, r.redeem) == (r.delivered_purchase, r.delivered_redeem)
        for r in rows
    )


def test_loaded_and_delivered_totals_are_inner_joined_on_date(spark, tmp_path):
    lines = [LEDGER_HEADER, "1,20140802,,,20,,,,2,", "1,20140803,,,30,,,,3,"]
    loaded_rows = [
        record(1, "20140801", purchase=1),
        record(1, "20140802", purchase=2, redeem=7),
    ]
    data_dir = write_tables(
        tmp_path, ledger=loaded_rows, ledger_lines=make_raw_line_rows({"a.csv": lines})
    )
    assert daily_steps.run_join_series(spark, data_dir).collect() == [
        (date(2014, 8, 2), 2, 7, 20, 2)
    ]


def count_commits(out_dir):
    return {
        report.name: len(list(report.glob("_commits/[0-9]*.json")))
        for report in out_dir.iterdir()
    }


def test_restart_reruns_only_uncommitted_or_changed_reports(spark, data, tmp_path):
    with crash_before_commit("city_balance"), pytest.raises(SimulatedCrash):
        run_report_batch_run(spark, data, tmp_path)
    assert count_commits(tmp_path) == {
        "daily_flow": 1,
        "active_users": 1,
        "city_balance": 0,
        "city_top_users": 1,
    }
    resumed_df = run_report_batch_run(spark, data, tmp_path, ranks=1)
    assert count_commits(tmp_path) == {
        "daily_flow": 1,
        "active_users": 1,
        "city_balance": 1,
        "city_top_users": 2,
    }
    assert_same_rows(resumed_df, run_report_batch_run(spark, data, ranks=1).collect())


@pytest.mark.parametrize(
    "bad", [{"ranks": 0}, {"min_days": 0}, {"month": Period.parse("2014-08-02")}]
)
def test_rejects_invalid_parameters_before_writing(spark, data, tmp_path, bad):
    with pytest.raises(ValueError):
        run_report_batch_run(spark, data, tmp_path, **bad)
    assert not any(tmp_path.iterdir())


def test_rejects_missing_columns_before_writing(spark, tmp_path):
    (tmp_path / "ledger.csv").write_text("user_id,report_date\n")
    with pytest.raises(SchemaMismatch):
        run_report_batch_run(spark, tmp_path, tmp_path / "out")
    assert not (tmp_path / "out").exists()


def test_adhoc_sql_supports_ctes_parameters_and_order_by(spark, data):
    statement = """
        WITH march AS (SELECT * FROM ledger l WHERE month(l.report_date) = :month)
        SELECT m.user_id, '{x}' FROM march m JOIN user_profiles p USING (user_id) ORDER BY 1 DESC;
    """
    result_df = query_tables(StarSchema.read(spark, data), statement, {"month": 3})
    assert result_df.collect() == [(user, "{x}") for user in (6, 3, 2, 1)]
    assert not spark.catalog.tableExists("ledger")


def test_adhoc_file_views_read_strings_using_per_file_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text('id,Day\n1, 20140301\n"2,5",20140801,extra\n3\n')
    (tmp_path / "b.csv").write_text("DAY,the note,ID\n20140832,,4\n")
    statement = "SELECT f.*, h.id FROM files f LEFT JOIN held h ON f.id = string(h.id) AND f.day LIKE '201408%'"
    result_df = query_views(
        spark, statement, {"files": tmp_path, "held": spark.range(9)}
    )
    assert result_df.columns == ["day", "id", "the note", "id"]
    unmatched_rows = [(" 20140301", "1"), ("20140801", "2,5"), (None, "3")]
    assert_same_rows(
        result_df,
        [*[(*row, None, None) for row in unmatched_rows], ("20140832", "4", None, 4)],
    )


def test_adhoc_sql_rejects_non_query_statements(spark, data):
    with pytest.raises(ParseException):
        run_adhoc_sql(spark, data, statement="DROP TABLE ledger")
