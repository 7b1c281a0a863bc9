"""Tests for loads and merges: quarantine, idempotency and crash recovery. The malformed lines are synthetic."""

import gzip
from datetime import date

import pytest

from tests.builders import LEDGER_HEADER, make_raw_line_rows, record, write_tables
from tests.compare import assert_matches_sql, assert_same_rows
from tests.stops import SimulatedCrash, crash_before_commit
from tidebook import SourceChanged, defaults
from tidebook.catalog import discover_jobs
from tidebook.crosscheck import load_crosscheck_sql
from tidebook.operators.splits import split_load_batches
from tidebook.plans.loading import merges, upserts
from tidebook.plans.loading.ledger_files import LedgerStore, run_ledger_ingest
from tidebook.plans.reports.standard import daily_flow
from tidebook.sources.readers import (
    read_raw_feed,
    read_ledger,
    read_profiles,
    read_yields,
)
from tidebook.sources.records import dated
from tidebook.sources.schemas import PROFILE_LINES, RATE_LINES


def test_ingest_partitions_by_month_and_quarantines_invalid_lines(spark, tmp_path):
    rejects = {
        "x,pending,N/A": "field_count",
        "x,pending,N/A,,,,,,,": "bad_user",
        "1,pending,N/A,,,,,,,": "bad_date",
        "1,20140801,,,,,,1.5,,": "bad_amount",
    }
    valid_lines = ['1,20140801,1,2,3,4,5,6,7," a ""b"""', "2,20140901,,,,,,,,"]
    files = {"a.csv": [LEDGER_HEADER, *rejects, *valid_lines, "", LEDGER_HEADER]}
    data_dir = write_tables(tmp_path / "data", ledger_lines=make_raw_line_rows(files))
    run_ledger_ingest(spark, data_dir, tmp_path)
    assert run_ledger_ingest(spark, data_dir, tmp_path).count() == 2

    store = LedgerStore(spark, tmp_path / "ledger")
    quarantined = [
        ("a.csv", line_no, *reject)
        for line_no, reject in enumerate(rejects.items(), start=2)
    ]
    assert_same_rows(store.quarantine(), quarantined)
    august = date(2014, 8, 1)
    expected_row = ("a.csv", 6, 1, august, 1, 2, 3, 4, 5, 6, 7, ' a "b"', august)
    assert_same_rows(store.records().filter("user_id = 1"), [expected_row])
    partitions = {
        path.name for path in tmp_path.glob("ledger/lines/*/outcome=accepted/*")
    }
    assert partitions == {"month_start=2014-08-01", "month_start=2014-09-01"}
    assert_same_rows(
        daily_flow(dated(store.records(), defaults.REPORT_MONTH)), [(august, 1, 3, 7)]
    )


@pytest.mark.parametrize(
    "name", ["ledger_resumable_load", "daily_flow_merge", "account_snapshot_merge"]
)
def test_job_resumes_after_crash_without_data_loss_or_duplicates(
    spark, awkward_dir, tmp_path, name
):
    job = discover_jobs()[name]
    with crash_before_commit(number=2), pytest.raises(SimulatedCrash):
        job(spark, awkward_dir, tmp_path)
    assert_matches_sql(
        job(spark, awkward_dir, tmp_path), load_crosscheck_sql()[name], awkward_dir
    )


@pytest.mark.usefixtures("at_scale")
@pytest.mark.parametrize(
    "name", ["daily_fund_flow", "ledger_resumable_load", "ledger_rates_asof"]
)
def test_header_and_calendar_joins_work_without_broadcast(
    spark, awkward_dir, monkeypatch, name
):
    for module in ("operators.joins", "sources.lines"):
        monkeypatch.setattr(
            f"tidebook.{module}.fits_broadcast", lambda df, allowance: False
        )
    assert_matches_sql(
        discover_jobs()[name](spark, awkward_dir),
        load_crosscheck_sql()[name],
        awkward_dir,
    )


def test_uncommitted_rows_are_not_visible(spark, awkward_dir, tmp_path):
    with crash_before_commit(), pytest.raises(SimulatedCrash):
        run_ledger_ingest(spark, awkward_dir, tmp_path)
    assert LedgerStore(spark, tmp_path / "ledger").records().isEmpty()
    loaded_df = run_ledger_ingest(spark, awkward_dir, tmp_path)
    assert_matches_sql(loaded_df, load_crosscheck_sql()["ledger_ingest"], awkward_dir)


@pytest.mark.parametrize(
    ("name", "open_table", "merge"),
    [
        ("daily_flow_merge", merges.daily_flow_table, merges.merge_daily_flow),
        ("account_snapshot_merge", merges.account_table, merges.merge_accounts),
    ],
)
def test_merge_handles_out_of_order_and_duplicate_batches(
    spark, awkward_dir, tmp_path, name, open_table, merge
):
    batches = split_load_batches(read_ledger(spark, awkward_dir), defaults.LOAD_CUTOFFS)
    table = open_table(spark, tmp_path)
    for batch_id in (3, 1, 3, 2):
        merge(table, batches[batch_id], batch_id)
    assert_matches_sql(
        discover_jobs()[name](spark, awkward_dir, tmp_path),
        load_crosscheck_sql()[name],
        awkward_dir,
    )
    assert table.batches() == ["3", "1", "2"]


def test_ingest_skips_already_loaded_files(spark, tmp_path):
    input_dir = tmp_path / "ledger_lines.csv"
    input_dir.mkdir()
    (input_dir / "a.csv.gz").write_bytes(
        gzip.compress(f"{LEDGER_HEADER}\n1,20140801,,,,,,,,\n".encode())
    )
    run_ledger_ingest(spark, tmp_path, tmp_path / "out")
    (input_dir / "a.csv.gz").write_text("no longer a readable archive")
    (input_dir / "b.csv").write_text(f"{LEDGER_HEADER}\n\n2,20140801,,,,,,,,\n")
    for _ in range(2):
        loaded_df = run_ledger_ingest(spark, tmp_path, tmp_path / "out").select(
            "file_name", "line_no", "user_id"
        )
        assert_same_rows(loaded_df, [("a.csv.gz", 2, 1), ("b.csv", 3, 2)])


def test_merge_reruns_apply_new_records_exactly_once(spark, tmp_path):
    rows, out_dir = [], tmp_path / "out"

    def append_and_merge(*load_times, cutoffs=defaults.LOAD_CUTOFFS):
        for loaded_at in load_times:
            rows.append(
                record(
                    1,
                    "20140701",
                    balance=len(rows),
                    purchase=10 ** len(rows),
                    loaded=loaded_at,
                )
            )
        data_dir = write_tables(tmp_path / "data", ledger=rows)
        (flow_row,) = merges.run_daily_flow_merge(
            spark, data_dir, out_dir, cutoffs=cutoffs
        ).collect()
        (account_row,) = merges.run_account_snapshot_merge(
            spark, data_dir, out_dir, cutoffs=cutoffs
        ).collect()
        return (
            flow_row.daily_purchase,
            flow_row.last_batch,
            flow_row.n_late,
            account_row.balance,
        )

    assert append_and_merge("2014-07-02 00:00") == (1, 1, 0, 0)
    assert append_and_merge("2014-07-03 00:00", "2014-09-05 00:00") == (111, 3, 1, 2)
    assert append_and_merge("2014-10-05 00:00") == append_and_merge() == (1111, 3, 2, 3)
    assert merges.daily_flow_table(spark, out_dir).batches() == ["1", "1", "3", "3"]
    assert append_and_merge("2014-10-05 00:00") == (11111, 3, 3, 4)
    assert append_and_merge(cutoffs=[*defaults.LOAD_CUTOFFS, date(2014, 10, 1)]) == (
        11111,
        4,
        3,
        4,
    )
    del rows[0]
    with pytest.raises(SourceChanged):
        append_and_merge()


def read_rejection_reasons(spark, path):
    return dict(spark.read.parquet(str(path)).select("line_text", "reason").collect())


def test_profile_upsert_is_idempotent_and_records_rejection_reasons(
    spark, awkward_dir, tmp_path
):
    merged_rows = (
        upserts.run_profile_upsert(spark, awkward_dir, tmp_path)
        .drop("outcome")
        .collect()
    )
    lines_df = read_raw_feed(spark, awkward_dir, PROFILE_LINES)
    rerun_result = upserts.upsert_profiles(read_profiles(spark, tmp_path), lines_df)
    assert_same_rows(rerun_result.rows, [(*row, "unchanged") for row in merged_rows])
    assert read_rejection_reasons(spark, tmp_path / "quarantine" / "user_profiles") == {
        "21,1,unknown,leo": "bad_city",
        f"22,1,{2**31},leo": "bad_city",
        ",1,100,leo": "bad_user",
        "u24,1,100,leo": "bad_user",
        "24,1,100": "field_count",
        "1,2,3,4,5": "field_count",
    }
    with pytest.raises(FileExistsError):
        upserts.run_profile_upsert(spark, awkward_dir, awkward_dir)


def test_quote_upsert_is_idempotent_and_records_rejection_reasons(
    spark, awkward_dir, tmp_path
):
    upserts.run_rates_upsert(spark, awkward_dir, tmp_path)
    lines_df = read_raw_feed(spark, awkward_dir, RATE_LINES).filter(
        "file_name LIKE 'yields%'"
    )
    rerun_result = upserts.upsert_quotes(read_yields(spark, tmp_path), lines_df)
    assert {row.outcome for row in rerun_result.rows.collect()} == {"unchanged"}
    assert read_rejection_reasons(spark, tmp_path / "quarantine" / "bank_rates") == {
        "20140805,1,2,3,4,5,6,7,x": "bad_rate"
    }
    assert read_rejection_reasons(spark, tmp_path / "quarantine" / "fund_yields") == {
        "20140802,n/a": "bad_rate",
        "NaN,20140805": "bad_rate",
        "20140803": "field_count",
        "2,2014-08-04": "bad_date",
    }
