"""Tests for streaming jobs: restarts, side outputs and incremental updates per micro-batch."""

import os
from datetime import date
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests import awkward_tables
from tests.builders import make_profile, record, write_rows, write_tables
from tests.compare import assert_matches_sql, assert_same_rows
from tests.stops import SimulatedCrash, crash_after_commit, crash_before_commit
from tidebook import SourceChanged
from tidebook.catalog import discover_jobs
from tidebook.crosscheck import load_crosscheck_sql
from tidebook.defaults import HORIZON
from tidebook.sources.readers import read_profiles
from tidebook.sources.schemas import LEDGER, PROFILES
from tidebook.storage.stored_table import VersionedTable
from tidebook.streaming import accounts, flows, landing
from tidebook.streaming.source import read_ledger_stream

STREAMING_JOBS = {
    name: job for name, job in discover_jobs().items() if name.startswith("stream_")
}


def test_deduplicates_batches_too_large_to_broadcast(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(
        "tidebook.operators.joins.fits_broadcast", lambda df, max_bytes: False
    )
    deduped_df = landing.run_stream_ledger_dedup(spark, awkward_dir)
    assert_matches_sql(
        deduped_df, load_crosscheck_sql()["stream_ledger_dedup"], awkward_dir
    )


def test_streams_input_directory_without_copying(spark, awkward_dir, tmp_path):
    rows = awkward_tables.generate_tables()["ledger"]
    for part in range(3):
        write_rows(
            tmp_path / "ledger.parquet" / f"{part}.parquet", LEDGER, rows[part::3]
        )
    totals_df = flows.run_stream_daily_fund_flow(spark, tmp_path, tmp_path / "out")
    assert_matches_sql(
        totals_df, load_crosscheck_sql()["stream_daily_fund_flow"], awkward_dir
    )
    assert not list((tmp_path / "out").glob("**/delivery-*"))


def expected_stream_outputs(n_files):
    """Return each job's options and expected rows after ingesting ``n_files`` single-record files.

    The records are purchases of 1, 10, 100, ... on consecutive days.
    """
    days = [(date(2014, 9, n + 1), 10**n) for n in range(n_files)]
    total = sum(purchase for _, purchase in days)
    return {
        "stream_active_users": (
            {"min_days": 3},
            [(date(2014, 9, 1), 1)] * (n_files >= 3),
        ),
        "stream_city_balance": ({}, [(5, 1, n_files, float(n_files))]),
        "stream_city_top_users": ({"period": HORIZON}, [(5, 1, total, 1)]),
        "stream_daily_fund_flow": (
            {},
            [(day, 1, purchase, 0) for day, purchase in days],
        ),
        "stream_forecast_monitor": (
            {},
            [(5, day, purchase, 0, *[None] * 4) for day, purchase in days],
        ),
        "stream_ledger_dedup": (
            {},
            [
                (1, day, day.day, None, purchase, *[None] * 3, 0, None)
                for day, purchase in days
            ],
        ),
        "stream_weekly_flow": ({}, [(date(2014, 9, 1), 0, n_files, 0, 0, total, 0)]),
    }


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_rerun_ingests_new_files(spark, tmp_path, configure, name):
    configure({"spark.sql.shuffle.partitions": "2"})
    write_rows(tmp_path / "user_profiles.parquet", PROFILES, [make_profile(1, 5)])
    for n_files in range(1, 5):
        file = tmp_path / "ledger.parquet" / f"{n_files}.parquet"
        write_rows(
            file, LEDGER, [record(1, f"2014090{n_files}", n_files, 10 ** (n_files - 1))]
        )
        if n_files == 4:
            os.utime(file, (1e9, 1e9))
        options, expected = expected_stream_outputs(n_files)[name]
        assert_same_rows(
            STREAMING_JOBS[name](spark, tmp_path, tmp_path / "out", **options), expected
        )
    assert {
        partition.name
        for partition in tmp_path.glob("out/*/_checkpoint/state/0/[0-9]*")
    } in (set(), {"0", "1"})


def test_ingests_new_csv_files_exactly_once_after_crash(spark, tmp_path):
    def write_csv(name, purchase):
        header = "user_id,report_date,balance,total_purchase_amt,total_redeem_amt"
        (tmp_path / "ledger.csv" / name).write_text(
            f"{header}\n1,20140801,0,{purchase},0\n"
        )

    def run_and_get_total():
        return (
            flows.run_stream_daily_fund_flow(spark, tmp_path, tmp_path / "out")
            .first()
            .daily_purchase
        )

    (tmp_path / "ledger.csv").mkdir()
    write_csv("a.csv", 1)
    assert run_and_get_total() == 1
    write_csv("b [copy].csv", 10)
    with crash_before_commit("files", 2), pytest.raises(SimulatedCrash):
        run_and_get_total()
    with crash_after_commit("files", 2), pytest.raises(SimulatedCrash):
        run_and_get_total()
    assert run_and_get_total() == 11


def test_rejects_modified_file_or_different_source(spark, tmp_path):
    flows.run_stream_daily_fund_flow(
        spark, write_tables(tmp_path / "a", ledger=[record(1, "20140801")]), tmp_path
    )
    for dir_name in ("a", "b"):
        with pytest.raises(SourceChanged):
            flows.run_stream_daily_fund_flow(
                spark, write_tables(tmp_path / dir_name), tmp_path
            )


@pytest.fixture
def deliver(spark, tmp_path, configure):
    """Provide a function that writes records to a new source file and returns a stream over its directory."""
    configure({"spark.sql.shuffle.partitions": "2"})
    source_dir = tmp_path / "arrivals"

    def add_file(*rows):
        write_rows(
            source_dir / f"{len(list(source_dir.glob('*')))}.parquet", LEDGER, rows
        )
        return read_ledger_stream(spark, source_dir, files_per_batch=1)

    return add_file


def test_running_stream_picks_up_new_files(deliver, tmp_path):
    job = flows.start_daily_flow(
        deliver(record(1, "20140801", purchase=2)), tmp_path, every="1 second"
    )
    try:
        deliver(record(None, "20140801", purchase=3))
        job.queries[0].processAllAvailable()
        assert job.table.read().collect() == [(date(2014, 8, 1), 2, 5, 0)]
    finally:
        job.stop()


def test_active_user_is_emitted_once_on_fifth_distinct_day(deliver, tmp_path):
    def run_active_users(*days):
        stream = deliver(*[record(1, f"201408{day:02d}") for day in days])
        return accounts.start_active_users(stream, tmp_path).finish().collect()

    assert run_active_users(11, 12, 13, 31, 31) == []
    assert run_active_users(1) == run_active_users(2, 3) == [(date(2014, 8, 1), 1)]


def test_active_users_state_holds_one_value_per_user_month(spark, deliver, tmp_path):
    job = accounts.start_active_users(
        deliver(*[record(1, f"201408{day:02d}") for day in range(1, 32)]), tmp_path
    )
    job.finish()
    checkpoint = f"{job.table.path}/_checkpoint"
    operator_ids = [
        row.operatorId
        for row in spark.read.format("state-metadata").load(checkpoint).collect()
    ]
    states = [
        spark.read.format("statestore").load(checkpoint, operatorId=n).collect()
        for n in operator_ids
    ]
    assert {(len(rows), len(rows[0].value)) for rows in states} == {(1, 1)}


def test_active_users_emits_each_month_once_despite_duplicates_nulls_and_late_data(
    deliver, tmp_path
):
    def run_active_users(*rows):
        stream = deliver(*[record(*row) for row in rows])
        return sorted(
            accounts.start_active_users(stream, tmp_path, min_days=2).finish().collect()
        )

    july = (date(2014, 7, 1), 1)
    august = (date(2014, 8, 1), 1)
    # Synthetic rows with a null user ID or a missing or invalid date.
    invalid_rows = [
        (None, "20140801"),
        (None, "20140802"),
        (1, None),
        (1, ""),
        (1, "20140832"),
        (1, "2014-08-02"),
    ]
    assert (
        run_active_users()
        == run_active_users(
            (1, "20140731"), (1, "20140831"), (1, "20140831"), *invalid_rows
        )
        == []
    )
    assert run_active_users((1, "20140831"), (1, "20130801"), (2, "20140801")) == []
    assert (
        run_active_users((1, "20140801"))
        == run_active_users((1, "20140801"), (1, "20140831"))
        == [august]
    )
    assert run_active_users((1, "20140701"), (1, "20140802")) == [july, august]


def test_reversal_removes_user_from_top_users(spark, deliver, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", user_profiles=[make_profile(1, 5), make_profile(2, 5)]
    )
    profiles = read_profiles(spark, data_dir)

    def run_top_users(*rows):
        return (
            accounts.start_city_top_users(deliver(*rows), tmp_path, profiles, ranks=1)
            .finish()
            .collect()
        )

    assert run_top_users(
        record(1, "20140801", purchase=9), record(2, "20140801", purchase=5)
    ) == [(5, 1, 9, 1)]
    assert run_top_users(record(1, "20140802", purchase=-8)) == [(5, 2, 5, 1)]


def test_top_users_and_balances_handle_increases_decreases_ties_and_nulls(
    spark, deliver, tmp_path, monkeypatch
):
    monkeypatch.setattr("tidebook.streaming.user_log.BATCHES_PER_COMPACTION", 2)
    profiles = read_profiles(
        spark,
        write_tables(
            tmp_path / "data", user_profiles=[make_profile(n, None) for n in range(4)]
        ),
    )
    batches = [
        ({0: 9, 1: 5, 2: 3, 3: None}, [(0, 9, 1), (1, 5, 2)]),
        ({1: 4}, [(0, 9, 1), (1, 9, 1), (2, 3, 2)]),
        ({2: 6}, [(0, 9, 1), (1, 9, 1), (2, 9, 1), (3, None, 2)]),
        ({0: -10}, [(1, 9, 1), (2, 9, 1), (0, -1, 2)]),
    ]
    for day, (purchases, expected) in enumerate(batches, 1):
        stream = deliver(
            *[
                record(user, f"2014080{day}", day, amount)
                for user, amount in purchases.items()
            ]
        )
        top_users_df = accounts.start_city_top_users(
            stream, tmp_path, profiles, ranks=2
        ).finish()
        assert_same_rows(top_users_df.drop("city"), expected)
    assert accounts.start_city_balance(
        stream, tmp_path, profiles
    ).finish().collect() == [(None, 4, 10, 2.5)]


@pytest.mark.parametrize(
    "start", [accounts.start_city_balance, accounts.start_city_top_users]
)
def test_small_batch_on_large_state_processes_only_changed_users(
    spark, deliver, tmp_path, monkeypatch, start
):
    monkeypatch.delattr("tidebook.streaming.user_log.UserLog.current_in")
    profiles = read_profiles(
        spark,
        write_tables(
            tmp_path / "data", user_profiles=[make_profile(n, 5) for n in range(3000)]
        ),
    )
    start(
        deliver(*[record(n, "20140801", n, n) for n in range(3000)]), tmp_path, profiles
    ).finish()
    job = start(deliver(record(7, "20140802", 1, 1)), tmp_path, profiles)
    job.finish()
    user_log_df = VersionedTable(spark, f"{job.table.path}/_users").read()
    assert_same_rows(user_log_df.groupBy("batch").count(), [(0, 3000), (1, 1)])


def test_balance_state_is_retained_while_profiles_are_empty(spark, deliver, tmp_path):
    empty_profiles = read_profiles(spark, write_tables(tmp_path / "before"))
    profiles = read_profiles(
        spark, write_tables(tmp_path / "after", user_profiles=[make_profile(1, 5)])
    )
    first_stream = deliver(record(1, "20140802", 70))
    assert (
        accounts.start_city_balance(first_stream, tmp_path, empty_profiles)
        .finish()
        .isEmpty()
    )
    late_stream = deliver(record(1, "20140801", 10, loaded="2014-10-30 00:00"))
    assert accounts.start_city_balance(
        late_stream, tmp_path, profiles
    ).finish().collect() == [(5, 1, 70, 70.0)]


def test_weekly_window_closes_at_midnight_and_late_records_go_to_side_output(
    spark, deliver, tmp_path
):
    on_time = record(1, "20140810", purchase=1, loaded="2014-08-13 23:59:59.999999")
    late = record(2, "20140804", purchase=2, loaded="2014-08-14 00:00")
    weekly_df = flows.start_weekly_flow(deliver(on_time, late), tmp_path).finish()
    assert weekly_df.collect() == [(date(2014, 8, 4), 1, 1, 1, 0, 2, 0)]
    assert spark.read.parquet(str(tmp_path / "late_records")).select(
        "user_id"
    ).collect() == [(2,)]


def test_invalid_rows_are_quarantined_unchanged(spark, deliver, tmp_path):
    invalid_rows = [(None, "20140801"), (1, "20140832"), (1, None)]
    stream = deliver(record(1, "20140801"), *[record(*row) for row in invalid_rows])
    assert landing.start_ledger_dedup(stream, tmp_path).finish().count() == 1
    quarantined_df = spark.read.parquet(str(tmp_path / "unusable_records"))
    assert_same_rows(quarantined_df.select("user_id", "report_date"), invalid_rows)


@pytest.fixture(params=["broadcast", "shuffled"])
def either_lookup(request, monkeypatch):
    """Run a test with each strategy for joining batch hashes to stored hashes: broadcast and shuffle."""
    if request.param == "shuffled":
        request.getfixturevalue("at_scale")
        monkeypatch.setattr("tidebook.streaming.landing.SMALL_TABLE_BYTES", 0)


def test_dedup_does_not_collect_batch_to_plan_lookup(
    spark, either_lookup, deliver, tmp_path, monkeypatch
):
    deliver(record(1, "20140801"), record(2, "20140802"))
    stream = deliver(record(1, "20140801"), record(3, "20140802"))
    with monkeypatch.context() as patch:
        patch.setattr(
            type(stream),
            "collect",
            Mock(side_effect=AssertionError("a pass that stores nothing")),
        )
        deduped_df = landing.start_ledger_dedup(stream, tmp_path).finish()
    assert_same_rows(deduped_df.select("user_id"), [(1,), (2,), (3,)])


def test_dedup_does_not_materialize_first_batch(deliver, tmp_path, monkeypatch):
    monkeypatch.delattr("tidebook.streaming.landing.materialize")
    assert (
        landing.start_ledger_dedup(deliver(*[record(1, "20140801")] * 2), tmp_path)
        .finish()
        .count()
        == 1
    )


def test_deduplicates_edge_case_records_across_empty_and_repeated_batches(
    either_lookup, deliver, tmp_path
):
    # Synthetic records with nulls, near-identical memos and boundary dates.
    edge_case_rows = [
        record(1, "20140801", None, None, None, memo=memo)
        for memo in (None, "", " ", "a", "A")
    ]
    edge_case_rows += [record(2, day) for day in ("00010101", "15821004", "99991231")]
    invalid_rows = [record(None, "20140801"), record(1, None)]
    resent_rows = [
        record(2, "15821004", loaded="2014-10-02 00:00"),
        record(2, "15821004", 1),
    ]
    batches = [[], edge_case_rows * 2, invalid_rows, edge_case_rows, resent_rows]
    for rows in batches:
        stream = deliver(*rows)
    deduped_df = (
        landing.start_ledger_dedup(stream, tmp_path).finish().drop(landing.ROW_HASH)
    )
    data_dir = write_tables(tmp_path / "data", ledger=sum(batches, []))
    assert_matches_sql(
        deduped_df, load_crosscheck_sql()["stream_ledger_dedup"], data_dir
    )


def test_dedup_keeps_distinct_records_on_hash_collision(
    either_lookup, deliver, tmp_path, monkeypatch
):
    monkeypatch.setattr(F, "xxhash64", lambda first_col, *other_cols: col(first_col))
    deliver(record(1, "20140801", 1))
    stream = deliver(
        record(1, "20140801", 1), record(1, "20140801", 2), record(1, "20140802", 3)
    )
    assert_same_rows(
        landing.start_ledger_dedup(stream, tmp_path).finish().select("balance"),
        [(1,), (2,), (3,)],
    )
