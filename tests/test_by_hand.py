"""Tests for ties, null cities, date gaps and late-arriving rows, using small hand-computed cases."""

from collections import deque
from datetime import date

import numpy as np
import pytest

from tests import brute_force as plain
from tests.builders import make_raw_line_rows, make_profile, record, write_tables
from tests.compare import assert_same_rows
from tidebook import NothingToTrainOn, Period
from tidebook.catalog import discover_jobs
from tidebook.defaults import REPORT_MONTH
from tidebook.functions.flows import FLOWS
from tidebook.plans.forecasts.lapses import predict_churn_risk
from tidebook.sources.readers import read_ledger


@pytest.fixture
def run(spark, tmp_path):
    def run_job(name, tables, **options):
        return discover_jobs()[name](spark, write_tables(tmp_path, **tables), **options)

    return run_job


def august(day):
    return date(2014, 8, day)


def test_rolling_active_users_enter_and_leave_window(run):
    user_days = [
        (1, "20140731"),
        (1, "20140802"),
        (1, "20140802"),
        (2, "20140803"),
        (2, "20140803"),
        (None, "20140803"),
    ]
    options = {"period": Period(august(1), august(6)), "window_days": 3, "min_days": 2}
    expected_counts = [(1, 0), (1, 1), (2, 0), (2, 0), (1, 0), (0, 0)]
    result = run(
        "rolling_active_users",
        {"ledger": [record(*row) for row in user_days]},
        **options,
    )
    assert_same_rows(
        result,
        [(august(day), *counts) for day, counts in enumerate(expected_counts, 1)],
    )


def test_holdings_forward_fill_gaps_and_apply_late_rows_by_report_date(run):
    ledger = [
        record(1, "20140701", 10),
        record(1, "20140803", 50, loaded="2014-08-04 00:00"),
        record(1, "20140803", 30, loaded="2014-08-05 00:00"),
        record(1, "20140802", 20, loaded="2014-09-30 00:00"),
        record(1, "20140804", None),
        record(2, "20140803", -6),
        record(2, "20140803", -4),
        record(3, "20140804", 0),
        record(9, "20140801", 1000),
    ]
    tables = {
        "ledger": ledger,
        "user_profiles": [
            make_profile(1, None),
            make_profile(2, None),
            make_profile(3, 5),
        ],
    }
    expected = [
        (1, None, 1, 10, 10.0),
        (2, None, 1, 20, 20.0),
        (3, None, 2, 26, 13.0),
        (4, None, 2, 26, 13.0),
    ]
    result = run("city_holdings_daily", tables, period=Period(august(1), august(4)))
    assert_same_rows(
        result, [(august(day), *rest) for day, *rest in [*expected, (4, 5, 1, 0, 0.0)]]
    )


def test_monthly_top_users_include_ties_and_previous_rank_outside_top_n(run):
    july_records = [
        record(user, "20140710", purchase=amount)
        for user, amount in ((1, 9), (2, 5), (3, None))
    ]
    august_records = [
        record(user, "20140810", purchase=amount)
        for user, amount in ((1, 1), (3, 7), (4, 7))
    ]
    tables = {
        "ledger": [record(4, "20140610"), *july_records, *august_records],
        "user_profiles": [make_profile(n, None) for n in range(5)],
    }
    expected = [
        (6, 4, 0, 1, None),
        (7, 1, 9, 1, None),
        (8, 3, 7, 1, 3),
        (8, 4, 7, 1, None),
    ]
    result = run("city_monthly_top_users", tables, ranks=1)
    assert_same_rows(
        result,
        [(date(2014, month, 1), None, *top_user) for month, *top_user in expected],
    )


def test_classifies_users_as_new_retained_reactivated_or_churned(run):
    active_months = {1: (3, 4, 7), 2: (4, 5), 3: (1, 4)}
    ledger = [
        record(user, f"20140{month}0{day}")
        for user, months in active_months.items()
        for month in months
        for day in (1, 2)
    ]
    ledger += [record(2, "20140601")] * 2
    period = Period.parse("2014-04-01:2014-07-31")
    result = run(
        "active_user_transitions", {"ledger": ledger}, period=period, min_days=2
    )
    expected = {
        4: (3, 1, 1, 1, 0),
        5: (1, 0, 1, 0, 2),
        6: (0, 0, 0, 0, 1),
        7: (1, 0, 0, 1, 0),
    }
    assert_same_rows(
        result, [(date(2014, month, 1), *counts) for month, counts in expected.items()]
    )


def test_reconciliation_orders_duplicate_records_by_first_load_time(run):
    ledger = [
        record(1, "20140801", 15, 5, loaded="2014-08-02 00:00", prev_balance=10),
        record(1, "20140801", 15, 5, loaded="2014-08-09 00:00", prev_balance=10),
        record(1, "20140801", 12, 0, 3, loaded="2014-08-03 00:00", prev_balance=15),
        record(1, "20140802", 99, None, prev_balance=12),
        record(1, "20140805", 20, prev_balance=20),
        record(2, "20140805", 8, 1, prev_balance=5),
    ]
    expected = [(1, august(5), 20, 20, 0, 0, 0, 8), (2, august(5), 5, 8, 1, 0, 2, None)]
    assert_same_rows(run("balance_reconciliation", {"ledger": ledger}), expected)


def test_equal_balances_share_a_band_and_null_balances_are_unbanded(run):
    balances = {1: 5, 2: 5, 3: 7, 4: -1, 5: None}
    ledger = [
        record(user, "20140801", balance, purchase=10**user)
        for user, balance in balances.items()
    ]
    result = run(
        "daily_flow_by_user_size",
        {"ledger": [*ledger, record(3, "20140802", 0, None, 4)]},
    )
    first_day_rows = [
        (august(1), *band, 0)
        for band in ((0, 1, 100_000), (1, 1, 10_000), (3, 2, 110), (8, 1, 1000))
    ]
    assert_same_rows(result, [*first_day_rows, (august(2), 8, 1, 0, 4)])


def test_csv_type_inference_uses_widest_type_per_column(run):
    lines = [
        "A,b,c,d,e",
        " 1 ,1,1,1,",
        f'-2,{2**31},1e3,"1,2",',
        "A,b,c,d,e",
        "x,x",
        "",
    ]
    result = run(
        "csv_type_inference", {"rate_lines": make_raw_line_rows({"f.csv": lines})}
    ).drop("source_table", "file_name")
    expected_types = ["int", "bigint", "double", "string", "string"]
    assert_same_rows(
        result, zip(range(5), "abcde", expected_types, [2, 2, 2, 2, 0], [0, 0, 0, 1, 0])
    )


def test_forecast_monitor_truncates_weekday_mean_and_returns_null_for_unseen_weekdays(
    run,
):
    monday_history = [
        record(1, "20140630", 0, 999),
        record(1, "20140707", 0, 4, -1),
        record(1, "20140825", 0, 7, -2),
    ]
    new_records = [
        record(1, "20140901", 0, 8, None),
        record(1, "20140902", 0, 3, 1),
        record(2, "20140902", 0, 50),
    ]
    result = run(
        "stream_forecast_monitor",
        {
            "ledger": monday_history + new_records,
            "user_profiles": [make_profile(1, None)],
        },
    )
    assert_same_rows(
        result,
        [
            (None, date(2014, 9, 1), 8, 0, 5, -1, 3, 1),
            (None, date(2014, 9, 2), 3, 1, *[None] * 4),
        ],
    )


def test_redemptions_consume_purchases_fifo_and_never_match_future_purchases(run):
    flows = {1: (0, 4), 2: (10, None), 3: (5, 12), 5: (-9, 7), 6: (8, 0)}
    result = run(
        "holding_periods",
        {
            "ledger": [
                record(1, f"2014080{day}", 0, *amounts)
                for day, amounts in flows.items()
            ]
        },
    )
    expected = [
        (0, 1, 4, None),
        (2, 3, 10, 1),
        (3, 3, 2, 0),
        (3, 5, 3, 2),
        (0, 5, 4, None),
        (6, 0, 8, None),
    ]
    assert_same_rows(
        result,
        [
            (1, *[august(day) if day else None for day in row[:2]], *row[2:])
            for row in expected
        ],
    )


@pytest.mark.parametrize("copies", [2, 100], ids=["ordinary", "hot"])
def test_same_day_records_aggregate_into_one_lot_and_one_redemption(
    run, at_scale, copies
):
    flows = [
        (1, 0, 3),
        (1, 5, None),
        (1, -7, 1),
        (2, None, None),
        (3, 0, 2),
        (3, 1, 2),
        (4, 0, 1),
        (5, 6, -2),
    ]
    # Synthetic rows with a null user ID, or a null or invalid date.
    invalid_rows = [
        record(None, "20140801", 0, 9),
        record(1, None, 0, 9),
        record(1, "20140832", 0, 0, 9),
    ]
    rows = [
        record(1, f"2014080{day}", 0, *amounts) for day, *amounts in flows
    ] + invalid_rows
    result = run(
        "holding_periods", {"ledger": rows * copies + [record(2, "20140801")]}
    ).drop("user_id", "held_days")
    expected = [(1, 1, 4), (1, 3, 1), (3, 3, 1), (0, 3, 2), (0, 4, 1), (5, 0, 6)]
    assert_same_rows(
        result,
        [
            (*[august(day) if day else None for day in days], n * copies)
            for *days, n in expected
        ],
    )


def test_empty_ledger_has_no_holding_periods(run):
    assert run("holding_periods", {}).isEmpty()


def test_holding_periods_match_reference_fifo_queue(spark, awkward_dir):
    expected = []
    for user, rows in plain.group_rows(
        plain.fund(awkward_dir).user_records, lambda row: row["user_id"]
    ).items():
        lots = deque()
        for day, day_rows in sorted(
            plain.group_rows(rows, lambda row: row["day"]).items()
        ):
            purchased, to_redeem = (
                sum(max(row[column] or 0, 0) for row in day_rows)
                for column in FLOWS.values()
            )
            lots.append((day, purchased))
            while lots and to_redeem:
                purchase_day, lot_amount = lots.popleft()
                expected.append((user, purchase_day, day, min(lot_amount, to_redeem)))
                lots.extendleft(
                    [(purchase_day, lot_amount - to_redeem)] * (lot_amount > to_redeem)
                )
                to_redeem = max(to_redeem - lot_amount, 0)
            expected.append((user, None, day, to_redeem))
        expected += [
            (user, purchase_day, None, lot_amount) for purchase_day, lot_amount in lots
        ]
    result = discover_jobs()["holding_periods"](spark, awkward_dir).drop("held_days")
    assert_same_rows(result, [row for row in expected if row[3]])


def test_churn_risk_ranks_churned_users_higher_without_data_leakage(spark, small_dir):
    rows = discover_jobs()["user_lapse_risk"](spark, small_dir).collect()
    records_by_user = plain.group_rows(
        plain.fund(small_dir).user_records, lambda row: row["user_id"]
    )
    active_days = {
        user: [
            len(
                {
                    row["day"]
                    for row in plain.filter_by_period(
                        user_records, Period.month(2014, month)
                    )
                }
            )
            for month in (8, 9)
        ]
        for user, user_records in records_by_user.items()
    }
    expected = [
        (user, august_days, september_days < 5)
        for user, (august_days, september_days) in active_days.items()
        if august_days >= 5
    ]
    assert_same_rows(
        [(row.user_id, row.active_days, row.lapsed) for row in rows], expected
    )
    retained_scores, churned_scores = (
        [row.lapse_chance for row in rows if row.lapsed == outcome]
        for outcome in (False, True)
    )
    assert np.greater.outer(churned_scores, retained_scores).mean() >= 0.65

    history_df = read_ledger(spark, small_dir).filter("report_date < '201409'")
    assert_same_rows(
        predict_churn_risk(history_df, REPORT_MONTH, 5).drop("lapsed"),
        [row[:3] for row in rows],
        1e-6,
    )
    with pytest.raises(NothingToTrainOn):
        predict_churn_risk(history_df, Period.month(2013, 7), 5)
