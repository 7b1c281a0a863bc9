"""Test that approximate aggregates, samples, splits and segments are within tolerance of exact results."""

import math
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest

from tests import brute_force as plain
from tests.builders import record, write_tables
from tests.compare import assert_same_rows
from tidebook.defaults import HISTORY, REPORT_MONTH
from tidebook.functions.flows import FLOWS
from tidebook.plans.analysis import estimates
from tidebook.plans.analysis.segments import run_segment_daily_flow, run_user_segments
from tidebook.plans.basics.totals import run_split_train_test
from tidebook.plans.features.record_level import (
    build_holdout_assignment,
    run_holdout_split,
)
from tidebook.sources.readers import read_ledger


@pytest.fixture(params=["small_dir", "awkward_dir"])
def data(request):
    return request.getfixturevalue(request.param)


def month_start(row):
    return row["day"].replace(day=1)


def approx_user_count(rows):
    exact_count = len({row["user_id"] for row in rows})
    return pytest.approx(exact_count, rel=0.05, abs=2 if exact_count else 0)


def test_distinct_users_with_subtotals(spark, data):
    grouping_sets = [
        lambda row: ("month,city", month_start(row), row["city"]),
        lambda row: ("month", month_start(row), None),
        lambda row: ("city", None, row["city"]),
        lambda row: ("all", None, None),
    ]
    expected = {
        key: (len(rows), approx_user_count(rows))
        for key_fn in grouping_sets
        for key, rows in plain.group_rows(plain.fund(data).profiled, key_fn).items()
    }
    estimated = estimates.run_approx_distinct_users(spark, data).collect()
    assert {row[:3]: row[3:] for row in estimated} == expected


def test_rolling_user_counts_from_stored_sketches(spark, data, tmp_path):
    records = plain.fund(data).user_records
    rows_by_day = plain.group_rows(records, lambda row: row["day"])
    expected = {
        (day, window_days): approx_user_count(
            row for n in range(window_days) for row in rows_by_day[day - timedelta(n)]
        )
        for day in plain.days_in_period(HISTORY)
        for window_days in (1, 7, 30)
    }
    estimated = estimates.run_approx_rolling_users(spark, data, tmp_path).collect()
    assert {row[:2]: row.users_estimate for row in estimated} == expected
    august_df = estimates.estimate_users_in_period(
        spark.read.parquet(str(tmp_path / "daily_user_sketches")), REPORT_MONTH
    )
    assert august_df.first().users_estimate == approx_user_count(
        plain.filter_by_period(records, REPORT_MONTH)
    )


def test_balance_quantiles(spark, data):
    non_null_rows = plain.complete(plain.fund(data).profiled, ["balance"])
    groups = plain.group_rows(
        non_null_rows, lambda row: (month_start(row), row["city"])
    )
    rows = estimates.run_approx_balance_quantiles(spark, data).collect()
    assert {row[:2]: row.n_balances for row in rows} == {
        key: len(group) for key, group in groups.items()
    }
    for row in rows:
        balances, n = [r["balance"] for r in groups[row[:2]]], row.n_balances
        for quantile, value in zip((0.5, 0.9, 0.99), row[3:]):
            assert value in balances
            assert (
                sum(balance < value for balance in balances)
                <= (quantile + 0.002) * n + 1
            )
            assert (
                sum(balance <= value for balance in balances)
                >= (quantile - 0.002) * n - 1
            )


def test_sampled_active_users(spark, data):
    user_days = {(row["user_id"], row["day"]) for row in plain.fund(data).user_records}
    active_days = Counter((user, day.replace(day=1)) for user, day in user_days)
    exact_counts = Counter(
        month for (_, month), n_days in active_days.items() if n_days >= 5
    )
    sampled = estimates.run_approx_active_user_count(spark, data).collect()
    assert len(sampled) == 15
    for month, n_sampled, estimate in sampled:
        assert estimate == 10 * n_sampled
        assert abs(estimate - exact_counts[month]) <= 20 + 15 * math.sqrt(
            exact_counts[month]
        )
    full_sample_df = estimates.run_approx_active_user_count(spark, data, fraction=1.0)
    assert_same_rows(
        full_sample_df,
        [(month, exact_counts[month], exact_counts[month]) for month, _, _ in sampled],
    )


def test_holdout_split_is_balanced_and_grouped_by_user_day(spark, data, tmp_path):
    assignments = run_holdout_split(spark, data, tmp_path).collect()
    counts = Counter(
        (row["user_id"], row["day"]) for row in plain.fund(data).user_records
    )
    assert {row[:2]: row.n_rows for row in assignments} == counts
    for key_fn in (
        lambda row: 0,
        lambda row: row.user_id,
        lambda row: row.report_date.replace(day=1),
    ):
        for group in plain.group_rows(assignments, key_fn).values():
            train_fraction = sum(row.side == "train" for row in group) / len(group)
            assert abs(train_fraction - 0.7) <= 3 / math.sqrt(len(group))
    for split_df in (
        spark.read.parquet(str(tmp_path / "holdout")),
        run_split_train_test(spark, data),
    ):
        counts_df = split_df.groupBy("user_id", "report_date", "side").count()
        assert_same_rows(
            counts_df.select("user_id", "report_date", "count", "side"), assignments
        )


def test_holdout_assignment_depends_only_on_user_day_and_seed(spark, awkward_dir):
    ledger = read_ledger(spark, awkward_dir)

    def collect_assignments(df, seed):
        return set(build_holdout_assignment(df, (7, 3), seed).drop("n_rows").collect())

    assert (
        collect_assignments(ledger.filter("balance > 500").repartition(3), 42)
        < collect_assignments(ledger, 42)
        != collect_assignments(ledger, 43)
    )
    with pytest.raises(ValueError, match="weights"):
        build_holdout_assignment(ledger, (0, 0), 42)


def test_segments_are_compact_clusters_numbered_by_size(spark, data):
    users = run_user_segments(spark, data).collect()
    expected = [
        (
            user,
            len({r["day"] for r in rows}),
            *[sum(r[name] or 0 for r in rows) for name in FLOWS.values()],
        )
        for user, rows in plain.group_rows(
            plain.fund(data).user_records, lambda row: row["user_id"]
        ).items()
    ]
    assert_same_rows([user[:4] for user in users], expected)
    members = plain.group_rows(users, lambda user: user.segment)
    assert sorted(
        members, key=lambda segment: (-len(members[segment]), min(members[segment]))
    ) == [*range(5)]

    points = np.log1p(
        np.maximum(np.array([user[1:4] for user in users], dtype=float), 0)
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    segments = np.array([user.segment for user in users])
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.97
    assert ((points - centroids[segments]) ** 2).sum() <= 0.3 * (points**2).sum()


def test_daily_flows_by_segment(spark, awkward_dir):
    segment_by_user = dict(
        run_user_segments(spark, awkward_dir).select("user_id", "segment").collect()
    )
    groups = plain.group_rows(
        plain.fund(awkward_dir).user_records,
        lambda r: (r["day"], segment_by_user[r["user_id"]]),
    )
    expected = [
        (
            *key,
            len(rows),
            *[sum(row[name] or 0 for row in rows) for name in FLOWS.values()],
        )
        for key, rows in groups.items()
    ]
    assert_same_rows(run_segment_daily_flow(spark, awkward_dir), expected)


@pytest.mark.parametrize(
    ("purchases", "sizes"),
    [
        ([], []),
        ([5, 5, 5], [3]),
        ([1, 9, 9, -4, 0], [2, 2, 1]),
        ([0, 0, *range(10**6, 10**6 + 4)], [2, 1, 1, 1, 1]),
    ],
)
def test_few_distinct_feature_vectors_get_one_segment_each(
    spark, tmp_path, purchases, sizes
):
    rows = [
        record(user, "20140801", purchase=amount)
        for user, amount in enumerate(purchases)
    ]
    users = run_user_segments(spark, write_tables(tmp_path, ledger=rows)).collect()
    assert sorted(Counter(user.segment for user in users).items()) == list(
        enumerate(sizes)
    )


def test_nearly_identical_users_still_produce_five_segments(spark, tmp_path):
    purchases = [0] * 50 + [10**9 + step**4 for step in range(7)]
    rows = [
        record(user, "20140801", purchase=amount)
        for user, amount in enumerate(purchases)
    ]
    users = run_user_segments(spark, write_tables(tmp_path, ledger=rows)).collect()
    assert {user.segment for user in users} == {*range(5)}
