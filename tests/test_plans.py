"""Test physical plans for scalability: predicate pushdown, column pruning, skew handling and shuffle counts."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.builders import record, write_tables
from tidebook.catalog import discover_jobs
from tidebook.operators.skew import HOT_KEY_ROWS_CONF

JOBS = discover_jobs()


@pytest.fixture
def plan(spark, tiny_dir, configure, capsys):
    configure({"spark.sql.maxMetadataStringLength": "2000"})

    def explain(name, **options):
        JOBS[name](spark, tiny_dir, **options).explain()
        return capsys.readouterr().out

    return explain


def find_ledger_scan(plan_text):
    (scan,) = [
        line
        for line in plan_text.splitlines()
        if "FileScan" in line and "/ledger.parquet" in line
    ]
    return scan


@pytest.mark.parametrize(
    "name", ["filter_month", "user_forecast_horizon", "city_daily_flow_trend"]
)
def test_period_filter_is_pushed_down(plan, name):
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(report_date,201",
        find_ledger_scan(plan(name)),
    )


@pytest.mark.parametrize(
    ("condition", "pushed"),
    [
        ("= '20140301'", "EqualTo(report_date,20140301)"),
        ("LIKE '201408%'", "StringStartsWith(report_date,201408)"),
    ],
)
def test_adhoc_sql_date_filter_is_pushed_down(plan, condition, pushed):
    statement = f"SELECT report_date, sum(balance) FROM ledger WHERE date_text {condition} GROUP BY ALL"
    assert pushed in find_ledger_scan(plan("adhoc_sql", statement=statement))


@pytest.mark.parametrize("name", ["ledger_running_net_flow", "balance_reconciliation"])
def test_hot_account_is_filtered_by_id_without_rescan(plan, at_scale, name):
    assert "EqualNullSafe(user_id,900001)" in find_ledger_scan(plan(name))


@pytest.mark.parametrize(
    "limit", [HOT_KEY_ROWS_CONF, "spark.sql.windowExec.buffer.in.memory.threshold"]
)
def test_only_hot_accounts_are_aggregated_by_day_before_lot_matching(
    plan, configure, limit
):
    configure({limit: "200"})
    regular_plan, hot_plan, _ = plan("holding_periods").split("FileScan")
    assert "partial_sum" in hot_plan and "partial_sum" not in regular_plan


def test_salted_join_prunes_unused_columns(plan, at_scale):
    plan_text = plan("city_daily_balance")
    assert "_salt" in plan_text and "Broadcast" not in plan_text
    assert (
        "ReadSchema: struct<user_id:bigint,report_date:string,balance:bigint>"
        in find_ledger_scan(plan_text)
    )


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("ledger_star_join", 0),
        ("ledger_rates_asof", 0),
        ("encoded_feature_rows", 0),
        ("user_activity_streaks", 1),
        ("ledger_running_net_flow", 1),
        ("balance_reconciliation", 1),
        ("city_daily_balance", 1),
        ("holding_periods", 1),
        ("user_lag_features", 2),
        ("user_forecast_horizon", 2),
    ],
)
def test_plan_has_expected_shuffles_and_no_python_udfs_or_cross_joins(
    plan, name, shuffles
):
    plan_text = plan(name)
    assert len(re.findall(r"\bExchange (hash|range|Single)", plan_text)) == shuffles
    assert not re.search("Python|Cartesian|NestedLoop", plan_text)


def test_reconciliation_partition_count_scales_with_input_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "tidebook.plans.quality.cleaning._RECORDS_PER_PARTITION", 100, raising=False
    )
    data_dir = write_tables(
        tmp_path,
        ledger=[record(user, "20140801", 1, prev_balance=0) for user in range(4000)],
    )
    counts_df = (
        JOBS["balance_reconciliation"](spark, data_dir)
        .groupBy(spark_partition_id())
        .count()
    )
    partition_sizes = [n for _, n in counts_df.collect()]
    assert sum(partition_sizes) == 4000 and max(partition_sizes) < 150


def test_top_n_limit_is_applied_before_shuffle(plan, monkeypatch):
    monkeypatch.setattr("tidebook.operators.ranking.materialize", lambda df: df)
    assert re.search(
        r"WindowGroupLimit \[city#\d+, _piece.*Partial", plan("city_top_users")
    )
