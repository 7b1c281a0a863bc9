"""Test the linear and weekday forecasts against a NumPy reference, and check their output files."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests import brute_force as plain
from tests.builders import read_part_file_lines, record, write_tables
from tests.compare import assert_same_rows
from tidebook import NothingToTrainOn, Period
from tidebook.defaults import BACKTEST_MONTHS, DAILY_TRAINING, HORIZON
from tidebook.functions.flows import FLOWS
from tidebook.plans.basics import model_steps
from tidebook.plans.forecasts import by_size, fund_wide, grouped
from tidebook.sources.records import StarSchema

TOLERANCE = 1e-7
PREDICTION_COLUMNS = ("report_date", "purchase_fit", "redeem_fit")


@pytest.fixture(params=["tiny_dir", "awkward_dir"])
def data(request):
    return request.getfixturevalue(request.param)


def predict_one_step_ahead(series, period):
    models = plain.fit_flow_models(series, DAILY_TRAINING)
    return [
        row
        | {
            f"{flow}_fit": plain.predict(models[flow], row["features"])
            for flow in FLOWS
        }
        for row in plain.filter_by_period(series, period)
    ]


def iter_eligible_series(data_dir, rows, group_col, period):
    for group_key, group in plain.group_rows(rows, lambda row: row[group_col]).items():
        series = plain.fund(data_dir).gapless_series(group, period)
        if (
            sum(
                row["purchase"] != 0
                for row in plain.filter_by_period(series, DAILY_TRAINING)
            )
            >= 10
        ):
            yield group_key, series


def test_one_step_forecast(spark, data, tmp_path):
    (tmp_path / "forecast_linear.csv").write_text("an earlier forecast")
    forecast_df = fund_wide.run_forecast_linear(spark, data, tmp_path)
    expected = predict_one_step_ahead(plain.fund(data).series(), HORIZON)
    assert_same_rows(
        forecast_df.select(*PREDICTION_COLUMNS),
        [(r["day"], r["purchase_fit"], r["redeem_fit"]) for r in expected],
        TOLERANCE,
    )
    expected_lines = [
        f"{r.report_date:%Y%m%d},{int(r.purchase_fit)},{int(r.redeem_fit)}"
        for r in forecast_df.collect()
    ]
    output_lines = (tmp_path / "forecast_linear.csv").read_text().splitlines()
    assert output_lines == ["report_date,purchase,redeem", *sorted(expected_lines)]


def test_horizon_forecast(spark, data, tmp_path):
    fund = plain.fund(data)
    expected = plain.forecast_recursively(
        fund, fund.series(DAILY_TRAINING.end), DAILY_TRAINING, 30
    )
    forecast_df = fund_wide.run_forecast_linear_horizon(spark, data, tmp_path)
    days = plain.days_in_period(HORIZON)
    assert_same_rows(
        forecast_df.select(*PREDICTION_COLUMNS),
        [(day, *preds) for day, preds in zip(days, expected)],
        TOLERANCE,
    )
    (output_lines,) = read_part_file_lines(tmp_path / "forecast_linear_horizon")
    assert output_lines[0] == "report_date,purchase,redeem" and len(output_lines) == 31
    with pytest.raises(FileExistsError):
        fund_wide.run_forecast_linear_horizon(spark, data, tmp_path)


def test_band_forecasts_reconcile_to_fund_forecast(spark, data):
    fund = plain.fund(data)
    rows = plain.filter_by_period(fund.dated, Period.through(DAILY_TRAINING.end))
    rows_by_user = plain.group_rows(
        plain.complete(rows, ["user_id", "balance"]), lambda row: row["user_id"]
    )
    sizes = {
        user: max(row["balance"] for row in group)
        for user, group in rows_by_user.items()
    }
    bands = {
        user: 1 + 10 * sum(other < size for other in sizes.values()) // len(sizes)
        for user, size in sizes.items()
    }

    def forecast(group):
        series = fund.series_on(group, {row["day"] for row in rows})
        return np.array(plain.forecast_recursively(fund, series, DAILY_TRAINING, 30))

    band_preds = {
        band: forecast(group)
        for band, group in plain.group_rows(
            rows, lambda row: bands.get(row["user_id"], 0)
        ).items()
    }
    adjustment_rate = (forecast(rows) - sum(band_preds.values())) / sum(
        map(np.abs, band_preds.values())
    )
    expected = [
        (band, day, *values)
        for band, preds in band_preds.items()
        for day, values in zip(
            plain.days_in_period(HORIZON),
            np.hstack([preds, preds + np.abs(preds) * adjustment_rate]).tolist(),
        )
    ]
    assert_same_rows(by_size.run_segment_forecast(spark, data), expected, 1e-6)
    with pytest.raises(NothingToTrainOn):
        by_size.run_segment_forecast(
            spark, data, training=Period.month(2001, 1), horizon=Period.month(2001, 2)
        )


def test_horizon_forecast_seeds_short_series_with_mean(spark, tmp_path):
    purchases = [10, 40, 25, 70, None]
    rows = [
        record(1, f"2014081{n}", purchase=amount, redeem=n * n)
        for n, amount in enumerate(purchases)
    ]
    data_dir = write_tables(tmp_path, ledger=rows)
    expected = plain.forecast_recursively(
        plain.fund(data_dir), plain.fund(data_dir).series(), DAILY_TRAINING, 30
    )
    forecast_df = fund_wide.run_forecast_linear_horizon(spark, data_dir).select(
        *PREDICTION_COLUMNS
    )
    assert_same_rows(
        forecast_df,
        [(d, *preds) for d, preds in zip(plain.days_in_period(HORIZON), expected)],
        TOLERANCE,
    )


def test_horizon_forecast_has_no_lookahead_leakage(spark, awkward_dir):
    ledger, _, yields, rates = StarSchema.read(spark, awkward_dir)
    history_dfs = [ledger.filter("report_date < '201409'")]
    history_dfs += [quotes.filter("mfd_date < '201409'") for quotes in (yields, rates)]
    forecast_df = fund_wide.linear_horizon_forecast(
        ledger, yields, rates, DAILY_TRAINING, HORIZON
    )
    assert_same_rows(
        forecast_df,
        fund_wide.linear_horizon_forecast(
            *history_dfs, DAILY_TRAINING, HORIZON
        ).collect(),
    )


@pytest.mark.parametrize(
    "job", [fund_wide.run_forecast_linear_horizon, grouped.run_user_forecast_horizon]
)
def test_horizon_must_start_day_after_training(spark, tiny_dir, job):
    with pytest.raises(ValueError, match="day after training"):
        job(spark, tiny_dir, horizon=Period.parse("2014-09-02:2014-09-30"))


def test_empty_training_period_raises(spark, tiny_dir):
    training = Period.month(2001, 1)
    horizon = Period.month(2001, 2)
    with pytest.raises(NothingToTrainOn, match="2001-01-01"):
        fund_wide.run_forecast_linear(spark, tiny_dir, training=training)
    with pytest.raises(NothingToTrainOn):
        fund_wide.run_forecast_linear_horizon(
            spark, tiny_dir, training=training, horizon=horizon
        )


def test_weekday_forecast_writes_single_file_without_header(spark, tmp_path):
    mondays = [
        record(1, "20140804", purchase=1, redeem=-1),
        record(1, "20140811", purchase=2, redeem=-2),
    ]
    data_dir = write_tables(
        tmp_path / "data", ledger=[*mondays, record(1, "20140630", purchase=99)]
    )
    horizon = Period.parse("2014-09-01:2014-09-02")
    fund_wide.run_forecast_weekday_profile(spark, data_dir, tmp_path, horizon=horizon)
    assert (
        tmp_path / "forecast_weekday.csv"
    ).read_text() == "20140901,1,-1\n20140902,,\n"


def test_saved_models_match_reference_and_score_after_reload(spark, data, tmp_path):
    series = plain.fund(data).series()
    models = plain.fit_flow_models(series, DAILY_TRAINING)
    predictions = predict_one_step_ahead(series, DAILY_TRAINING)
    residuals = {
        flow: [r[flow] - r[f"{flow}_fit"] for r in plain.complete(predictions, [flow])]
        for flow in FLOWS
    }
    expected = [
        (flow, len(residuals[flow]), *models[flow], plain.rmse(residuals[flow]))
        for flow in FLOWS
    ]
    assert_same_rows(
        fund_wide.run_linear_model_summary(spark, data, tmp_path), expected, TOLERANCE
    )

    loaded_models = fund_wide.load_models(spark, tmp_path)
    scored_df = fund_wide.score_days(
        fund_wide.read_daily_features(spark, data), loaded_models, DAILY_TRAINING
    )
    expected_scores = [
        (row["day"], row["purchase_fit"], row["redeem_fit"]) for row in predictions
    ]
    assert_same_rows(scored_df.select(*PREDICTION_COLUMNS), expected_scores, TOLERANCE)


def test_linear_model_fit_score_and_evaluate_steps(spark, awkward_dir):
    series = plain.fund(awkward_dir).series()
    models = plain.fit_flow_models(series, DAILY_TRAINING)
    predictions = predict_one_step_ahead(series, Period.through(date.max))
    expected_terms = [
        (flow, *term)
        for flow in FLOWS
        for term in zip(fund_wide.COEFFICIENTS, models[flow])
    ]
    assert_same_rows(
        model_steps.run_fit_linear(spark, awkward_dir), expected_terms, TOLERANCE
    )

    expected_scores = [
        [row[name] for name in ("day", *FLOWS, *PREDICTION_COLUMNS[1:])]
        for row in predictions
    ]
    assert_same_rows(
        model_steps.run_score_batch(spark, awkward_dir), expected_scores, TOLERANCE
    )

    holdout_rows = [row for row in predictions if row["day"] > DAILY_TRAINING.end]
    expected_rmse = [
        plain.rmse(
            r[flow] - r[f"{flow}_fit"] for r in plain.complete(holdout_rows, [flow])
        )
        for flow in FLOWS
    ]
    metrics_df = model_steps.run_evaluate_rmse(spark, awkward_dir).filter(
        col("stretch") == "after"
    )
    assert_same_rows(
        metrics_df, [("after", len(holdout_rows), *expected_rmse)], TOLERANCE
    )


def test_backtest(spark, data):
    series, expected = plain.fund(data).series(), []
    for start in [day for day in plain.days_in_period(BACKTEST_MONTHS) if day.day == 1]:
        training = Period((start - timedelta(45)).replace(day=1), start - timedelta(1))
        for flow, model in plain.fit_flow_models(series, training).items():
            train_rows, test_rows = (
                plain.complete(plain.filter_by_period(series, period), [flow])
                for period in (training, Period.month(start.year, start.month))
            )
            rows_by_weekday = plain.group_rows(
                train_rows, lambda row: row["day"].weekday()
            )
            errors = {
                "linear": [
                    row[flow] - plain.predict(model, row["features"])
                    for row in test_rows
                ],
                "weekday": [
                    row[flow] - sum(r[flow] for r in weekday_rows) / len(weekday_rows)
                    for row in test_rows
                    if (weekday_rows := rows_by_weekday[row["day"].weekday()])
                ],
            }
            expected += [
                (start, flow, name, len(e), plain.rmse(e)) for name, e in errors.items()
            ]
    assert_same_rows(fund_wide.run_forecast_backtest(spark, data), expected, TOLERANCE)


def test_backtest_keeps_months_without_training_or_test_data(spark, tiny_dir):
    result_df = fund_wide.run_forecast_backtest(
        spark, tiny_dir, months=Period.parse("2013-06-01:2013-07-31")
    )
    assert result_df.select("n_days", "rmse").collect() == [(0, None)] * 8


def test_city_forecasts(spark, data):
    period = DAILY_TRAINING.spanning(HORIZON).reaching_back(7)
    expected = [
        (
            city,
            row["day"],
            row["purchase"],
            row["redeem"],
            row["purchase_fit"],
            row["redeem_fit"],
        )
        for city, series in iter_eligible_series(
            data, plain.fund(data).profiled, "city", period
        )
        for row in predict_one_step_ahead(series, HORIZON)
    ]
    assert expected
    assert_same_rows(grouped.run_city_forecast_linear(spark, data), expected, TOLERANCE)


def test_user_forecasts(spark, data):
    fund = plain.fund(data)
    period = DAILY_TRAINING.reaching_back(7)
    expected = [
        (
            user,
            *map(
                sum, zip(*plain.forecast_recursively(fund, series, DAILY_TRAINING, 30))
            ),
        )
        for user, series in iter_eligible_series(
            data, fund.user_records, "user_id", period
        )
    ]
    assert expected
    assert_same_rows(
        grouped.run_user_forecast_horizon(spark, data), expected, TOLERANCE
    )
