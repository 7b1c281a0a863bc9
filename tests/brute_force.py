"""Python and NumPy reference implementations of the tables and daily models, for jobs that SQL cannot express."""

import math
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from datetime import date, timedelta
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq

from tidebook.functions.flows import FLOWS
from tidebook.periods import Period
from tidebook.sources.schemas import OVERNIGHT_RATE_COLUMN, YIELD_COLUMN


def parse_date_or_none(text: str | None) -> date | None:
    if text is None or not re.fullmatch("[0-9]{8}", text):
        return None
    try:
        return date(int(text[:4]), int(text[4:6]), int(text[6:]))
    except ValueError:
        return None


def days_in_period(period: Period) -> list[date]:
    return [period.start + timedelta(offset) for offset in range(period.n_days)]


def group_rows(
    rows: Iterable[dict], key: Callable[[dict], object]
) -> dict[object, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def filter_by_period(rows: Iterable[dict], period: Period) -> list[dict]:
    return [row for row in rows if period.start <= row["day"] <= period.end]


def complete(rows: Iterable[dict], columns: Sequence[str]) -> list[dict]:
    return [row for row in rows if all(row[name] is not None for name in columns)]


def rmse(errors: Iterable[float]) -> float | None:
    squared_errors = [float(error) ** 2 for error in errors]
    return (
        math.sqrt(sum(squared_errors) / len(squared_errors)) if squared_errors else None
    )


def least_squares(
    features: Sequence[Sequence[float]], labels: Sequence[float]
) -> list[float]:
    """Return the intercept and coefficients, fitted by SVD on the standardized features."""
    x = np.array(features, dtype=float)
    y = np.array(labels, dtype=float)
    scale = np.where(x.std(axis=0) > 0, x.std(axis=0), 1)
    coefficients = (
        np.linalg.lstsq((x - x.mean(axis=0)) / scale, y - y.mean(), rcond=1e-10)[0]
        / scale
    )
    return [float(y.mean() - x.mean(axis=0) @ coefficients), *coefficients.tolist()]


def predict(model: Sequence[float], features: Sequence[float]) -> float:
    return model[0] + sum(
        coefficient * value for coefficient, value in zip(model[1:], features)
    )


class FundDataset:
    """An in-memory copy of a data directory. Rows with a valid date store it under ``day``."""

    def __init__(self, data_dir: str) -> None:
        def read_rows(name: str) -> list[dict]:
            return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()

        def index_by_day(rows: list[dict]) -> dict[date, dict]:
            row_by_day = {parse_date_or_none(row.pop("mfd_date")): row for row in rows}
            return {
                d: {k: v if v == v else None for k, v in row.items()}
                for d, row in row_by_day.items()
            }

        self.profiles = {row["user_id"]: row for row in read_rows("user_profiles")}
        self.yields = index_by_day(read_rows("fund_yields"))
        self.rates = index_by_day(read_rows("bank_rates"))
        rows = [
            row | {"day": parse_date_or_none(row["report_date"])}
            for row in read_rows("ledger")
        ]
        self.dated = complete(rows, ["day"])
        self.user_records = complete(self.dated, ["user_id"])
        self.profiled = [
            r | self.profiles[r["user_id"]]
            for r in self.dated
            if r["user_id"] in self.profiles
        ]
        self.joined = [
            row
            | self.yields[day]
            | self.rates[day]
            | {
                "year": day.year,
                "month": day.month,
                "weekday": day.isoweekday() % 7 + 1,
            }
            for row in self.profiled
            if (day := row["day"]) in self.yields and day in self.rates
        ]

    def quotes(self, day: date) -> list[float | None]:
        return [
            self.yields.get(day, {}).get(YIELD_COLUMN),
            self.rates.get(day, {}).get(OVERNIGHT_RATE_COLUMN),
        ]

    def last_quotes(self, days: Iterable[date]) -> list[float]:
        latest_quotes = [0.0, 0.0]
        for day in days:
            latest_quotes = [
                old if new is None else new
                for old, new in zip(latest_quotes, self.quotes(day))
            ]
        return latest_quotes

    def series(self, through: date = date.max) -> list[dict]:
        """Return fund-wide totals and linear model ``features`` for each date that has records."""
        series = []
        rows_by_day = group_rows(
            filter_by_period(self.dated, Period.through(through)),
            lambda row: row["day"],
        )
        for day, rows in sorted(rows_by_day.items()):
            amounts_by_flow = {
                flow: [row[name] for row in complete(rows, [name])]
                for flow, name in FLOWS.items()
            }
            series.append(
                {
                    "day": day,
                    **{
                        flow: sum(v) if v else None
                        for flow, v in amounts_by_flow.items()
                    },
                }
            )
        return self._with_features(series)

    def gapless_series(self, rows: list[dict], period: Period) -> list[dict]:
        """Return totals of ``rows`` and linear model ``features`` for every day in ``period``."""
        return self.series_on(rows, days_in_period(period))

    def series_on(self, rows: list[dict], days: Iterable[date]) -> list[dict]:
        """Return totals of ``rows`` and linear model ``features`` for each of the given days."""
        rows_by_day = group_rows(rows, lambda row: row["day"])
        return self._with_features(
            [
                {
                    "day": day,
                    **{
                        flow: sum(r[name] or 0 for r in rows_by_day[day])
                        for flow, name in FLOWS.items()
                    },
                }
                for day in sorted(days)
            ]
        )

    def _with_features(self, series: list[dict]) -> list[dict]:
        purchases = impute_purchases(series)
        for i, row in enumerate(series):
            row["features"] = [
                purchases[i + 6],
                purchases[i],
                *[q or 0.0 for q in self.quotes(row["day"])],
            ]
        return series


@cache
def fund(data_dir: str) -> FundDataset:
    return FundDataset(data_dir)


def impute_purchases(series: list[dict]) -> list[float]:
    """Return the purchases left-padded by seven values, using the integer-truncated mean for padding and nulls."""
    observed = [row["purchase"] for row in complete(series, ["purchase"])]
    mean = int(sum(observed) / len(observed))
    return [mean] * 7 + [
        mean if row["purchase"] is None else row["purchase"] for row in series
    ]


def fit_flow_models(
    series: list[dict], training_period: Period
) -> dict[str, list[float]]:
    models = {}
    for flow in FLOWS:
        training_rows = complete(filter_by_period(series, training_period), [flow])
        models[flow] = least_squares(
            [row["features"] for row in training_rows],
            [row[flow] for row in training_rows],
        )
    return models


def forecast_recursively(
    dataset: FundDataset, series: list[dict], training_period: Period, n_days: int
) -> list[list[float]]:
    """Forecast both flows for ``n_days`` after the series, feeding predicted purchases back as lag features."""
    models = fit_flow_models(series, training_period)
    purchases = impute_purchases(series)
    latest_quotes = dataset.last_quotes(
        row["day"] for row in filter_by_period(series, training_period)
    )
    predictions = []
    for _ in range(n_days):
        predictions.append(
            [
                predict(models[flow], [purchases[-1], purchases[-7], *latest_quotes])
                for flow in FLOWS
            ]
        )
        purchases.append(predictions[-1][0])
    return predictions
