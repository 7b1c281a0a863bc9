"""Linear forecasts per account size band, reconciled with the fund-wide forecast."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    explode,
    lit,
    row_number,
    try_divide,
    when,
)

from tidebook import defaults
from tidebook.errors import NothingToTrainOn
from tidebook.functions.flows import FLOWS, sum_flows, sum_columns
from tidebook.models import daily
from tidebook.operators.joins import lookup_join
from tidebook.operators.least_squares import fit_least_squares
from tidebook.operators.series import with_imputed_lags
from tidebook.periods import Period
from tidebook.plans.analysis.by_user import assign_size_bands
from tidebook.sources.readers import read_ledger, read_rates, read_yields
from tidebook.sources.records import dated
from tidebook.storage.scratch import materialize

_FUND_TOTAL_BAND = -1


def build_band_series(ledger: DataFrame, period: Period, n_bands: int) -> DataFrame:
    """Aggregate flows for each observed band, plus the fund total as band -1, on every date with records."""
    records = dated(ledger, period)
    banded = lookup_join(
        records, assign_size_bands(records, n_bands), "user_id", "left"
    ).fillna(0, ["size_band"])
    flows = materialize(banded.groupBy("size_band", "report_date").agg(*sum_flows()))
    bands = [band for (band,) in flows.select("size_band").distinct().take(n_bands + 1)]
    band_date_spine = flows.select(
        explode(lit(bands).cast("array<int>")).alias("size_band"), "report_date"
    )
    fund_flows = flows.withColumn("size_band", lit(_FUND_TOTAL_BAND))
    dense_flows = flows.union(fund_flows).unionByName(
        band_date_spine, allowMissingColumns=True
    )
    return dense_flows.groupBy("size_band", "report_date").agg(*sum_columns(*FLOWS))


def reconcile_forecasts(forecasts: DataFrame) -> DataFrame:
    """Allocate the daily gap between the fund and summed band forecasts pro rata by absolute band forecast."""
    by_date = Window.partitionBy("report_date")
    is_band = col("size_band") != _FUND_TOTAL_BAND
    for flow in FLOWS:
        pred = col(f"{flow}_fit")
        gap = F.sum(when(is_band, -pred).otherwise(pred)).over(by_date)
        share = try_divide(F.abs(pred), F.sum(when(is_band, F.abs(pred))).over(by_date))
        forecasts = forecasts.withColumn(
            f"{flow}_reconciled",
            pred + gap * coalesce(share, 1 / count_if(is_band).over(by_date)),
        )
    return forecasts.filter(is_band)


def forecast_by_band(
    ledger: DataFrame,
    yields: DataFrame,
    rates: DataFrame,
    training: Period,
    horizon: Period,
    n_bands: int,
) -> DataFrame:
    """Return base and reconciled forecasts per band and horizon day; the latter sum to the fund forecast."""
    daily.validate_horizon_start(training, horizon)
    series = daily.with_market_rates(
        build_band_series(ledger, Period.through(training.end), n_bands), yields, rates
    )
    newest_first = Window.partitionBy("size_band").orderBy(desc("report_date"))
    lagged = with_imputed_lags(series, ["purchase"], ["size_band"])
    features = materialize(
        lagged.withColumn("rows_from_end", row_number().over(newest_first) - 1)
    )
    if features.filter(training.contains()).isEmpty():
        raise NothingToTrainOn(f"no record is dated in {training}")

    models = fit_least_squares(
        features.filter(training.contains()),
        ["size_band"],
        daily.DAILY_FEATURES,
        list(FLOWS),
    )
    state_aggs = [
        agg.alias(name)
        for name, agg in daily.initial_state_aggregates(
            "rows_from_end", training
        ).items()
    ]
    forecasts = daily.forecast_recursively(
        models.join(features.groupBy("size_band").agg(*state_aggs), "size_band"),
        horizon,
    )
    return reconcile_forecasts(
        forecasts.select("size_band", "report_date", *[f"{flow}_fit" for flow in FLOWS])
    )


def run_segment_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    training: Period = defaults.DAILY_TRAINING,
    horizon: Period = defaults.HORIZON,
    n_bands: int = defaults.SIZE_BANDS,
) -> DataFrame:
    """Forecast daily flows per account size band, reconciled to sum to the fund-wide forecast."""
    tables = [read(spark, data_dir) for read in (read_ledger, read_yields, read_rates)]
    return forecast_by_band(*tables, training, horizon, n_bands)
