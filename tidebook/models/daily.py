"""Models of daily totals: linear in lagged purchases and market rates, or by weekday."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    dayofweek,
    element_at,
    expr,
    lit,
    max_by,
    posexplode,
    sequence,
    when,
    zeroifnull,
)

from tidebook.errors import NothingToTrainOn
from tidebook.functions.flows import FLOWS, sum_flows_nullable
from tidebook.functions.numbers import truncated_mean
from tidebook.operators.least_squares import (
    fit_least_squares,
    linear_prediction,
    model_column_name,
)
from tidebook.operators.series import LAG_OFFSETS, lag_column_name, with_imputed_lags
from tidebook.periods import Period
from tidebook.sources.records import dated, with_quotes
from tidebook.sources.schemas import OVERNIGHT_RATE_COLUMN, YIELD_COLUMN

MARKET_FEATURES = (YIELD_COLUMN, OVERNIGHT_RATE_COLUMN)
# The purchase and the redemption model both use these four features, in this order.
DAILY_FEATURES = (
    *[lag_column_name(n, "purchase") for n in LAG_OFFSETS],
    *MARKET_FEATURES,
)
MAX_LAG = max(LAG_OFFSETS)

# For each flow: the intercept, then one coefficient per daily feature.
DailyModels = Mapping[str, Sequence[float]]


def build_daily_series(ledger: DataFrame, period: Period | None = None) -> DataFrame:
    """Fund-wide ``purchase`` and ``redeem`` per date with records; null if no amount is known."""
    return dated(ledger, period).groupBy("report_date").agg(*sum_flows_nullable())


def with_market_rates(
    series: DataFrame, yields: DataFrame, rates: DataFrame
) -> DataFrame:
    """Add each day's yield and overnight rate, 0 without a quote; ``quoted_*`` keeps the null."""
    quoted = with_quotes(
        series, yields, rates.select("mfd_date", OVERNIGHT_RATE_COLUMN), "left"
    )
    as_quoted = {f"quoted_{name}": col(name) for name in MARKET_FEATURES}
    return quoted.withColumns(as_quoted).fillna(0.0, list(MARKET_FEATURES))


def build_daily_features(
    ledger: DataFrame, yields: DataFrame, rates: DataFrame, period: Period | None = None
) -> DataFrame:
    """The fund-wide series with its rates and mean-filled lags.

    The ledger is reduced to one row per day before anything is joined or ordered.
    """
    series = with_market_rates(build_daily_series(ledger, period), yields, rates)
    return with_imputed_lags(series, list(FLOWS))


def unpivot_targets(features: DataFrame) -> DataFrame:
    """One row per day and flow with a known total, as ``target`` and ``actual``."""
    others = [name for name in features.columns if name not in FLOWS]
    return features.unpivot(others, list(FLOWS), "target", "actual").filter(
        "actual IS NOT NULL"
    )


def fit_daily_models(features: DataFrame, training: Period) -> DailyModels:
    """Fit each flow on its known days in the training period."""
    days = unpivot_targets(features.filter(training.contains()))
    fitted = fit_least_squares(days, ["target"], DAILY_FEATURES, ["actual"])
    models = dict(fitted.select("target", model_column_name("actual")).collect())
    if missing := [flow for flow in FLOWS if flow not in models]:
        raise NothingToTrainOn(
            f"no day in {training} has a {' or '.join(missing)} total"
        )
    return models


def with_models(rows: DataFrame, models: DailyModels) -> DataFrame:
    """Put the same models on every row."""
    return rows.withColumns(
        {model_column_name(flow): lit(list(models[flow])) for flow in FLOWS}
    )


def with_predictions(rows: DataFrame) -> DataFrame:
    """Add ``purchase_fit`` and ``redeem_fit`` from each row's own models and features."""
    return rows.withColumns(
        {f"{flow}_fit": linear_prediction(flow, DAILY_FEATURES) for flow in FLOWS}
    )


def validate_horizon_start(training: Period, horizon: Period) -> None:
    """Raise unless the horizon starts the day after training ends, as its first lags need."""
    if (horizon.start - training.end).days != 1:
        raise ValueError(
            f"horizon {horizon} must start the day after training {training} ends"
        )


def initial_state_aggregates(rows_from_end: str, training: Period) -> dict[str, Column]:
    """Aggregates over a series for what :func:`roll_forward` starts from.

    ``history`` is the last purchases, oldest first, with the series mean for missing ones. Each
    ``last_*`` rate is the last one quoted in training, else 0.
    """
    mean = truncated_mean("purchase")
    recent = [
        coalesce(expr(f"max(IF({rows_from_end} = {back}, purchase, NULL))"), mean)
        for back in reversed(range(MAX_LAG))
    ]
    state = {"history": array(*recent).cast("array<double>")}
    for name in MARKET_FEATURES:
        quote = col(f"quoted_{name}")
        quoted_on = when(training.contains() & quote.isNotNull(), col("report_date"))
        state[f"last_{name}"] = zeroifnull(max_by(quote, quoted_on))
    return state


def forecast_recursively(states: DataFrame, horizon: Period) -> DataFrame:
    """Expand each row of models and closing state into its predictions for every horizon day.

    Each day's purchase prediction is a lag of later days. The recursion is a fold over an array
    within the row, so it takes no job per day and runs in parallel over any number of series.
    """
    held_rates = [col(f"last_{name}") for name in MARKET_FEATURES]

    def extend(path: Column, _: Column) -> Column:
        lags = [element_at(path, -offset) for offset in LAG_OFFSETS]
        return concat(path, array(linear_prediction("purchase", [*lags, *held_rates])))

    days = sequence(lit(horizon.start), lit(horizon.end))
    features = {
        **{
            lag_column_name(n, "purchase"): expr(f"path[step + {MAX_LAG - n}]")
            for n in LAG_OFFSETS
        },
        **dict(zip(MARKET_FEATURES, held_rates)),
    }
    return with_predictions(
        states.withColumn("path", aggregate(days, "history", extend))
        .select("*", posexplode(days).alias("step", "report_date"))
        .withColumns(features)
    )


def compute_weekday_means(series: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per key and ``weekday``: each flow's mean over the series' days, truncated."""
    return series.groupBy(*keys, dayofweek("report_date").alias("weekday")).agg(
        *[truncated_mean(flow).alias(flow) for flow in FLOWS]
    )
