"""Pre-aggregation of records into weighted cells: groups of records with identical features.

A record's features depend only on its date and profile group. The mean squared error over records with
identical features is their variance plus the squared error of their mean, so a model trained on one mean
per cell, weighted by record count, minimises the same loss as one trained on the raw records. Every
record contributes, but the training table does not grow with the number of users.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, sqrt, try_divide

from tidebook.functions.flows import FLOWS
from tidebook.models.encoding import FeatureSet
from tidebook.periods import Period
from tidebook.sources.records import StarSchema


def aggregate_to_cells(
    star: StarSchema, records: DataFrame, keys: Sequence[str], flows: Sequence[str]
) -> DataFrame:
    """Aggregate records by date and ``keys``, dropping records with a null in ``flows`` and dates without quotes.

    Each row has the day's features, ``n_rows``, and three columns per flow: ``<flow>`` (the mean),
    ``<flow>_sum`` and ``<flow>_variance``.
    """
    aggregates = [
        expr(sql_expr)
        for flow in flows
        for sql_expr in (
            f"sum({FLOWS[flow]}) / count(*) AS {flow}",
            f"sum({FLOWS[flow]}) AS {flow}_sum",
            f"var_pop({FLOWS[flow]}) AS {flow}_variance",
        )
    ]
    return star.with_day_features(
        records.dropna(subset=[FLOWS[flow] for flow in flows])
        .groupBy("report_date", *keys)
        .agg(count("*").alias("n_rows"), *aggregates)
    )


def build_training_cells(
    star: StarSchema, features: FeatureSet, flows: Sequence[str], period: Period | None
) -> DataFrame:
    """Build cells from the joined records in ``period`` that have no null features or flows."""
    records = star.profiled(features.categorical, period)
    return aggregate_to_cells(star, records, features.categorical, flows).dropna(
        subset=features.names
    )


def build_single_record_cells(
    records: DataFrame, features: FeatureSet, flow: str
) -> DataFrame:
    """Build one cell per complete record, for high-cardinality features such as amounts."""
    amount = col(FLOWS[flow])
    return records.dropna(subset=[FLOWS[flow], *features.names]).withColumns(
        {
            "n_rows": lit(1),
            flow: amount.cast("double"),
            f"{flow}_sum": amount,
            f"{flow}_variance": lit(0.0),
        }
    )


def roll_up_cells(cells: DataFrame, features: FeatureSet) -> DataFrame:
    """Roll up finer-grained cells of both flows to the grain of ``features``, without rescanning the records."""
    aggregates = [
        column
        for flow in FLOWS
        for column in (
            record_mean(flow).alias(flow),
            F.sum(f"{flow}_sum").alias(f"{flow}_sum"),
            record_variance(flow).alias(f"{flow}_variance"),
        )
    ]
    complete_cells = cells.dropna(subset=features.names)
    return complete_cells.groupBy("report_date", *features.names).agg(
        F.sum("n_rows").alias("n_rows"), *aggregates
    )


def record_mean(flow: str) -> Column:
    """Return an aggregate expression over cells for the record-level mean of ``flow``."""
    return expr(f"try_divide(sum({flow}_sum), sum(n_rows))")


def record_variance(flow: str) -> Column:
    """Return an aggregate expression over cells for the record-level population variance of ``flow``."""
    mean_square = expr(
        f"try_divide(sum(n_rows * ({flow}_variance + {flow} * {flow})), sum(n_rows))"
    )
    return F.abs(mean_square - record_mean(flow) ** 2)


def record_rmse(flow: str, prediction: Column | None = None) -> Column:
    """Return an aggregate expression over cells for the record-level root mean squared error."""
    residual = col(flow) - (col("prediction") if prediction is None else prediction)
    squared_error = col("n_rows") * (col(f"{flow}_variance") + residual * residual)
    return sqrt(try_divide(F.sum(squared_error), F.sum("n_rows")))
