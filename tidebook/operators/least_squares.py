"""Ordinary least squares for any number of groups at once.

MLlib fits one model per Spark job. Here a single aggregation computes every group's means and
covariances, and the small normal equations are solved with column expressions on the aggregated row.
A million models take one pass, and no group's rows are ever collected.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr

# A feature is treated as collinear when its residual variance, given the earlier features, is within
# rounding error relative to its own variance and its squared mean.
_VARIANCE_TOLERANCE = 1e-12
_MAGNITUDE_TOLERANCE = 1e-26


def model_column_name(label: str) -> str:
    """Return the name of the column that holds the fitted model for ``label``."""
    return f"{label}_model"


def fit_least_squares(
    rows: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    labels: Sequence[str],
    **aggregates: Column,
) -> DataFrame:
    """Fit an unregularized linear model with intercept per group and label. Inputs must not be null.

    Returns the keys, ``n_rows`` and, per label, an array of the intercept and one coefficient per
    feature. A constant or collinear feature gets coefficient 0, which is still a least-squares solution.
    Any additional ``aggregates`` are computed in the same pass.
    """
    n_features = len(features)
    columns = [*features, *labels]
    moments_df = rows.groupBy(*keys).agg(
        count("*").alias("n_rows"),
        *[aggregate.alias(name) for name, aggregate in aggregates.items()],
        *[expr(f"avg({name}) AS mean_{i}") for i, name in enumerate(columns)],
        *[
            expr(f"covar_pop({columns[i]}, {columns[j]}) AS cov_{i}_{j}")
            for i in range(n_features)
            for j in range(i, len(columns))
        ],
    )
    label_indices = range(n_features, len(columns))
    solved_df = _back_substitute(
        _forward_eliminate(moments_df, n_features, len(columns)),
        n_features,
        label_indices,
    )
    model_cols = []
    for label, y in zip(labels, label_indices):
        slopes = [f"slope_{i}_{y}" for i in range(n_features)]
        intercept = " - ".join(
            [f"mean_{y}", *[f"{s} * mean_{i}" for i, s in enumerate(slopes)]]
        )
        model_cols.append(
            expr(f"array({intercept}, {', '.join(slopes)})").alias(
                model_column_name(label)
            )
        )
    return solved_df.select(*keys, "n_rows", *aggregates, *model_cols)


def _forward_eliminate(df: DataFrame, n_features: int, n_columns: int) -> DataFrame:
    """Reduce the covariance matrix to triangular form; ``scale_k`` is 1 / pivot, or 0 if constant or collinear."""
    df = df.selectExpr(
        "*",
        *[
            f"{_VARIANCE_TOLERANCE} * cov_{k}_{k} + {_MAGNITUDE_TOLERANCE} * mean_{k} * mean_{k}"
            f" AS noise_{k}"
            for k in range(n_features)
        ],
    )
    for k in range(n_features):
        scale = f"IF(cov_{k}_{k} > noise_{k}, try_divide(1D, cov_{k}_{k}), 0D)"
        residual_covs = {
            f"cov_{i}_{j}": expr(f"cov_{i}_{j} - cov_{k}_{i} * cov_{k}_{j} * {scale}")
            for i in range(k + 1, n_features)
            for j in range(i, n_columns)
        }
        df = df.withColumns({f"scale_{k}": expr(scale), **residual_covs})
    return df


def _back_substitute(df: DataFrame, n_features: int, label_indices: range) -> DataFrame:
    for k in reversed(range(n_features)):
        slopes = {}
        for y in label_indices:
            solved_terms = [
                f"cov_{k}_{j} * slope_{j}_{y}" for j in range(k + 1, n_features)
            ]
            slopes[f"slope_{k}_{y}"] = expr(
                f"({' - '.join([f'cov_{k}_{y}', *solved_terms])}) * scale_{k}"
            )
        df = df.withColumns(slopes)
    return df


def linear_prediction(label: str, features: Sequence[Column | str]) -> Column:
    """Return the prediction of each row's ``label`` model for the given feature values."""
    model = col(model_column_name(label))
    prediction = model[0]
    for position, feature in enumerate(features, start=1):
        prediction += model[position] * (
            col(feature) if isinstance(feature, str) else feature
        )
    return prediction
