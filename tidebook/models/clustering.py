"""Distributed k-means, with duplicate points merged into one weighted point."""

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    count,
    expr,
    lit,
    stddev_pop,
    struct,
)

from tidebook.concurrency import map_concurrently
from tidebook.storage.scratch import checkpoint, materialize

_POINTS_PER_PARTITION = 200_000
_N_INIT = 6
_INIT_STEPS = 5
_MAX_ITERATIONS = 100
_TOLERANCE = 0.005


def standardise(df: DataFrame, columns: Sequence[Column]) -> list[Column]:
    """Standardise each column to mean 0 and population variance 1. Constant columns become 0."""
    stats = df.agg(
        *[struct(avg(c), stddev_pop(c), F.min(c) < F.max(c)) for c in columns]
    ).first()
    return [
        (column - mean) / stddev if has_variance else lit(0.0)
        for column, (mean, stddev, has_variance) in zip(columns, stats)
    ]


def fit_centroids(points: DataFrame, k: int, seed: int) -> list[list[float]]:
    """Fit up to ``k`` centroids to standardised points, given as one row per point and one column per feature.

    Keeps the best of several initialisations. The points are repartitioned and sorted by value, so a
    given seed produces the same centroids regardless of the input partitioning.
    """
    feature_cols = points.columns
    distinct_points = materialize(
        points.groupBy(*feature_cols).agg(count("*").alias("weight"))
    )
    if (n_points := distinct_points.count()) <= k:
        return [list(point) for point in distinct_points.select(*feature_cols).take(k)]
    sorted_points = distinct_points.repartition(
        math.ceil(n_points / _POINTS_PER_PARTITION), *feature_cols
    ).sortWithinPartitions(*feature_cols)
    weighted_points = checkpoint(
        sorted_points.select(
            array_to_vector(array(*feature_cols)).alias("features"), "weight"
        )
    )

    def fit(run_index: int) -> KMeansModel:
        # One run uses random initialisation, the only mode guaranteed to find k distinct centroids.
        return KMeans(
            k=k,
            weightCol="weight",
            initMode="k-means||" if run_index else "random",
            initSteps=_INIT_STEPS,
            maxIter=_MAX_ITERATIONS,
            tol=_TOLERANCE,
            seed=seed + run_index,
        ).fit(weighted_points)

    def get_missing_clusters_and_cost(model: KMeansModel) -> tuple[int, float]:
        return (
            k - sum(map(bool, model.summary.clusterSizes)),
            model.summary.trainingCost,
        )

    best_model = min(
        map_concurrently(points.sparkSession, fit, range(_N_INIT)),
        key=get_missing_clusters_and_cost,
    )
    return [centroid.tolist() for centroid in best_model.clusterCenters()]


def nearest_centroid(
    feature_cols: Sequence[str], centroids: Sequence[Sequence[float]]
) -> Column:
    """Return the zero-based index of the centroid nearest to each row's point."""
    squared_distances = array(
        *[
            expr(
                " + ".join(
                    f"pow({name} - ({coordinate!r}D), 2)"
                    for name, coordinate in zip(feature_cols, centroid)
                )
            )
            for centroid in centroids
        ]
    ).cast("array<double>")
    return (array_position(squared_distances, array_min(squared_distances)) - 1).cast(
        "int"
    )
