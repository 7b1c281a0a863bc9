"""User segmentation by activity frequency and purchase and redemption amounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count, desc, greatest, lit, log1p

from tidebook import defaults
from tidebook.functions.flows import FLOWS, sum_flows, sum_columns
from tidebook.models.clustering import fit_centroids, nearest_centroid, standardise
from tidebook.operators.joins import lookup_join
from tidebook.plans.analysis.grains import user_months
from tidebook.sources.readers import read_ledger
from tidebook.sources.records import user_records
from tidebook.storage.scratch import materialize

_MEASURES = ("active_days", *FLOWS)


def cluster_users(ledger: DataFrame, n_segments: int, seed: int) -> DataFrame:
    """Return each user's active days, purchases, redemptions and segment, numbered largest segment first.

    The three features are log-transformed and standardised so that a few very large accounts
    do not dominate the clustering.
    """
    user_totals = materialize(
        user_months(ledger, *sum_flows())
        .groupBy("user_id")
        .agg(
            F.sum("active_days").cast("int").alias("active_days"), *sum_columns(*FLOWS)
        )
    )
    feature_cols = [f"scaled_{name}" for name in _MEASURES]
    log_features = [log1p(greatest(name, lit(0))) for name in _MEASURES]
    scaled_users = user_totals.withColumns(
        dict(zip(feature_cols, standardise(user_totals, log_features)))
    )
    centroids = fit_centroids(scaled_users.select(*feature_cols), n_segments, seed)
    clustered_users = scaled_users.withColumn(
        "cluster", nearest_centroid(feature_cols, centroids)
    )
    clusters_by_size = (
        clustered_users.groupBy("cluster")
        .agg(count("*").alias("n_users"), F.min("user_id").alias("first_user"))
        .orderBy(desc("n_users"), "first_user")
        .take(n_segments)
    )
    cluster_order = lit([row.cluster for row in clusters_by_size]).cast("array<int>")
    segment = (array_position(cluster_order, col("cluster")) - 1).cast("int")
    return clustered_users.select(*user_totals.columns, segment.alias("segment"))


def run_user_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    n_segments: int = defaults.N_SEGMENTS,
    seed: int = defaults.SEED,
) -> DataFrame:
    """Cluster users into segments so that flows can be reported and forecast per segment."""
    return cluster_users(read_ledger(spark, data_dir), n_segments, seed)


def aggregate_segment_daily_flows(ledger: DataFrame, segments: DataFrame) -> DataFrame:
    """Aggregate record counts, purchases and redemptions per date and user segment."""
    return (
        lookup_join(
            user_records(ledger), segments.select("user_id", "segment"), "user_id"
        )
        .groupBy("report_date", "segment")
        .agg(count("*").alias("n_rows"), *sum_flows())
    )


def run_segment_daily_flow(
    spark: SparkSession,
    data_dir: str,
    *,
    n_segments: int = defaults.N_SEGMENTS,
    seed: int = defaults.SEED,
) -> DataFrame:
    """Report daily purchases and redemptions by user segment, to show which segments drive them."""
    ledger = read_ledger(spark, data_dir)
    return aggregate_segment_daily_flows(
        ledger, cluster_users(ledger, n_segments, seed)
    )
