"""Record-level feature tables: ledger records enriched with user and date features."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_distinct,
    max_by,
    struct,
)

from tidebook import defaults
from tidebook.functions.dates import calendar_features, format_compact_date
from tidebook.functions.flows import FLOWS, sum_columns
from tidebook.functions.numbers import deterministic_rand
from tidebook.models.cells import build_training_cells
from tidebook.models.encoding import (
    ONE_HOT_FEATURES,
    PROFILE_FEATURES,
    index_categories,
    with_one_hot_vectors,
)
from tidebook.operators.asof import asof_join_quotes
from tidebook.operators.joins import SMALL_TABLE_BYTES, lookup_join
from tidebook.operators.series import explode_days
from tidebook.operators.splits import TEST, TRAIN, assign_holdout_split
from tidebook.periods import Period
from tidebook.plans.analysis.grains import user_days
from tidebook.sources.readers import read_ledger, read_rates, read_yields
from tidebook.sources.records import (
    StarSchema,
    combine_market_rates,
    dated,
    user_records,
    with_quotes,
)
from tidebook.sources.schemas import (
    OVERNIGHT_RATE_COLUMN,
    PROFILE_COLUMNS,
    RATE_COLUMNS,
    YIELD_COLUMN,
)
from tidebook.sources.writers import write_table
from tidebook.storage.files import join_path
from tidebook.storage.scratch import materialize, resolve_output_dir

_RECORD_COLUMNS = ("user_id", "report_date", *FLOWS.values())


def build_star_join(star: StarSchema) -> DataFrame:
    """Inner join ledger records to their profile and both rate quotes, and add calendar features."""
    return star.records().selectExpr(
        *_RECORD_COLUMNS,
        *PROFILE_COLUMNS,
        "year AS report_year",
        "month AS report_month",
        "weekday AS day_of_week",
        *RATE_COLUMNS,
    )


def run_ledger_star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the record-level table of ledger, profile, calendar and rate columns."""
    return build_star_join(StarSchema.read(spark, data_dir))


def join_rates_asof(
    ledger: DataFrame, yields: DataFrame, rates: DataFrame
) -> DataFrame:
    """As-of join records with a valid date to the yield and overnight rate, adding each quote's age in days."""
    age_cols = {YIELD_COLUMN: "yield_age_days", OVERNIGHT_RATE_COLUMN: "rate_age_days"}
    return asof_join_quotes(
        dated(ledger).select(*_RECORD_COLUMNS),
        combine_market_rates(yields, rates),
        age_cols,
    )


def run_ledger_rates_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each record to the latest known rates, so weekends are neither dropped nor zero-filled."""
    return join_rates_asof(
        read_ledger(spark, data_dir),
        read_yields(spark, data_dir),
        read_rates(spark, data_dir),
    )


def category_index(
    star: StarSchema, columns: Sequence[str] = PROFILE_COLUMNS
) -> DataFrame:
    """Index each profile column's categories by their frequency in the joined records."""
    quoted_records = with_quotes(
        user_records(star.ledger), star.yields, star.rates, "left_semi"
    )
    user_counts = quoted_records.groupBy("user_id").agg(count("*").alias("n_rows"))
    return index_categories(user_counts.join(star.profiles, "user_id"), columns)


def run_category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the sex, city and zodiac sign categories by frequency."""
    return category_index(StarSchema.read(spark, data_dir))


def encode_records(star: StarSchema) -> DataFrame:
    """Return the purchase label and one-hot encoded feature array for each valid joined record.

    Categories are indexed over all joined records, before invalid ones are dropped. One-hot vectors
    are built once per category and joined in, rather than encoded for every record.
    """
    features = ONE_HOT_FEATURES
    encodings = materialize(
        with_one_hot_vectors(category_index(star, features.one_hot))
    )
    records = star.with_day_features(star.profiled(features.one_hot)).dropna(
        subset=features.numeric
    )
    for name in features.one_hot:
        lookup = (
            encodings.filter(col("feature") == name)
            .select("category", "slots")
            .toDF(name, f"{name}_slots")
        )
        records = lookup_join(records, lookup, name, allowance=SMALL_TABLE_BYTES)
    feature_vector = concat(
        array(*features.numeric).cast("array<double>"),
        *[f"{name}_slots" for name in features.one_hot],
    )
    return records.select(
        "user_id",
        "report_date",
        col(FLOWS["purchase"]).alias("label"),
        feature_vector.alias("features"),
    )


def run_encoded_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each record's calendar, rate and one-hot profile features into one vector."""
    return encode_records(StarSchema.read(spark, data_dir))


def _assign_user_day_split(weights: Sequence[float], seed: int) -> Column:
    return assign_holdout_split(
        deterministic_rand(seed, "user_id", "report_date"), weights
    )


def split_ledger(
    ledger: DataFrame, weights: Sequence[float], seed: int
) -> tuple[DataFrame, DataFrame]:
    """Split the ledger into training and test sets without a shuffle.

    The assignment depends only on the user, date and seed, so duplicate records cannot leak
    between the sets, and it stays stable across reruns and as data is added.
    """
    records = user_records(ledger)
    split = _assign_user_day_split(weights, seed)
    return records.filter(split == TRAIN), records.filter(split == TEST)


def build_holdout_assignment(
    ledger: DataFrame, weights: Sequence[float], seed: int
) -> DataFrame:
    """Return each user-day's record count and the split that :func:`split_ledger` assigns it to."""
    user_day_counts = user_days(ledger, count("*").alias("n_rows"))
    return user_day_counts.withColumn("side", _assign_user_day_split(weights, seed))


def run_holdout_split(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    weights: Sequence[float] = defaults.HOLDOUT_WEIGHTS,
    seed: int = defaults.SEED,
) -> DataFrame:
    """Write the ledger partitioned by train/test split, and return each user-day's assignment."""
    split_df = user_records(read_ledger(spark, data_dir)).withColumn(
        "side", _assign_user_day_split(weights, seed)
    )
    written_df = write_table(
        split_df, join_path(resolve_output_dir(spark, out_dir), "holdout"), ["side"]
    )
    return build_holdout_assignment(written_df, weights, seed)


def build_horizon_grid(
    cells: DataFrame, group_cols: Sequence[str], horizon: Period
) -> DataFrame:
    """Build a scoring grid with one row per horizon day and profile group in the training ``cells``.

    ``weight`` is the group's mean record count per training date. Future rates are unknown,
    so they are carried forward from the last training date.
    """
    training_stats = cells.agg(
        struct(
            count_distinct("report_date").alias("n_dates"),
            max_by(struct(*RATE_COLUMNS), "report_date").alias("last"),
        )
    )
    return (
        cells.groupBy(*group_cols)
        .agg(*sum_columns("n_rows"))
        .withColumn("training", training_stats.scalar())
        .selectExpr(
            *group_cols, "n_rows / training.n_dates AS weight", "training.last.*"
        )
        .withColumn("report_date", explode_days(horizon))
        .withColumns(calendar_features())
    )


def run_horizon_feature_grid(
    spark: SparkSession,
    data_dir: str,
    *,
    training: Period = defaults.RECORD_TRAINING,
    horizon: Period = defaults.HORIZON,
) -> DataFrame:
    """Build the weighted horizon scoring grid for the record-level models."""
    cells = build_training_cells(
        StarSchema.read(spark, data_dir), PROFILE_FEATURES, list(FLOWS), training
    )
    materialized_cells = materialize(
        cells.select("report_date", "n_rows", *PROFILE_COLUMNS, *RATE_COLUMNS)
    )
    return build_horizon_grid(materialized_cells, PROFILE_COLUMNS, horizon).select(
        "report_date",
        *PROFILE_COLUMNS,
        format_compact_date().alias("date_text"),
        col("weekday").alias("day_of_week"),
        "weight",
        YIELD_COLUMN,
        OVERNIGHT_RATE_COLUMN,
    )
