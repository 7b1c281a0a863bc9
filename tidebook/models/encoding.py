"""Feature sets for the record-level models, and their encoding as vectors."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit

from tidebook.functions.dates import CALENDAR_FEATURES
from tidebook.operators.ordered import with_running_totals
from tidebook.sources.schemas import PROFILE_COLUMNS, RATE_COLUMNS


@dataclass(frozen=True)
class FeatureSet:
    """A model's input columns, grouped by encoding and listed in feature vector order."""

    indexed: tuple[str, ...] = ()
    numeric: tuple[str, ...] = ()
    one_hot: tuple[str, ...] = ()

    @property
    def names(self) -> tuple[str, ...]:
        """The names of all features."""
        return (*self.indexed, *self.numeric, *self.one_hot)

    @property
    def categorical(self) -> tuple[str, ...]:
        """The names of the categorical features."""
        return (*self.indexed, *self.one_hot)


DAY_FEATURES = (*CALENDAR_FEATURES, *RATE_COLUMNS)
PROFILE_FEATURES = FeatureSet(indexed=PROFILE_COLUMNS, numeric=DAY_FEATURES)
ONE_HOT_FEATURES = FeatureSet(numeric=DAY_FEATURES, one_hot=("sex", "constellation"))
RATE_FEATURES = FeatureSet(numeric=RATE_COLUMNS)


def _count_category_frequencies(groups: DataFrame, columns: Sequence[str]) -> DataFrame:
    string_cols = [col(name).cast("string").alias(name) for name in columns]
    return (
        groups.unpivot("n_rows", string_cols, "feature", "category")
        .filter("category IS NOT NULL")
        .groupBy("feature", "category")
        .agg(F.sum("n_rows").alias("n_rows"))
    )


def index_categories(groups: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Index each column's non-null values from 0 by descending frequency, breaking ties in code point order.

    Each row of ``groups`` represents ``n_rows`` records. Free-text columns have unbounded cardinality,
    so the indices are computed with a block-wise running total.
    """
    counts = _count_category_frequencies(groups, columns)
    ranked = with_running_totals(
        counts, ["feature"], [desc("n_rows"), "category"], {"place": lit(1)}
    )
    return ranked.selectExpr(*counts.columns, "int(place - 1) AS category_index")


def with_one_hot_vectors(index_df: DataFrame) -> DataFrame:
    """Add one-hot vectors to a category index as ``slots``: length k - 1 for k values, with the last value all zeros."""
    n_values = count("*").over(Window.partitionBy("feature")).cast("int")
    one_hot_expr = "transform(array_repeat(0, n_values - 1), (_, slot) -> double(slot = category_index))"
    return index_df.withColumn("n_values", n_values).selectExpr(
        *index_df.columns, f"{one_hot_expr} AS slots"
    )


def fit_encoder(df: DataFrame, features: FeatureSet) -> PipelineModel:
    """Fit a pipeline on ``df`` that adds a ``features`` vector column.

    Categories are indexed as in :func:`index_categories`, so ``df`` needs an ``n_rows`` column if any
    feature is categorical. Rows with a missing value or an unseen category are skipped. A one-hot feature
    with k values takes k - 1 vector slots, with its least frequent value encoded as all zeros.
    """
    stages = _fit_indexer(df, features.categorical) if features.categorical else []
    cardinalities = dict(zip(features.categorical, get_category_cardinalities(stages)))
    one_hot_features = [name for name in features.one_hot if cardinalities[name] > 1]
    one_hot_cols = [f"{name}_slots" for name in one_hot_features]
    if one_hot_features:
        stages.append(
            OneHotEncoder(
                inputCols=[f"{name}_index" for name in one_hot_features],
                outputCols=one_hot_cols,
            )
        )
    input_cols = [
        *[f"{name}_index" for name in features.indexed],
        *features.numeric,
        *one_hot_cols,
    ]
    stages.append(
        VectorAssembler(
            inputCols=input_cols, outputCol="features", handleInvalid="skip"
        )
    )
    return Pipeline(stages=stages).fit(df)


def _fit_indexer(df: DataFrame, columns: Sequence[str]) -> list[Transformer]:
    # Prefix each category with its column name: MLlib uses categories as slot names and rejects empty strings.
    prefix_exprs = ", ".join(
        f"'{name}=' || string({name}) AS {name}_category" for name in columns
    )
    prefix_stage = SQLTransformer(statement=f"SELECT *, {prefix_exprs} FROM __THIS__")
    frequencies = sorted(
        _count_category_frequencies(df, columns).collect(),
        key=lambda row: (-row.n_rows, row.category),
    )
    labels = {
        name: [f"{name}={row.category}" for row in frequencies if row.feature == name]
        for name in columns
    }
    indexers = [
        StringIndexerModel.from_labels(
            labels[name], f"{name}_category", f"{name}_index", "skip"
        )
        for name in columns
    ]
    return [prefix_stage, *indexers]


def get_category_cardinalities(stages: Sequence[Transformer]) -> list[int]:
    """Return the number of distinct values each categorical feature had at fit time."""
    indexers = [stage for stage in stages if isinstance(stage, StringIndexerModel)]
    return [len(indexer.labels) for indexer in indexers]
