"""Training and scoring of MLlib random forests and linear models on cells (rows weighted by ``n_rows``)."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import StandardScaler, StringIndexerModel, VectorAssembler
from pyspark.ml.regression import (
    LinearRegression,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from tidebook.errors import NothingToTrainOn
from tidebook.functions.flows import FLOWS
from tidebook.models.cells import record_mean, record_rmse, build_training_cells
from tidebook.models.encoding import FeatureSet, get_category_cardinalities, fit_encoder
from tidebook.periods import Period
from tidebook.sources.records import StarSchema
from tidebook.storage.scratch import checkpoint, materialize

# MLlib's default random forest hyperparameters, pinned so that an upgrade cannot change them.
N_TREES = 20
MAX_DEPTH = 5
N_BINS = 32

_CELLS_PER_PARTITION = 20_000
_RECORDS_PER_PARTITION = 250_000
_SORT_KEY_COL = "_place"
# The normal equations are solved directly. These only apply to collinear features, where MLlib
# falls back to an iterative solver on the same small matrix, and are set to give the same precision.
_SINGULAR_SOLVER_PARAMS = {"tol": 1e-16, "maxIter": 10_000}


class TrainingSet:
    """Materialized cells prepared for training, with the feature encoder fitted on them.

    Cells are repartitioned and sorted by value, so a seed gives the same forest regardless of ledger
    partitioning or cluster size. Unaggregated records have too many duplicates for that, so
    ``as_stored`` keeps their existing partitioning unless a partition is too large for forest training.
    """

    def __init__(
        self, cells: DataFrame, features: FeatureSet, *, as_stored: bool = False
    ) -> None:
        flows = [flow for flow in FLOWS if flow in cells.columns]
        summary = cells.agg(
            count("*").alias("n_cells"),
            F.sum("n_rows").alias("n_rows"),
            *[record_mean(flow).alias(flow) for flow in flows],
        ).first()
        if not summary.n_cells:
            raise NothingToTrainOn(
                "no record has a profile, quotes and all features and labels"
            )
        self.features = features
        self._may_crowd = as_stored and summary.n_cells > _RECORDS_PER_PARTITION
        self.n_rows: int = summary.n_rows
        self.means: dict[str, float] = {flow: summary[flow] for flow in flows}
        self.encoder = fit_encoder(cells, features)
        if as_stored:
            self.cells = self.encode(cells)
        else:
            sort_cols = ["report_date", *features.names, "n_rows", *flows]
            partitioned_df = cells.repartition(
                math.ceil(summary.n_cells / _CELLS_PER_PARTITION), *sort_cols
            )
            self.cells = checkpoint(
                self.encode(partitioned_df.sortWithinPartitions(*sort_cols))
            )

    @classmethod
    def of_records(
        cls,
        star: StarSchema,
        features: FeatureSet,
        flows: Sequence[str],
        period: Period,
    ) -> TrainingSet:
        """Build a training set in one pass from the joined records in ``period`` with every feature and flow."""
        return cls(
            materialize(build_training_cells(star, features, flows, period)), features
        )

    @property
    def plain_cells(self) -> DataFrame:
        """The cells without the ``features`` vector, as a fitted pipeline expects them."""
        return self.cells.drop("features")

    def size(self, name: str) -> Column:
        """Return the number of training records as a literal column."""
        return lit(self.n_rows).cast("bigint").alias(name)

    def baseline_rmse(self, flow: str) -> Column:
        """Return an aggregate over cells for the RMSE of always predicting the training mean."""
        return record_rmse(flow, lit(self.means[flow]))

    def encode(self, df: DataFrame) -> DataFrame:
        """Add the ``features`` vector used by the fitted models, dropping rows that cannot be encoded."""
        return self.encoder.transform(df).select(*df.columns, "features")

    def with_encoder(self, *fitted_stages: Transformer) -> PipelineModel:
        """Combine the encoder and fitted stages into a pipeline that can be saved and scores unencoded records."""
        return PipelineModel([*self.encoder.stages, *fitted_stages])

    def fit_forest(
        self, flow: str, seed: int, max_depth: int = MAX_DEPTH, n_trees: int = N_TREES
    ) -> RandomForestRegressionModel:
        """Fit a random forest regressor that predicts ``flow`` per record."""
        return RandomForestRegressor(
            labelCol=flow,
            weightCol="n_rows",
            numTrees=n_trees,
            maxDepth=max_depth,
            maxBins=max([N_BINS, *get_category_cardinalities(self.encoder.stages)]),
            seed=seed,
        ).fit(self._forest_cells())

    def _forest_cells(self) -> DataFrame:
        """Return the cells in partitions of bounded size and in a deterministic order.

        Input splits are sized in bytes. A record takes a few bytes on disk but hundreds in the cache
        that forest training reads on every pass, so a normal-sized split is far too large for one task.
        """
        if not self._may_crowd:
            return self.cells
        partition_sizes = self.cells.groupBy(spark_partition_id()).count()
        n_cells, max_partition_size = partition_sizes.agg(
            F.sum("count"), F.max("count")
        ).first()
        if max_partition_size <= _RECORDS_PER_PARTITION:
            return self.cells
        n_partitions = max(
            math.ceil(n_cells / _RECORDS_PER_PARTITION),
            self.cells.rdd.getNumPartitions(),
        )
        keyed_df = self.plain_cells.withColumn(
            _SORT_KEY_COL, monotonically_increasing_id()
        )
        return self.encode(
            keyed_df.repartition(n_partitions, _SORT_KEY_COL)
            .sortWithinPartitions(_SORT_KEY_COL)
            .drop(_SORT_KEY_COL)
        )

    def fit_linear(self, flow: str) -> PipelineModel:
        """Fit unregularized least squares for per-record ``flow`` and return it via :meth:`with_encoder`.

        Features are centered first: a year near 2014 would otherwise cost half the significant digits.
        """
        stages = [
            StandardScaler(
                inputCol="features", outputCol="centred", withMean=True, withStd=False
            ),
            LinearRegression(
                featuresCol="centred",
                labelCol=flow,
                weightCol="n_rows",
                **_SINGULAR_SOLVER_PARAMS,
            ),
        ]
        return self.with_encoder(*Pipeline(stages=stages).fit(self.cells).stages)


def score_all_rows(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``scored`` and ``prediction`` to every row. The model must not use one-hot features.

    Rows with a missing feature or a category unseen in training are kept with a null prediction.
    """
    indexers = [
        stage for stage in model.stages if isinstance(stage, StringIndexerModel)
    ]
    (assembler,) = [
        stage for stage in model.stages if isinstance(stage, VectorAssembler)
    ]
    validity_checks = [
        f"NOT isnan(coalesce({name}, double('NaN')))"
        for name in assembler.getInputCols()
    ]
    validity_checks += [
        f"{indexer.getOutputCol()} < {len(indexer.labels)}" for indexer in indexers
    ]
    keep_invalid_params = {
        stage.handleInvalid: "keep" for stage in [*indexers, assembler]
    }
    return (
        model.transform(df, keep_invalid_params)
        .withColumn("scored", expr(" AND ".join(validity_checks)))
        .selectExpr(*df.columns, "scored", "IF(scored, prediction, NULL) AS prediction")
    )
