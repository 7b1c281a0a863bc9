"""Edge-case corpus fixtures that every operator must handle."""

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm.corpus import EDGE_CASE_ROWS, make_df, with_conflicting_columns
from tidebook.storage.scratch import materialize


@pytest.fixture(scope="session")
def odd_docs(spark: SparkSession) -> DataFrame:
    """Documents with null, empty and very long texts, null and duplicate IDs, duplicate rows and conflicting columns."""
    return with_conflicting_columns(
        materialize(make_df(spark, EDGE_CASE_ROWS).repartition(3))
    )


@pytest.fixture(scope="session")
def no_docs(spark: SparkSession) -> DataFrame:
    return make_df(spark, [])
