"""Derived columns that are too expensive to compute twice."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def with_column_no_inline(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like ``withColumn``, but make downstream filters reuse the value instead of recomputing it.

    Spark inlines a column's expression into every filter that references it. For parsers this
    multiplies the work, and can grow the generated method past the JVM's compilation size limit.
    Filters on a generator's output are not pushed below it, while those on other columns are still
    pushed down to the scan.
    """
    return df.withColumn(name, value).withColumn(name, explode(array(name)))
