"""Per-file column type inference for detecting schema drift in raw files."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    posexplode,
    trim,
    when,
)

from tidebook.functions.delimited import unquote
from tidebook.functions.numbers import ANY_DECIMAL_PATTERN, parse_integer
from tidebook.operators.projection import with_column_no_inline
from tidebook.sources.lines import with_csv_fields
from tidebook.sources.readers import read_raw_feed
from tidebook.sources.schemas import LEDGER_LINES, PROFILE_LINES, RATE_LINES

# Ordered from narrowest to widest. A column is assigned the widest type among its values.
CANDIDATE_TYPES = ("int", "bigint", "double", "string")
_INT, _BIGINT, _DOUBLE, _STRING = range(len(CANDIDATE_TYPES))


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits each column of each file, and count its non-numeric values.

    Empty values and lines with the wrong field count are ignored. The header is treated as a line of
    empty values, so a column with no values still appears in the result, typed as ``string``.
    """
    values_df = (
        with_csv_fields(lines, {"names": col("names")})
        .filter("line_no = 1 OR NOT (is_filler OR is_ragged)")
        .select(
            "file_name",
            "line_no",
            "names",
            posexplode("fields").alias("column_index", "value"),
        )
        .withColumn(
            "value", when(col("line_no") == 1, "").otherwise(trim(unquote("value")))
        )
        .withColumn("whole", parse_integer("value"))
    )
    type_index = expr(rf"""CASE WHEN value = '' THEN NULL
                  WHEN whole >= {-(2**31)} AND whole < {2**31} THEN {_INT}
                  WHEN whole IS NOT NULL THEN {_BIGINT}
                  WHEN value RLIKE r'^{ANY_DECIMAL_PATTERN}\z' THEN {_DOUBLE}
                  ELSE {_STRING} END""")
    widest_type_index = coalesce(F.max("width"), lit(_STRING))
    return (
        with_column_no_inline(values_df, "width", type_index)
        .groupBy(
            "file_name", "column_index", expr("names[column_index] AS column_name")
        )
        .agg(
            lit(list(CANDIDATE_TYPES))[widest_type_index].alias("inferred_type"),
            count("width").alias("n_values"),
            count_if(col("width") == _STRING).alias("n_text"),
        )
    )


def run_csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of every ledger, profile and rate file, without sampling."""
    inferred_dfs = [
        infer_column_types(read_raw_feed(spark, data_dir, feed)).select(
            lit(feed.name).alias("source_table"), "*"
        )
        for feed in (LEDGER_LINES, PROFILE_LINES, RATE_LINES)
    ]
    return reduce(DataFrame.unionByName, inferred_dfs)
