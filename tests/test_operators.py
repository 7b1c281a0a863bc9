"""Test that the skew-safe operators match the equivalent built-in joins and window functions."""

import random
from datetime import date

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    dense_rank,
    desc,
    desc_nulls_last,
    lag,
    lit,
    repeat,
    row_number,
    spark_partition_id,
)

from tests import brute_force
from tests.compare import assert_same_rows
from tidebook.operators.asof import asof_join_quotes
from tidebook.operators.joins import fits_broadcast, lookup_join
from tidebook.operators.least_squares import fit_least_squares
from tidebook.operators.ordered import (
    with_running_totals,
    sort_balanced,
    with_previous_value,
    with_running_sum,
)
from tidebook.operators.ranking import get_top_ranked, with_dense_rank
from tidebook.operators.series import fill_gaps
from tidebook.operators.skew import split_hot_rows
from tidebook.operators.splits import split_load_batches
from tidebook.periods import Period

N_ROWS = 3000


@pytest.fixture
def skewed(spark, at_scale):
    """Return a skewed DataFrame: half the rows have key 0, a sixth have a null key, and other keys have a few each."""
    return spark.range(0, N_ROWS, 1, 8).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 3 != 0 THEN id % 101 END AS key",
        "IF(id % 7 = 0, NULL, id * 37 % 50) AS value",
    )


def max_partition_size(df):
    return max(
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    )


def test_split_hot_rows_isolates_only_skewed_keys(skewed):
    regular_df, hot_df = split_hot_rows(skewed, ["key"])
    assert {row.key for row in hot_df.collect()} == {0, None}
    assert regular_df.count() + hot_df.count() == N_ROWS
    assert split_hot_rows(skewed, ["id"])[1] is None


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup_df = spark.range(60).selectExpr("id % 50 AS key", "id AS found")
    assert_same_rows(
        lookup_join(skewed, lookup_df, "key", how),
        skewed.join(lookup_df, "key", how).collect(),
    )


def test_salted_join_matches_int_and_long_join_keys(spark, skewed):
    lookup_df = spark.range(5).selectExpr("int(id) AS key")
    assert_same_rows(
        lookup_join(skewed, lookup_df, "key"), skewed.join(lookup_df, "key").collect()
    )


def test_salted_join_distributes_duplicate_rows_across_partitions(spark, skewed):
    duplicates_df = skewed.filter("key = 0").select("key")
    joined_df = lookup_join(duplicates_df, spark.range(5).toDF("key"), "key")
    assert max_partition_size(joined_df) <= duplicates_df.count() / 2


def test_fits_broadcast_measures_actual_size(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "10000"})
    assert fits_broadcast(spark.range(10))
    assert not fits_broadcast(spark.range(100_000))
    assert fits_broadcast(spark.range(100_000).filter("id < 10"))
    assert not fits_broadcast(
        spark.range(100_000).filter("id < 10").select(repeat(lit("x"), 5000))
    )


def test_sort_balanced_distributes_ties_across_partitions(skewed):
    sorted_df = sort_balanced(skewed.select("key"), ["key"])
    assert sorted_df.collect() == skewed.select("key").orderBy("key").collect()
    assert max_partition_size(sorted_df) < N_ROWS / 3


def test_running_totals_carry_across_blocks(skewed):
    window = Window.partitionBy("key").orderBy(desc("id"))
    totals_df = with_running_totals(
        skewed, ["key"], [desc("id")], {"sum": col("id"), "n": lit(1)}
    )
    expected_df = skewed.select(
        "*", F.sum("id").over(window), row_number().over(window)
    )
    assert_same_rows(totals_df, expected_df.collect())


def test_previous_value_matches_lag_across_blocks_including_nulls(skewed):
    expected_df = skewed.select(
        "*", lag("value").over(Window.partitionBy("key").orderBy("id"))
    )
    assert_same_rows(
        with_previous_value(skewed, ["key"], ["id"], "value", "before"),
        expected_df.collect(),
    )


def test_running_sum_is_equal_for_tied_rows(skewed):
    expected_df = skewed.select(
        "*", F.sum("id").over(Window.partitionBy("key").orderBy("value"))
    )
    assert_same_rows(
        with_running_sum(skewed, ["key"], ["value"], "id", "sum"), expected_df.collect()
    )


def test_dense_rank_keeps_ties_and_sorts_nulls_last(skewed):
    window = Window.partitionBy("key").orderBy(desc_nulls_last("value"))
    expected_df = skewed.withColumn("rank", dense_rank().over(window))
    assert_same_rows(with_dense_rank(skewed, ["key"], "value"), expected_df.collect())
    assert_same_rows(
        get_top_ranked(skewed, ["key"], "value", 3),
        expected_df.filter("rank <= 3").collect(),
    )


def test_top_ranked_distributes_large_tie_across_partitions(skewed):
    top_df = get_top_ranked(
        skewed.selectExpr("id", "0 AS key", "0 AS value"), ["key"], "value", 1
    )
    assert top_df.count() == N_ROWS
    assert max_partition_size(top_df) <= N_ROWS * 2 / 3


def test_split_load_batches_assigns_each_row_to_one_batch(spark):
    timestamps_sql = (
        "NULL, TIMESTAMP'2014-07-31 23:59:59Z', TIMESTAMP'2014-08-01 00:00:00Z'"
    )
    batches = split_load_batches(
        spark.sql(f"SELECT explode(array({timestamps_sql})) AS loaded_at"),
        [date(2014, 8, 1)],
    )
    assert {batch_id: batch_df.count() for batch_id, batch_df in batches.items()} == {
        1: 2,
        2: 1,
    }


def test_fill_gaps_fills_leading_interior_and_trailing_dates(spark):
    series_df = spark.createDataFrame(
        [(None, date(2014, 1, 2), 5), (None, date(2014, 1, 4), 7)],
        "city int, report_date date, n long",
    )
    filled_df = fill_gaps(
        series_df, Period(date(2014, 1, 1), date(2014, 1, 5)), ["city"]
    )
    assert [row.n for row in filled_df.orderBy("report_date").collect()] == [
        0,
        5,
        0,
        7,
        0,
    ]


def test_asof_join_forward_fills_without_limit_and_never_backfills(spark):
    days = [date(2013, 1, 1), date(2014, 1, 2), date(2014, 1, 9), date(2015, 1, 2)]
    dates_df = spark.createDataFrame(zip(days), "report_date date")
    quotes_df = spark.createDataFrame(
        [(days[1], 1.5), (date(2014, 1, 5), None)], "report_date date, q double"
    )
    expected = [
        (days[0], None, None),
        (days[1], 1.5, 0),
        (days[2], 1.5, 7),
        (days[3], 1.5, 365),
    ]
    assert_same_rows(asof_join_quotes(dates_df, quotes_df, {"q": "age"}), expected)
    assert_same_rows(
        asof_join_quotes(dates_df, quotes_df.limit(0), {"q": "age"}),
        [(d, None, None) for d in days],
    )


def test_least_squares_matches_reference_for_each_group(spark):
    rng = random.Random(3)
    feature_generators = {
        "mixed scales": lambda x: (x * 1e12, 1 + rng.random() / 100, rng.random()),
        "constant": lambda x: (0.1, x, 0.0),
        "collinear": lambda x: (x, 3 * x + 1, rng.random()),
    }
    rows = [
        (name, *feature_generators[name](rng.random()), rng.gauss(0, 1))
        for name in feature_generators
        for _ in range(40)
    ]
    rows += [
        ("too few", 1.0, 2.0, 4.0, 1.0),
        ("too few", 3.0, 1.0, 0.0, 5.0),
        (None, 1.0, 1.0, 1.0, 9.0),
    ]
    df = spark.createDataFrame(
        rows, "name string, a double, b double, c double, y double"
    )
    models = {
        row.name: row.y_model
        for row in fit_least_squares(df, ["name"], "abc", ["y"]).collect()
    }
    for name, group in brute_force.group_rows(rows, lambda row: row[0]).items():
        features = [row[1:4] for row in group]
        reference_model = brute_force.least_squares(features, [row[4] for row in group])
        predictions = [brute_force.predict(models[name], x) for x in features]
        assert predictions == pytest.approx(
            [brute_force.predict(reference_model, x) for x in features], abs=1e-8
        ), name
    assert models["constant"][1] == models["collinear"][2] == 0
