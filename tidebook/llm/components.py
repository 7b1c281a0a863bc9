"""Distributed connected components on Spark DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnotnull, least, when

from tidebook.operators.joins import lookup_join
from tidebook.storage.scratch import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given ``(node, label)`` edges, return each ``node`` with the smallest node in its component as ``label``.

    These root nodes have no row of their own. Each iteration makes a node's smallest neighbour its parent
    and moves all edges up one level, so path lengths halve and the edge count never grows (Liu and Tarjan,
    "Simple concurrent labeling algorithms for connected components", 2019).
    """
    edges = _orient_edges(input_edges, col("node"), col("label"))
    while True:
        parents = materialize(edges.groupBy("node").agg(F.min("label").alias("parent")))
        edges_with_parents = lookup_join(edges, parents, "node")
        edges_with_parents = materialize(
            lookup_join(
                edges_with_parents, parents.toDF("label", "above"), "label", "left"
            )
        )
        is_parent_edge = col("label") == col("parent")
        if edges_with_parents.filter(~is_parent_edge | isnotnull("above")).isEmpty():
            return edges
        new_src = when(is_parent_edge, col("node")).otherwise(col("parent"))
        edges = _orient_edges(edges_with_parents, new_src, coalesce("above", "label"))


def _orient_edges(edges: DataFrame, src: Column, dst: Column) -> DataFrame:
    endpoints = greatest(src, dst).alias("node"), least(src, dst).alias("label")
    return materialize(edges.filter(src != dst).select(*endpoints).distinct())
