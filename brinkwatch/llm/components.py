"""Connected components by alternating large-star and small-star steps (Kiveris et al. 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brinkwatch.operators.distributed.joins import skew_aware_join
from brinkwatch.sources.scratch import ParquetCheckpointer, materialize


def _min_parent_per_node(edges: DataFrame) -> DataFrame:
    return materialize(edges.groupBy("node").agg(F.min("parent").alias("least")))


def _large_star(edges: DataFrame) -> DataFrame:
    min_grandparents = _min_parent_per_node(edges).withColumnRenamed("node", "parent")
    return skew_aware_join(edges, min_grandparents, ["parent"], "left").selectExpr(
        "node", "coalesce(least, parent) AS parent"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    joined = skew_aware_join(edges, _min_parent_per_node(edges), ["node"])
    return joined.selectExpr(
        "IF(parent = least, node, parent) AS node", "least AS parent"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that no node has multiple parents, or both a parent and a child."""
    endpoints = edges.selectExpr("stack(2, node, 1, parent, 0) AS (id, is_child)")
    return (
        endpoints.groupBy("id")
        .agg(F.expr("sum(is_child) + 1 - min(is_child) AS n"))
        .where("n > 1")
        .count()
        == 0
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to the minimum id in its component, as `parent`. The minimum nodes themselves are omitted.

    `edges` has `node` and `parent` columns. Partial aggregation and salted joins handle skew, so a component may be
    of any size.
    """
    oriented_edges = edges.selectExpr(
        "greatest(node, parent) AS node", "least(node, parent) AS parent"
    )
    checkpointer = ParquetCheckpointer()
    star_edges = checkpointer.hand_on(oriented_edges.where("node > parent").distinct())
    while not _is_star_forest(star_edges):
        star_edges = checkpointer.hand_on(
            _small_star(materialize(_large_star(star_edges))).distinct()
        )
    return star_edges
