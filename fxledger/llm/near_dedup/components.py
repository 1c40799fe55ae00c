"""Distributed union-find, implemented with iterative joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxledger.operators.combine import lookup
from fxledger.storage.scratch import materialize_with_counts


def connected_components(input_edges_df: DataFrame) -> DataFrame:
    """Given edges between ``node`` and ``other``, return each ``node`` with the smallest reachable node as ``root``.

    Root nodes are omitted. Every edge points to its smaller endpoint. In each iteration, a node with several parents
    keeps the smallest and unions the others with it, then path halving is applied. The edge count never grows, and
    each iteration is materialized, so progress survives executor loss.
    """
    edges_df = input_edges_df.filter("node != other").selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS parent"
    )
    while True:
        bounds_df = edges_df.groupBy("node").agg(
            F.min("parent").alias("best"), F.max("parent").alias("worst")
        )
        bounds_df, conflict_counts = materialize_with_counts(
            bounds_df, torn="best != worst"
        )
        parents_df = bounds_df.select("node", "best")
        if conflict_counts["torn"]:
            merged_df = lookup(edges_df, parents_df, ["node"]).selectExpr(
                "IF(parent = best, node, parent) AS node", "best"
            )
        else:
            merged_df = parents_df
        ancestors_df = lookup(
            merged_df,
            parents_df.toDF("best", "grandparent"),
            ["best"],
            "left",
            count_in=parents_df,
        )
        halved_df = ancestors_df.selectExpr(
            "node",
            "coalesce(grandparent, best) AS parent",
            "grandparent IS NOT NULL AS moved",
        )
        edges_df, change_counts = materialize_with_counts(halved_df, moved="moved")
        if not conflict_counts["torn"] and not change_counts["moved"]:
            return edges_df.selectExpr("node", "parent AS root")
