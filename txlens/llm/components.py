"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    when,
)

from txlens.operators.partitioning import SkewJoinSalter
from txlens.sources.scratch import materialise


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Given ``(node, other)`` edges, return each ``node`` with the smallest node in its component as ``root``.

    Roots, including isolated nodes, are omitted. Each iteration attaches every node to its smallest
    neighbour, redirects that edge to the grandparent (pointer jumping), and moves all other edges to their
    endpoints' parents. Long chains therefore shrink geometrically and the edge count never grows. Parents
    are computed with map-side aggregation, and joins are salted on high-degree nodes to handle skew.
    """
    edges = _canonicalise_edges(edges, col("node"), col("other"), lit(True))
    while not edges.where("moved").isEmpty():
        parents = materialise(
            edges.groupBy(col("node").alias("end")).agg(F.min("other").alias("parent"))
        )
        salter = SkewJoinSalter(
            edges.select(explode(array("node", "other")).alias("end")), "end"
        )
        joined = salter.join(edges.withColumn("end", col("node")), parents, ["other"])
        joined = salter.join(
            joined.withColumn("end", col("other")),
            parents.toDF("end", "next"),
            ["node"],
            "left",
        )
        is_parent_edge = col("other") == col("parent")
        edges = _canonicalise_edges(
            joined,
            when(is_parent_edge, col("node")).otherwise(col("parent")),
            coalesce("next", "other"),
            ~is_parent_edge | col("next").isNotNull(),
        )
    return edges.select("node", col("other").alias("root"))


def _canonicalise_edges(
    df: DataFrame, src: Column, dst: Column, moved: Column
) -> DataFrame:
    """Orient edges from the larger endpoint to the smaller, drop self-loops, deduplicate and materialise."""
    edges = df.select(
        greatest(src, dst).alias("node"),
        least(src, dst).alias("other"),
        moved.alias("moved"),
    )
    return materialise(
        edges.where("node != other")
        .groupBy("node", "other")
        .agg(F.max("moved").alias("moved"))
    )
