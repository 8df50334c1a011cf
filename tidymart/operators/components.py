"""Connected components of a link table, for graphs of any size and shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidymart.staging import stored


def _only_stars(edges: DataFrame) -> bool:
    """Has every node one link down, to a node that has none?"""
    ends = F.array(F.struct(F.col("node").alias("at"), F.lit(1).alias("down")),
                   F.struct(F.col("low").alias("at"), F.lit(0).alias("down")))
    others = (edges.select(F.explode(ends).alias("end")).groupBy("end.at")
              .agg(F.sum("end.down").alias("down"), F.count("*").alias("links"))
              .filter("down > 0 AND links > 1"))
    return not others.agg(F.count("*")).first()[0]


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node linked to a smaller one; component is the smallest.

    Nodes without links and the smallest node of each component do not appear. Each step
    first ties the larger neighbours of every node, then the smaller ones, to the smallest
    node in sight. Stars form after a number of steps that grows with the logarithm of the
    node count, also for long chains. Links stay in Spark; the driver sees one count a step.
    """
    edges = stored(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low"))
                   .filter("node <> low").distinct(), "links")
    while not _only_stars(edges):
        sight = edges.unionByName(edges.select(F.col("low").alias("node"), F.col("node").alias("low")))
        lowest = sight.groupBy("node").agg(F.least(F.min("low"), "node").alias("lowest"))
        tied = (sight.join(lowest, "node").filter("low > node")
                .select(F.col("low").alias("node"), F.col("lowest").alias("low")).distinct())
        lowest = tied.groupBy("node").agg(F.min("low").alias("lowest"))
        again = (tied.join(lowest, "node")
                 .select(F.explode(F.array("node", "low")).alias("node"), F.col("lowest").alias("low"))
                 .filter("node <> low").distinct())
        edges = stored(again, "links")
    return edges.withColumnRenamed("low", "component")
