"""Connected components of an edge table, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusmill.llm.columns import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b) but the roots; a root is the smallest node of its component.

    Alternates two steps until each node hangs below its root: every node's larger neighbours are linked to its
    smallest neighbour, then its smaller ones are.  The number of edges never grows, and the
    rounds needed grow with the logarithm of the number of nodes.
    """
    edges = stored(edges.select(F.least("a", "b").alias("root"), F.greatest("a", "b").alias("node"))
                   .filter("root < node").distinct(), "component-edges")
    while not _settled(edges):
        both = edges.unionByName(edges.select(F.col("node").alias("root"), F.col("root").alias("node")))
        smallest = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("low"))
        larger = (both.filter("root > node").join(smallest, "node")
                  .select(F.col("low").alias("root"), F.col("root").alias("node")))
        larger = stored(larger.filter("root < node").distinct(), "component-edges")
        low = larger.groupBy("node").agg(F.min("root").alias("low"))
        smaller = larger.join(low, "node").select(F.col("low").alias("root"), F.col("root").alias("node"))
        edges = stored(smaller.unionByName(low.select(F.col("low").alias("root"), "node"))
                       .filter("root < node").distinct(), "component-edges")
    return edges.select("node", "root")


def _settled(edges: DataFrame) -> bool:
    """Whether every node has one root, and no root has another."""
    ends = edges.select(F.explode(F.array(
        F.struct(F.col("node").alias("id"), F.lit(1).alias("below"), F.lit(0).alias("above")),
        F.struct(F.col("root").alias("id"), F.lit(0).alias("below"), F.lit(1).alias("above")))).alias("e")).select("e.*")
    return ends.groupBy("id").agg(F.sum("below").alias("below"), F.max("above").alias("above")).filter(
        "below > 1 or below = 1 and above = 1").isEmpty()
