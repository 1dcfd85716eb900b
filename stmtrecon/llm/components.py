"""Connected components of a graph that no machine can hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stmtrecon.llm.tables import stored


def components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node, as ``node`` and ``root``.

    ``edges`` has the long columns ``a`` and ``b``; nodes without an edge to
    another are left out.  Every pass links each node's neighbours to its
    smallest one, first the larger neighbours, then the smaller; it takes
    about the logarithm of the longest path, and the edges never multiply.
    Edges that name the smallest nodes already take no pass.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = stored(edges, "components")
    while _unsettled(edges):
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        edges = stored(small.where("a <> b").distinct(), "components")
    return edges.toDF("node", "root")


def _unsettled(edges: DataFrame) -> int:
    """How many nodes have several smaller neighbours, or both smaller and larger ones."""
    smaller = edges.select(F.col("a").alias("node"), F.lit(1).alias("smaller"), F.lit(0).alias("larger"))
    larger = edges.select("b", F.lit(0), F.lit(1))
    nodes = smaller.union(larger).groupBy("node").agg(F.sum("smaller").alias("smaller"), F.max("larger").alias("larger"))
    return nodes.where("smaller > 1 or smaller = 1 and larger = 1").count()
