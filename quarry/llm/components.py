"""Connected components of an undirected graph by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpoint_root


def _star(edges: DataFrame) -> DataFrame:
    """Point every node and its neighbours to the smallest of them; ``edges`` has both directions."""
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).union(least).where("a <> b").distinct()


def _settled(edges: DataFrame) -> bool:
    """Whether every node that points somewhere points to one node, which itself points nowhere."""
    ends = F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("out"), F.lit(0).alias("into")), F.struct(F.col("b").alias("node"), F.lit(0).alias("out"), F.lit(1).alias("into")))
    nodes = edges.select(F.inline(ends)).groupBy("node").agg(F.sum("out").alias("out"), F.max("into").alias("into"))
    return nodes.where("out + into > 1 and out > 0").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """Label the nodes of ``links (a, b)`` with the smallest node they reach: ``node, component``.

    Only nodes with a link to another node are returned; rows with a null end are ignored.
    Each round moves one row for each link at most and is checkpointed, and the number of
    rounds grows with the logarithm of the longest path. Links that already point to the
    smallest node, such as the labels of an earlier call, need no round.
    """
    checkpoint_root(links.sparkSession)
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    while not _settled(edges):
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = _star(both).checkpoint()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
