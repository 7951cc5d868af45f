"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickettide.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) of every node that has a link.

    ``links`` has the columns ``a`` and ``b``. Each pass hangs the greater neighbours of a node,
    then the node and its smaller ones, below the smallest of them, until nothing changes; the
    number of passes grows with the logarithm of the longest chain. A node with very many links
    is only ever summed up or joined, which Spark splits over tasks.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    before = None
    while (now := _state(edges)) != before:
        before = now
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        hung = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = hung.groupBy("a").agg(F.min("b").alias("least"))
        edges = stored(hung.join(least, "a")
                       .select(F.explode(F.array(F.struct("a", F.col("least").alias("b")),
                                                 F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e"))
                       .select("e.*").where("a <> b").distinct(), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
