"""Connected components of a large graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bedside.llm.corpus import stored


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of the edges ``a, b``; the component is its smallest node.

    Each round hangs neighbours under the smallest node they see, first the
    larger neighbours, then the smaller ones, until every component is a star.
    The rounds grow with the logarithm of the largest distance, and each is
    one table in the shared folder. Self-loops and repeated edges are allowed.
    """
    edges = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while (now := _state(edges)) != before:
        before = now
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        up = both.join(least, on="a").where((F.col("b") > F.col("a")) | (F.col("a") == F.col("b")))
        up = up.select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = up.groupBy("a").agg(F.min("b").alias("least"))
        down = up.join(least, on="a").select(F.explode(F.array(F.struct("a", "least"), F.struct(
            F.col("b").alias("a"), "least"))).alias("e")).select("e.a", F.col("e.least").alias("b"))
        edges = stored(down.distinct(), "edges")
    return edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
