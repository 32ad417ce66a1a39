"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termwise.sources.tables import materialize


def connected(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a long, b long), the root being the smallest node reachable.

    Alternates two steps until nothing moves: every node links its larger neighbours, then its smaller
    ones, to the smallest neighbour. The number of rounds grows with the logarithm of the graph's
    diameter; rows never exceed the edges. The edges and each round are stored in the shared folder: a round
    reads its input eight times, and would otherwise plan whatever made the edges as often.
    """
    now = materialize(edges.filter("a <> b").select(F.struct("a", "b").alias("e")).distinct()).select("e.*")
    before = None
    while True:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a <> b").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        now = materialize(smaller.select("e.*").filter("a <> b").distinct())
        state = tuple(now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before:
            roots = now.select(F.col("a").alias("node"), F.col("b").alias("root"))
            return roots.unionByName(now.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        before = state
