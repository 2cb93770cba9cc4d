"""Connected components of a graph that is stored as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomreel.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node it is connected with) for every node of ``edges``.

    ``edges`` has the columns ``node`` and ``root``, in either direction; a root itself has no row.
    Each round hangs the larger neighbours of a node, then its smaller ones, on the smallest, until
    every component is a star. Only minima are gathered by node, so a node with many edges is no
    burden, and the number of rounds grows with the logarithm of the longest chain.
    """
    def hang(pairs: DataFrame) -> DataFrame:
        least = pairs.groupBy("a").agg(F.min("b").alias("least"))
        return pairs.join(least.withColumn("least", F.least("a", "least")), "a")

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    pairs = edges.select(F.greatest("node", "root").alias("a"), F.least("node", "root").alias("b")).filter("a <> b").distinct()
    pairs = materialize(pairs, "components")
    before, now = None, state(pairs)
    while now != before and now[0]:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = hang(both).filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        smaller = hang(larger)
        smaller = smaller.select(F.explode(F.array(F.struct(F.col("b").alias("a"), F.col("least").alias("b")),
                                                   F.struct("a", F.col("least").alias("b")))).alias("x")).select("x.*")
        pairs = materialize(smaller.filter("a <> b").distinct(), "components")
        before, now = now, state(pairs)
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("root"))
