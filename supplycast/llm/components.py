"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplycast.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``links`` (``a``, ``b``).

    Repeatedly ties the larger neighbours of each node, then the smaller ones, to its
    smallest neighbour, until only stars around the smallest nodes remain. The number of
    rounds grows with the logarithm of the longest chain. Neighbours are combined to a
    minimum before they are shuffled, so a node with very many links is no burden.
    """
    ordered = lambda df: df.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = stored(ordered(links), "links"), None
    while True:
        both = links.union(links.select("b", "a"))
        least = stored(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m")), "least")
        large = stored(both.join(least, "a").where("b > a and b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                       .union(links.join(least, "a").select("a", F.col("m").alias("b"))).distinct(), "links")
        least = stored(large.groupBy("a").agg(F.min("b").alias("m")), "least")
        links = stored(ordered(large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                               .union(least.select("a", F.col("m").alias("b")))), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = now
