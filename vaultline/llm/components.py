"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from .tables import kept, passing


def components(links: DataFrame) -> DataFrame:
    """Distributed union-find: ``node`` and ``root`` (smallest node reachable) for every node of the links.

    ``links`` has columns ``a`` and ``b`` of one type.  Each round points a node's larger neighbours,
    then its smaller ones, at the smallest node near it.  Chains shrink to about half per round, and
    the links end as stars around the roots.  Rounds are written to the shared work folder
    and removed at the end; the result stays there.
    """
    with passing(links.sparkSession) as held:
        edges = held(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
        while True:
            both = edges.union(edges.select("b", "a"))
            least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
            larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
            larger = held(larger.where("a <> b").distinct(), "links")
            least = larger.groupBy("a").agg(F.min("b").alias("m"))
            smaller = larger.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
            if smaller.isEmpty() and larger.join(larger.select(F.col("b").alias("a")), "a", "left_semi").isEmpty():
                break  # every node has one smaller neighbour, which has none itself
            edges = held(smaller.union(least.select("a", F.col("m").alias("b"))).distinct(), "links")
        roots = larger.select(F.col("a").alias("node"), F.col("b").alias("root"))
        return kept(roots.union(larger.select("b", "b").distinct()), "roots")
