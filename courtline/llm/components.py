"""Connected components of a link table, found by Spark joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.session import settle_table


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches: ``node``, ``component``, without a row for the smallest itself.

    ``links`` has two integer columns ``a`` and ``b``.  Every round points
    each node's larger neighbours to its smallest one, then each node's
    smaller neighbours to their smallest, until nothing changes; the number
    of rounds grows with the logarithm of the longest chain.  Every round's
    links are written to the shared folder, so a lost executor repeats one
    round at most.
    """
    edges = settle_table(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        edges = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        joined = edges.join(least, "a")
        edges = joined.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", "m")).distinct()
        edges = settle_table(edges)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now
