"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_lake.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of the links ``a``, ``b`` but that smallest one.

    Alternates two steps until nothing changes: link larger neighbours to a
    node's smallest neighbour, then smaller ones too. Both keep components
    apart and together as they are, never make more links than there were, and
    need a number of rounds that grows with the logarithm of the longest chain.
    Links to NULL or to the node itself are ignored.
    """
    links = stored(_downwards(links), "links")
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        links = _downwards(both.filter("b > a").join(least, "a").select("b", F.col("least")).toDF("a", "b"))
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        joined = links.join(least, "a")
        links = stored(_downwards(joined.select("b", "least").union(least).toDF("a", "b")), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.toDF("node", "component")
        before = now


def _downwards(links: DataFrame) -> DataFrame:
    """Each link once, from its larger node to its smaller one."""
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"), (F.col("a") != F.col("b")).alias("_two")) \
                .filter("_two").drop("_two").distinct()
