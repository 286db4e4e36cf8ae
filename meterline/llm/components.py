"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.storage import saved


def _pairs(frame: DataFrame, high: str, low: str) -> DataFrame:
    return frame.select(F.col(high).alias("a"), F.col(low).alias("b")).where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """One row ``node, component`` for each node of ``edges`` (columns ``a`` and
    ``b``) that isn't its component's smallest node, which names the component.

    Two steps alternate until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to the smallest node it knows. The rounds
    grow with the logarithm of the longest chain. Each round is written to the
    shared folder, so a lost executor never sends the job back to the start, and
    only a count and a checksum reach the driver.
    """
    links = saved(_pairs(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")),
                         "a", "b"), "links")
    mark = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        mark = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = _pairs(both.where("b > a").join(least, "a"), "b", "least")
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a")
        links = saved(_pairs(smaller.select("b", "least").union(least), "b", "least"), "links")
