"""PageRank over the zone-to-zone trip flow graph.

Nodes are location ids, and a directed edge u -> v weighs the trips from
pickup u to drop-off v. The graph is aggregated from trips first, so every
iteration works on one row per edge and one row per node, never on trips.
Ranks and normalised edges are hash-partitioned on the node id with the
same partition count, so the per-iteration join needs no shuffle of the
edges; only the contributions are shuffled to their targets.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.functions.aggregates import row_count


def flow_edges(valid: DataFrame, src: str = "PULocationID", dst: str = "DOLocationID") -> DataFrame:
    """Directed weighted edges (src, dst, weight) from trips with both ids; self-loops kept."""
    return (valid.where(F.col(src).isNotNull() & F.col(dst).isNotNull())
            .groupBy(F.col(src).alias("src"), F.col(dst).alias("dst"))
            .agg(row_count().alias("weight")))


def page_rank(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10,
              max_iterations: int = 300, partitions: int | None = None,
              edges_per_partition: int = 1_000_000) -> DataFrame:
    """Stationary ranks (node, rank) of the weighted random walk with teleport.

    r(v) = (1 - d) / N + d * (sum_u r(u) w(u, v) / W(u) + D / N), where D is
    the rank held by nodes without out-edges. Iterates until the L1 change
    falls below ``tolerance``, and raises if ``max_iterations`` don't get there. Each iteration checkpoints the new ranks to
    the session's checkpoint folder, which cuts the lineage (and survives a
    lost executor), then one small job returns the change and the rank of
    the dangling nodes.

    Unless ``partitions`` is given, the partition count follows the edge
    count (one per ``edges_per_partition`` edges): the zone graph of a city
    fits one task per stage, so iterations pay no scheduling for empty
    tasks, while a large graph still spreads over as many tasks as it needs.
    """
    spark = edges.sparkSession
    edges = edges.checkpoint()  # the trips behind the edges are read once
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("out_weight"))
    normalised = (edges.join(out_weight, "src")
                  .select("src", "dst", (F.col("weight") / F.col("out_weight")).alias("p")))
    parts = partitions or max(1, math.ceil(edges.count() / edges_per_partition))
    links = normalised.repartition(parts, "src").persist(StorageLevel.MEMORY_AND_DISK)
    nodes = (edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node")))
             .distinct()
             .join(out_weight.select(F.col("src").alias("node"), F.lit(False).alias("dangling")),
                   "node", "left")
             .select("node", F.coalesce("dangling", F.lit(True)).alias("dangling"))
             .repartition(parts, "node").persist(StorageLevel.MEMORY_AND_DISK))
    n = nodes.count()
    if n == 0:
        links.unpersist()
        nodes.unpersist()
        return spark.createDataFrame([], "location_id int, rank double")
    ranks = nodes.select("node", "dangling", F.lit(1.0 / n).alias("rank")).checkpoint()
    dangling_rank = ranks.where("dangling").agg(F.sum("rank")).first()[0] or 0.0
    converged = False
    for _ in range(max_iterations):
        contrib = (links.join(ranks.select(F.col("node").alias("src"), "rank"), "src")
                   .groupBy(F.col("dst").alias("node"))
                   .agg(F.sum(F.col("rank") * F.col("p")).alias("inflow")))
        base = (1.0 - damping) / n + damping * dangling_rank / n
        new = (nodes.join(contrib, "node", "left")
               .select("node", "dangling",
                       (F.lit(base) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))).alias("rank"))
               .checkpoint())
        stats = (new.join(ranks.select("node", F.col("rank").alias("old")), "node")
                 .agg(F.sum(F.abs(F.col("rank") - F.col("old"))).alias("change"),
                      F.sum(F.when(F.col("dangling"), F.col("rank")).otherwise(0.0)).alias("dangling_rank"))
                 .first())
        ranks = new
        dangling_rank = stats["dangling_rank"] or 0.0
        converged = stats["change"] < tolerance
        if converged:
            break
    links.unpersist()
    nodes.unpersist()
    if not converged:
        raise RuntimeError(f"ranks still change by {stats['change']:g} after {max_iterations} iterations")
    return ranks.select(F.col("node").cast("int").alias("location_id"), "rank")
