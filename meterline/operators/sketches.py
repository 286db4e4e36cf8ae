"""Approximate reports built on Spark's mergeable sketches.

HyperLogLog++ (``approx_count_distinct``) and the Greenwald-Khanna summary
behind ``percentile_approx`` keep a fixed-size state per group and merge
partial states across tasks, so their cost stays flat as groups grow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.functions.aggregates import row_count
from meterline.functions.time import month_start


def approx_distinct_routes(valid: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct (pickup id, drop-off id) pairs per fleet and month."""
    rows = valid.where(F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull())
    route = F.struct("PULocationID", "DOLocationID")
    return (rows.groupBy("taxi_type", month_start("pickup_datetime").alias("pickup_month"))
            .agg(row_count().alias("trips"), F.approx_count_distinct(route, rsd).alias("routes")))


def approx_zone_total_quantiles(enriched: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of the total per zone; ranks within n/accuracy."""
    rows = enriched.where(F.col("total_amount").isNotNull())
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy)
    agg = rows.groupBy("pickup_zone").agg(row_count().alias("trips"), q.alias("_q"))
    return agg.select("pickup_zone", "trips", F.col("_q")[0].alias("p50_total_amount"),
                      F.col("_q")[1].alias("p90_total_amount"), F.col("_q")[2].alias("p99_total_amount"))


def route_duration_quantiles(enriched: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of trip minutes per (pickup zone, drop-off zone).

    Quantiles, unlike means, are not pulled up by the few trips whose meter
    ran for hours, so they suit route-time estimates. Ranks are within
    n/accuracy of exact; each route keeps a summary of bounded size however
    many trips it carries.
    """
    rows = enriched.where(F.col("pickup_zone").isNotNull() & F.col("dropoff_zone").isNotNull()
                          & F.col("duration_min").isNotNull())
    q = F.percentile_approx("duration_min", [0.5, 0.9], accuracy)
    agg = rows.groupBy("pickup_zone", "dropoff_zone").agg(row_count().alias("trips"), q.alias("_q"))
    return agg.select("pickup_zone", "dropoff_zone", "trips",
                      F.col("_q")[0].alias("p50_duration_min"), F.col("_q")[1].alias("p90_duration_min"))


def frequent_routes(enriched: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Zone pairs carrying at least ``min_share`` of all trips with both zones.

    The pair counts are exact: zone pairs are bounded by the lookup, and the
    partial aggregate collapses each pair in every task. The total is the
    sum of the pair counts, taken as a scalar subquery over the same pair
    aggregate, so the trips are scanned once and no row of the pair table
    passes through the driver.
    """
    rows = enriched.where(F.col("pickup_zone").isNotNull() & F.col("dropoff_zone").isNotNull())
    pairs = rows.groupBy("pickup_zone", "dropoff_zone").agg(row_count().alias("trips"))
    n = pairs.select(F.sum("trips")).scalar()
    return pairs.where(F.col("trips") >= F.lit(min_share) * n)
