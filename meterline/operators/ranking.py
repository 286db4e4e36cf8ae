"""Top-k and ranking reports.

Ranks are computed over aggregated rows, never over raw trips. Filters on
``rank``/``dense_rank`` let Spark insert a partial group limit before the
window's shuffle, so each task ships only its top candidates per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.functions.aggregates import row_count
from meterline.functions.time import month_start

# Sort keys of the trip preview, all ascending with NULLs first.
PREVIEW_ORDER: tuple[str, ...] = (
    "pickup_datetime", "dropoff_datetime", "taxi_type", "PULocationID", "DOLocationID", "total_amount",
)


def preview(df: DataFrame, n: int = 5, order_by: tuple[str, ...] = PREVIEW_ORDER) -> DataFrame:
    """The first ``n`` rows in the given order, as a table (a distributed top-n)."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in order_by]).limit(n)


def zone_rank_by_month(enriched: DataFrame, top: int = 10) -> DataFrame:
    counts = (enriched.where(F.col("pickup_zone").isNotNull())
              .groupBy(month_start("pickup_datetime").alias("pickup_month"), "pickup_zone")
              .agg(row_count().alias("total_trips")))
    w = Window.partitionBy("pickup_month").orderBy(F.col("total_trips").desc())
    return counts.withColumn("zone_rank", F.dense_rank().over(w)).where(F.col("zone_rank") <= top)


def top_fares_per_zone(enriched: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` highest distinct totals per zone, with how many trips paid each."""
    counts = (enriched.where(F.col("pickup_zone").isNotNull() & F.col("total_amount").isNotNull())
              .groupBy("pickup_zone", "total_amount").agg(row_count().alias("trips")))
    w = Window.partitionBy("pickup_zone").orderBy(F.col("total_amount").desc())
    return (counts.withColumn("fare_rank", F.dense_rank().over(w)).where(F.col("fare_rank") <= top)
            .select("pickup_zone", "fare_rank", "total_amount", "trips"))


def busiest_hour_per_zone(enriched: DataFrame) -> DataFrame:
    """Per zone, the hour with most trips (smallest hour on ties) and the zone's total.

    Two aggregates and no window: the max of (trips, -hour) picks the hour.
    """
    per_hour = enriched.groupBy("pickup_zone", "pickup_hour").agg(row_count().alias("trips"))
    best = F.max(F.struct(F.col("trips"), (-F.col("pickup_hour")).alias("neg_hour")))
    agg = per_hour.groupBy("pickup_zone").agg(best.alias("_best"), F.sum("trips").alias("zone_trips"))
    return agg.select("pickup_zone", (-F.col("_best.neg_hour")).cast("int").alias("pickup_hour"),
                      F.col("_best.trips").alias("trips"), "zone_trips")


def rolling_7day_trips(valid: DataFrame, days: int = 7) -> DataFrame:
    """Daily trips per fleet and the total over the trailing ``days`` days.

    The range window runs over one row per fleet and day; missing days add 0.
    """
    daily = (valid.groupBy("taxi_type", F.to_date("pickup_datetime").alias("pickup_date"))
             .agg(row_count().alias("trips")))
    w = (Window.partitionBy("taxi_type").orderBy(F.unix_date("pickup_date"))
         .rangeBetween(-(days - 1), 0))
    return daily.withColumn("trips_7d", F.sum("trips").over(w))


def zone_share_of_total(enriched: DataFrame) -> DataFrame:
    """Each zone's share of all trips and the running share, busiest first.

    The windows see one row per zone.
    """
    counts = enriched.groupBy("pickup_zone").agg(row_count().alias("total_trips"))
    everything = Window.partitionBy()
    ordered = (Window.orderBy(F.col("total_trips").desc(), F.col("pickup_zone").asc_nulls_last())
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    shared = counts.withColumn("share", F.col("total_trips") / F.sum("total_trips").over(everything))
    return shared.withColumn("cumulative_share", F.sum("share").over(ordered))
