"""Trips and days that stand out against their own kind."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.functions.aggregates import row_count
from meterline.functions.time import calendar_date
from meterline.operators.zones import DEFAULT_MAX_BROADCAST_ROWS

PEERS = ("PULocationID", "DOLocationID", "RatecodeID")


def overpriced_trips(valid: DataFrame, factor: float = 3.0, margin: float = 0.001,
                     max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Trips whose fare is over ``factor`` times the exact median of their route and rate code.

    Equal fares are counted first, so the median of a hot route reads its distinct
    fares, not its trips. The medians are broadcast if there are few enough; otherwise
    the join is shuffled, and adaptive execution splits hot routes.
    """
    trips = valid.where("PULocationID is not null and DOLocationID is not null and not isnan(fare_amount)")
    fares = trips.groupBy(*PEERS, "fare_amount").agg(row_count().alias("trips"))
    typical = fares.groupBy(*(F.col(name).alias(f"_{name}") for name in PEERS)).agg(
        F.percentile("fare_amount", 0.5, F.col("trips")).alias("typical_fare"))
    if typical.limit(max_broadcast_rows + 1).count() <= max_broadcast_rows:
        typical = F.broadcast(typical)
    same = [F.col(name).eqNullSafe(F.col(f"_{name}")) for name in PEERS]
    return (trips.join(typical, same).where(F.col("fare_amount") > factor * F.col("typical_fare") + margin)
            .select("taxi_type", "VendorID", "pickup_datetime", "dropoff_datetime", *PEERS, "trip_distance",
                    "fare_amount", "typical_fare"))


def unusual_zone_days(enriched: DataFrame, first_day: str = "2024-01-01", last_day: str = "2024-12-31",
                      weeks: int = 4, threshold: float = 4.0) -> DataFrame:
    """Days on which a zone had far more or fewer pickups than on the same weekday of the weeks before.

    ``deviation`` is the distance from the mean of those weeks in units of its square
    root, the spread that chance alone gives a count. Days without trips count as 0.
    """
    first, last = F.lit(first_day).cast("date"), F.lit(last_day).cast("date")
    counts = (enriched.where(F.col("pickup_zone").isNotNull())
              .groupBy("pickup_zone", calendar_date("pickup_datetime").alias("pickup_date")).agg(row_count().alias("trips"))
              .where(F.col("pickup_date").between(first, last)))
    # One row per day of the period; a zone's days without trips are filled in from the list.
    days = F.explode(F.sequence(first, last)).alias("pickup_date")
    by_day = counts.groupBy("pickup_zone").agg(F.map_from_entries(F.collect_list(F.struct("pickup_date", "trips"))).alias("on"))
    every = by_day.select("pickup_zone", "on", days).select(
        "pickup_zone", "pickup_date", F.coalesce(F.element_at("on", F.col("pickup_date")), F.lit(0)).alias("trips"))
    order = Window.partitionBy("pickup_zone").orderBy("pickup_date")
    earlier = [F.lag("trips", 7 * week).over(order) for week in range(1, weeks + 1)]
    expected = sum(earlier[1:], earlier[0]) / F.lit(float(weeks))
    spread = F.sqrt(F.greatest(F.col("expected_trips"), F.lit(1.0)))
    return (every.withColumn("expected_trips", expected).where(F.col("expected_trips").isNotNull())
            .withColumn("deviation", (F.col("trips") - F.col("expected_trips")) / spread)
            .where(F.abs("deviation") > threshold))
