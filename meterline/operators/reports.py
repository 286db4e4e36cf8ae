"""Grouped reports over valid or enriched trips.

Each report is a single ``groupBy().agg()``: Spark computes a partial
aggregate in every task, so a hot zone is collapsed before the shuffle
and the shuffle moves one row per group per task. Shares are ratios of
conditional counts in the same aggregate, never a second pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.functions.aggregates import mean, ratio, row_count, share, total
from meterline.functions.time import WEEKDAYS, calendar_date, month_start, week_start, weekday_abbrev

HIGH_FARE_THRESHOLD = 30.0


def _zone_stats_columns(distance: str = "trip_distance", amount: str = "total_amount",
                        tip: str = "tip_amount") -> list:
    return [
        row_count().alias("total_trips"),
        mean(distance).alias("avg_trip_distance"),
        mean(amount).alias("avg_total_amount"),
        mean(tip).alias("avg_tip_amount"),
        F.max(distance).alias("max_trip_distance"),
        F.min(tip).alias("min_tip_amount"),
    ]


def _fleet_shares(column: str = "taxi_type", fleets: tuple[str, ...] = ("yellow", "green")) -> list:
    return [share(F.col(column) == F.lit(f)).alias(f"{f}_share") for f in fleets]


def zone_weekday_partials(enriched: DataFrame, threshold: float = HIGH_FARE_THRESHOLD) -> DataFrame:
    """Mergeable per-(pickup zone, weekday) state from which both published
    reports are rolled up: counts, sums and counts of non-NULL values,
    extremes, fleet counts and high-fare counts.

    One scan and one shuffle of trips serve both reports; the state holds
    at most seven rows per zone.
    """
    def parts(column: str) -> list:
        return [F.sum(column).alias(f"sum_{column}"), F.count(column).alias(f"n_{column}")]
    return (enriched.groupBy("pickup_zone", "pickup_day_of_week")
            .agg(row_count().alias("total_trips"),
                 *parts("trip_distance"), *parts("total_amount"), *parts("tip_amount"),
                 F.max("trip_distance").alias("max_trip_distance"),
                 F.min("tip_amount").alias("min_tip_amount"),
                 F.count_if(F.col("taxi_type") == F.lit("yellow")).alias("yellow_trips"),
                 F.count_if(F.col("taxi_type") == F.lit("green")).alias("green_trips"),
                 F.count_if(F.col("total_amount") > F.lit(threshold)).alias("high_fare_trips")))


def combine_zone_weekday_partials(*states: DataFrame) -> DataFrame:
    """Partial states added up per (pickup zone, weekday): counts and sums add, extremes take max or min."""
    union = states[0]
    for state in states[1:]:
        union = union.unionByName(state)
    added = ("total_trips", "sum_trip_distance", "n_trip_distance", "sum_total_amount", "n_total_amount",
             "sum_tip_amount", "n_tip_amount", "yellow_trips", "green_trips", "high_fare_trips")
    return (union.groupBy("pickup_zone", "pickup_day_of_week")
            .agg(*[F.sum(c).alias(c) for c in added],
                 F.max("max_trip_distance").alias("max_trip_distance"),
                 F.min("min_tip_amount").alias("min_tip_amount")))


def zone_summary_from_partials(partials: DataFrame) -> DataFrame:
    """``zone_summary`` rolled up from ``zone_weekday_partials``."""
    def mean_of(column: str):
        return ratio(F.sum(f"sum_{column}"), F.sum(f"n_{column}")).alias(f"avg_{column}")
    total_trips = F.sum("total_trips")
    return (partials.where(F.col("pickup_zone").isNotNull()).groupBy("pickup_zone")
            .agg(total_trips.alias("total_trips"),
                 mean_of("trip_distance"), mean_of("total_amount"), mean_of("tip_amount"),
                 F.max("max_trip_distance").alias("max_trip_distance"),
                 F.min("min_tip_amount").alias("min_tip_amount"),
                 (F.sum("yellow_trips") / total_trips).alias("yellow_share"),
                 (F.sum("green_trips") / total_trips).alias("green_share")))


def zone_weekday_from_partials(partials: DataFrame) -> DataFrame:
    """``zone_weekday_summary`` read off ``zone_weekday_partials``."""
    return partials.select("pickup_zone", "pickup_day_of_week", "total_trips",
                           (F.col("high_fare_trips") / F.col("total_trips")).alias("high_fare_share"))


def zone_summary(enriched: DataFrame, key: str = "pickup_zone") -> DataFrame:
    """Per named zone: trips, means of distance, total and tip, longest
    distance, smallest tip, and yellow and green shares. Trips without a
    zone name are left out."""
    return (enriched.where(F.col(key).isNotNull())
            .groupBy(key).agg(*_zone_stats_columns(), *_fleet_shares()))


def zone_stats(enriched: DataFrame, key: str = "pickup_zone") -> DataFrame:
    """The zone statistics without shares; trips without a zone form a NULL group."""
    return enriched.groupBy(key).agg(*_zone_stats_columns())


def zone_summary_by_fleet(enriched: DataFrame) -> DataFrame:
    """Zone statistics per (named pickup zone, fleet)."""
    return (enriched.where(F.col("pickup_zone").isNotNull())
            .groupBy("pickup_zone", "taxi_type").agg(*_zone_stats_columns()))


def dropoff_zone_summary(enriched: DataFrame) -> DataFrame:
    """Trips, means and fleet shares per named drop-off zone."""
    return (enriched.where(F.col("dropoff_zone").isNotNull())
            .groupBy("dropoff_zone")
            .agg(row_count().alias("total_trips"),
                 mean("trip_distance").alias("avg_trip_distance"),
                 mean("total_amount").alias("avg_total_amount"),
                 mean("tip_amount").alias("avg_tip_amount"),
                 *_fleet_shares()))


def high_fare_share(threshold: float = HIGH_FARE_THRESHOLD, amount: str = "total_amount"):
    """Fraction of rows whose amount is strictly above ``threshold``; NULL is not high."""
    return share(F.col(amount) > F.lit(threshold))


def zone_weekday_summary(enriched: DataFrame, threshold: float = HIGH_FARE_THRESHOLD) -> DataFrame:
    """Trips and high-fare share per (pickup zone, weekday); NULL zone kept."""
    return (enriched.groupBy("pickup_zone", "pickup_day_of_week")
            .agg(row_count().alias("total_trips"), high_fare_share(threshold).alias("high_fare_share")))


def dropoff_zone_weekday_summary(enriched: DataFrame, threshold: float = HIGH_FARE_THRESHOLD) -> DataFrame:
    """Trips and high-fare share per (drop-off zone, drop-off weekday); NULL zone kept.

    The arrival-side twin of ``zone_weekday_summary``: the weekday is that of
    the drop-off time, so a trip that ends after midnight counts on the day
    it arrives.
    """
    return (enriched.groupBy("dropoff_zone", weekday_abbrev("dropoff_datetime").alias("dropoff_day_of_week"))
            .agg(row_count().alias("total_trips"), high_fare_share(threshold).alias("high_fare_share")))


def zone_high_fare(enriched: DataFrame, threshold: float = HIGH_FARE_THRESHOLD) -> DataFrame:
    """Trips and high-fare share per pickup zone alone; NULL zone kept."""
    return (enriched.groupBy("pickup_zone")
            .agg(row_count().alias("total_trips"), high_fare_share(threshold).alias("high_fare_share")))


def zone_weekday_pivot(enriched: DataFrame) -> DataFrame:
    """One row per pickup zone with a trip count per weekday column."""
    day = F.col("pickup_day_of_week")
    return (enriched.groupBy("pickup_zone")
            .agg(*[F.count_if(day == F.lit(d)).alias(d) for d in WEEKDAYS],
                 row_count().alias("total_trips")))


def zone_hour_summary(enriched: DataFrame) -> DataFrame:
    return (enriched.groupBy("pickup_zone", "pickup_hour")
            .agg(row_count().alias("total_trips"), mean("duration_min").alias("avg_duration_min")))


def zone_pair_trips(enriched: DataFrame) -> DataFrame:
    """Origin-destination matrix over zone names; NULL is a zone of its own."""
    return (enriched.groupBy("pickup_zone", "dropoff_zone")
            .agg(row_count().alias("total_trips"),
                 mean("trip_distance").alias("avg_trip_distance"),
                 mean("duration_min").alias("avg_duration_min"),
                 mean("total_amount").alias("avg_total_amount")))


def hourly_profile(featured: DataFrame, threshold: float = HIGH_FARE_THRESHOLD) -> DataFrame:
    return (featured.groupBy("taxi_type", "pickup_hour")
            .agg(row_count().alias("total_trips"),
                 mean("duration_min").alias("avg_duration_min"),
                 mean("trip_distance").alias("avg_trip_distance"),
                 high_fare_share(threshold).alias("high_fare_share")))


def weekday_hour_counts(featured: DataFrame) -> DataFrame:
    return featured.groupBy("pickup_day_of_week", "pickup_hour").agg(row_count().alias("total_trips"))


def daily_trips(valid: DataFrame) -> DataFrame:
    return (valid.groupBy("taxi_type", calendar_date("pickup_datetime").alias("pickup_date"))
            .agg(row_count().alias("total_trips"),
                 total("total_amount").alias("revenue"),
                 mean("trip_distance").alias("avg_trip_distance")))


def monthly_summary(valid: DataFrame, card_payment: int = 1) -> DataFrame:
    card = ((F.col("payment_type") == F.lit(card_payment))
            & F.col("tip_amount").isNotNull() & F.col("fare_amount").isNotNull())
    return (valid.groupBy("taxi_type", month_start("pickup_datetime").alias("pickup_month"))
            .agg(row_count().alias("total_trips"),
                 F.sum("fare_amount").alias("fare_sum"),
                 F.sum("tip_amount").alias("tip_sum"),
                 ratio(F.sum(F.when(card, F.col("tip_amount"))),
                       F.sum(F.when(card, F.col("fare_amount")))).alias("card_tip_rate")))


def vendor_summary(valid: DataFrame) -> DataFrame:
    return (valid.groupBy("taxi_type", "VendorID")
            .agg(row_count().alias("total_trips"),
                 mean("duration_sec").alias("avg_duration_sec"),
                 share(F.col("store_and_fwd_flag") == F.lit("Y")).alias("store_forward_share")))


def _within_fleet_share(counts: DataFrame, name: str) -> DataFrame:
    # The window runs over the aggregated rows (one per fleet and category),
    # not over trips.
    fleet = Window.partitionBy("taxi_type")
    return counts.withColumn(name, F.col("total_trips") / F.sum("total_trips").over(fleet))


def payment_summary(valid: DataFrame) -> DataFrame:
    counts = (valid.groupBy("taxi_type", "payment_type")
              .agg(row_count().alias("total_trips"), mean("tip_amount").alias("avg_tip_amount")))
    return _within_fleet_share(counts, "fleet_share").select(
        "taxi_type", "payment_type", "total_trips", "fleet_share", "avg_tip_amount")


def passenger_count_mix(valid: DataFrame) -> DataFrame:
    counts = valid.groupBy("taxi_type", "passenger_count").agg(row_count().alias("total_trips"))
    return _within_fleet_share(counts, "share")


def ratecode_summary(valid: DataFrame) -> DataFrame:
    return (valid.groupBy("taxi_type", "RatecodeID")
            .agg(row_count().alias("total_trips"),
                 mean("fare_amount").alias("avg_fare_amount"),
                 mean("trip_distance").alias("avg_trip_distance")))


def distance_histogram(valid: DataFrame, width: float = 1.0, bins: int = 50) -> DataFrame:
    """Trips per fleet and distance bin; the last bin holds the overflow and NaN."""
    d = F.col("trip_distance")
    limit = width * bins
    b = F.when(d < F.lit(limit), F.floor(d / F.lit(width))).otherwise(F.lit(bins)).cast("int")
    return valid.groupBy("taxi_type", b.alias("bin")).agg(row_count().alias("total_trips"))


def duration_histogram(valid: DataFrame, width_sec: int = 300, bins: int = 36) -> DataFrame:
    """Trips per fleet and duration bin; the last bin holds everything from the limit up."""
    s = F.col("duration_sec")
    b = F.when(s < F.lit(width_sec * bins), F.floor(s / F.lit(width_sec))).otherwise(F.lit(bins))
    return valid.groupBy("taxi_type", b.cast("int").alias("bin")).agg(row_count().alias("total_trips"))


def fare_per_mile_by_zone(enriched: DataFrame) -> DataFrame:
    d = F.col("trip_distance")
    rows = enriched.where(F.col("fare_amount").isNotNull() & d.isNotNull() & ~F.isnan(d))
    return (rows.groupBy("pickup_zone")
            .agg(row_count().alias("total_trips"),
                 ratio(F.sum("fare_amount"), F.sum("trip_distance")).alias("fare_per_mile")))


def card_tip_rate_by_zone(enriched: DataFrame, card_payment: int = 1,
                          keys: tuple[str, ...] = ("pickup_zone",)) -> DataFrame:
    """Card trips, tips over fares and the tipped share per ``keys`` (NULL keys their own group).

    Only card trips record tips, so cash trips would count as untipped.
    """
    rows = enriched.where((F.col("payment_type") == F.lit(card_payment))
                          & F.col("tip_amount").isNotNull() & F.col("fare_amount").isNotNull())
    return (rows.groupBy(*keys)
            .agg(row_count().alias("card_trips"),
                 ratio(F.sum("tip_amount"), F.sum("fare_amount")).alias("tip_rate"),
                 share(F.col("tip_amount") > F.lit(0)).alias("tipped_share")))


def zone_tip_rate_by_hour(enriched: DataFrame, card_payment: int = 1) -> DataFrame:
    """The card tip report per pickup zone and pickup hour, for where and when tipping differs."""
    return card_tip_rate_by_zone(enriched, card_payment, ("pickup_zone", "pickup_hour"))


def monthly_revenue_by_zone(enriched: DataFrame) -> DataFrame:
    surcharges = ("extra", "mta_tax", "improvement_surcharge", "congestion_surcharge", "Airport_fee")
    surcharge = sum((F.coalesce(F.col(c), F.lit(0.0)) for c in surcharges[1:]),
                    F.coalesce(F.col(surcharges[0]), F.lit(0.0)))
    return (enriched.groupBy(month_start("pickup_datetime").alias("pickup_month"), "pickup_zone")
            .agg(total("fare_amount").alias("fare_sum"),
                 total("tip_amount").alias("tip_sum"),
                 F.sum(surcharge).alias("surcharge_sum"),
                 total("total_amount").alias("total_sum")))


def fleet_share_by_month(valid: DataFrame) -> DataFrame:
    return (valid.groupBy(month_start("pickup_datetime").alias("pickup_month"))
            .agg(row_count().alias("total_trips"), *_fleet_shares()))


def weekly_zone_trips(enriched: DataFrame) -> DataFrame:
    return (enriched.groupBy(week_start("pickup_datetime").alias("week_start"), "pickup_zone", "taxi_type")
            .agg(row_count().alias("total_trips")))


def trip_outliers(valid: DataFrame, max_distance: float = 100.0, max_duration_sec: int = 86400) -> DataFrame:
    """Valid trips beyond optional upper bounds, per fleet (NaN distance is far)."""
    d = F.col("trip_distance")
    far = (d > F.lit(max_distance)) | F.isnan(d)
    long_ = F.col("duration_sec") > F.lit(max_duration_sec)
    return (valid.groupBy("taxi_type")
            .agg(row_count().alias("trips"),
                 F.count_if(far).alias("far"),
                 F.count_if(long_).alias("long"),
                 F.count_if(far | long_).alias("either")))


def trip_speed_by_hour(featured: DataFrame, max_distance: float = 100.0) -> DataFrame:
    d = F.col("trip_distance")
    rows = featured.where(d.isNotNull() & ~F.isnan(d) & (d < F.lit(max_distance)))
    return (rows.groupBy("pickup_hour")
            .agg(row_count().alias("trips"),
                 ratio(F.sum("trip_distance"), F.sum(F.col("duration_sec") / F.lit(3600.0)))
                 .alias("avg_speed_mph")))


def negative_charge_trips(valid: DataFrame) -> DataFrame:
    return (valid.where(F.col("total_amount") < F.lit(0))
            .groupBy("taxi_type", month_start("pickup_datetime").alias("pickup_month"))
            .agg(row_count().alias("trips"), F.sum("total_amount").alias("total_amount_sum")))


# The charge components that make up a trip's total amount.
CHARGE_COMPONENTS: tuple[str, ...] = (
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
    "congestion_surcharge", "Airport_fee", "ehail_fee",
)


def total_amount_mismatch(valid: DataFrame, tolerance: float = 0.01) -> DataFrame:
    parts = sum((F.coalesce(F.col(c), F.lit(0.0)) for c in CHARGE_COMPONENTS[1:]),
                F.coalesce(F.col(CHARGE_COMPONENTS[0]), F.lit(0.0)))
    off = F.col("total_amount").isNotNull() & (F.abs(F.col("total_amount") - parts) > F.lit(tolerance))
    return valid.where(off).groupBy("taxi_type", "payment_type").agg(row_count().alias("trips"))


def borough_summary(with_borough: DataFrame) -> DataFrame:
    return (with_borough.groupBy("pickup_borough")
            .agg(row_count().alias("total_trips"),
                 mean("total_amount").alias("avg_total_amount"),
                 mean("tip_amount").alias("avg_tip_amount"),
                 share(F.col("taxi_type") == F.lit("yellow")).alias("yellow_share")))


def service_zone_summary(with_service_zone: DataFrame) -> DataFrame:
    return (with_service_zone.groupBy("service_zone", "taxi_type")
            .agg(row_count().alias("total_trips"),
                 total("total_amount").alias("revenue"),
                 mean("trip_distance").alias("avg_trip_distance")))


def cross_borough_share(with_boroughs: DataFrame) -> DataFrame:
    rows = with_boroughs.where(F.col("pickup_borough").isNotNull() & F.col("dropoff_borough").isNotNull())
    return (rows.groupBy("pickup_borough")
            .agg(row_count().alias("total_trips"),
                 share(F.col("pickup_borough") != F.col("dropoff_borough")).alias("cross_share")))


def airport_pickup_summary(airport_trips: DataFrame) -> DataFrame:
    return (airport_trips.groupBy("pickup_zone", "taxi_type", "pickup_day_of_week")
            .agg(row_count().alias("total_trips"),
                 mean("total_amount").alias("avg_total_amount"),
                 mean("Airport_fee").alias("avg_airport_fee")))


def borough_zone_rollup(with_borough_zone: DataFrame) -> DataFrame:
    """Trips and revenue per (borough, zone), per borough and overall.

    Trips are counted per zone first, so ``rollup``, which repeats its input
    for every level, repeats those few rows and not the trips. ``grouping_id`` tells a subtotal row from a
    group whose borough or zone is genuinely NULL.
    """
    g = F.grouping_id("pickup_borough", "pickup_zone")
    zones = (with_borough_zone.groupBy("pickup_borough", "pickup_zone")
             .agg(row_count().alias("trips"), total("total_amount").alias("paid")))
    agg = (zones.rollup("pickup_borough", "pickup_zone")
           .agg(g.alias("_level"), F.coalesce(F.sum("trips"), F.lit(0)).alias("total_trips"),
                total("paid").alias("revenue")))
    level = (F.when(F.col("_level") == 0, F.lit("zone"))
             .when(F.col("_level") == 1, F.lit("borough")).otherwise(F.lit("all")))
    return agg.select(level.alias("level"), "pickup_borough", "pickup_zone", "total_trips", "revenue")


def zone_median_total(enriched: DataFrame) -> DataFrame:
    """Exact median and 90th percentile of total paid per zone (linear interpolation).

    Equal totals of a zone are counted first, so ``percentile`` reads one row
    per distinct total with its frequency, not the trips.
    """
    rows = enriched.where(F.col("total_amount").isNotNull())
    totals = rows.groupBy("pickup_zone", "total_amount").agg(row_count().alias("trips"))
    agg = totals.groupBy("pickup_zone").agg(
        F.sum("trips").alias("trips"), F.percentile("total_amount", [0.5, 0.9], F.col("trips")).alias("_p"))
    return agg.select("pickup_zone", "trips",
                      F.col("_p")[0].alias("p50_total_amount"), F.col("_p")[1].alias("p90_total_amount"))
