"""Named queries over a data folder holding the trip tables and the zone lookup.

Each function takes a ``SparkSession`` and the folder that holds
``yellow_trips``, ``yellow_trips_legacy``, ``green_trips`` and
``taxi_zones`` (one Parquet table each) and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.operators import audit, concurrency, forecast, graph, models, quality, ranking, reports, rhythm, sketches
from meterline.plans import jobs
from meterline.operators.zones import attach, semi_match
from meterline.schema import ENRICHED_COLUMNS, UNIFIED_COLUMNS
from meterline.sources.scratch import checkpoint_root, new_folder
from meterline.sources.feeds import table_path
from meterline.sources.tables import TripData
from meterline.streaming.jobs import (StreamRun, read_enriched_output, read_hourly_zone_counts,
                                      start_enrichment, start_hourly_zone_counts,
                                      start_rule_failure_counts, start_zone_high_fare)

from meterline.streaming.live import read_zone_hours, start_zone_hours


def _data(spark: SparkSession, root: str) -> TripData:
    return TripData.in_folder(spark, root)


def unified_trips(spark: SparkSession, root: str) -> DataFrame:
    """Every feed row conformed to one schema and tagged with its fleet."""
    return _data(spark, root).unified()


def valid_trips(spark: SparkSession, root: str) -> DataFrame:
    """Trips passing the distance, fare and duration rules, with duration_sec."""
    return _data(spark, root).valid()


def enriched_trips(spark: SparkSession, root: str) -> DataFrame:
    """Valid trips with time features and pickup and drop-off zone names."""
    return _data(spark, root).enriched().select(*ENRICHED_COLUMNS)


def rejected_trips(spark: SparkSession, root: str) -> DataFrame:
    """Trips the cleaning drops, with one flag per failed rule.

    They are written to a quarantine table of their own, in a fresh folder
    under the session's checkpoint folder, and read back from there.
    """
    path = new_folder(spark, "quarantine")
    jobs.write_quarantine(_data(spark, root).with_duration(), path)
    return jobs.read_quarantined(spark, path)


def enriched_trips_store(spark: SparkSession, root: str) -> DataFrame:
    """Enriched trips saved by fleet and pickup month; rows per partition written."""
    return jobs.store_enriched(_data(spark, root).enriched(), new_folder(spark, "enriched-store"))


def zone_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.zone_summary(_data(spark, root).enriched())


def zone_stats(spark: SparkSession, root: str) -> DataFrame:
    return reports.zone_stats(_data(spark, root).enriched())


def zone_summary_by_fleet(spark: SparkSession, root: str) -> DataFrame:
    return reports.zone_summary_by_fleet(_data(spark, root).enriched())


def dropoff_zone_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.dropoff_zone_summary(_data(spark, root).enriched())


def zone_weekday_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.zone_weekday_summary(_data(spark, root).enriched())


def dropoff_zone_weekday_summary(spark: SparkSession, root: str) -> DataFrame:
    """Trips and high-fare share per drop-off zone and the weekday the trip ended."""
    return reports.dropoff_zone_weekday_summary(_data(spark, root).enriched())


def zone_high_fare(spark: SparkSession, root: str) -> DataFrame:
    return reports.zone_high_fare(_data(spark, root).enriched())


def zone_weekday_pivot(spark: SparkSession, root: str) -> DataFrame:
    return reports.zone_weekday_pivot(_data(spark, root).enriched())


def zone_hour_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.zone_hour_summary(_data(spark, root).enriched())


def zone_pair_trips(spark: SparkSession, root: str) -> DataFrame:
    return reports.zone_pair_trips(_data(spark, root).enriched())


def hourly_profile(spark: SparkSession, root: str) -> DataFrame:
    return reports.hourly_profile(_data(spark, root).featured())


def weekday_hour_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.weekday_hour_counts(_data(spark, root).featured())


def daily_trips(spark: SparkSession, root: str) -> DataFrame:
    return reports.daily_trips(_data(spark, root).valid())


def monthly_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_summary(_data(spark, root).valid())


def vendor_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.vendor_summary(_data(spark, root).valid())


def payment_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.payment_summary(_data(spark, root).valid())


def passenger_count_mix(spark: SparkSession, root: str) -> DataFrame:
    return reports.passenger_count_mix(_data(spark, root).valid())


def ratecode_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.ratecode_summary(_data(spark, root).valid())


def distance_histogram(spark: SparkSession, root: str) -> DataFrame:
    return reports.distance_histogram(_data(spark, root).valid())


def duration_histogram(spark: SparkSession, root: str) -> DataFrame:
    return reports.duration_histogram(_data(spark, root).valid())


def fare_per_mile_by_zone(spark: SparkSession, root: str) -> DataFrame:
    return reports.fare_per_mile_by_zone(_data(spark, root).enriched())


def card_tip_rate_by_zone(spark: SparkSession, root: str) -> DataFrame:
    return reports.card_tip_rate_by_zone(_data(spark, root).enriched())


def zone_tip_rate_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Card tip rate and tipped share per pickup zone and hour."""
    return reports.zone_tip_rate_by_hour(_data(spark, root).enriched())


def monthly_revenue_by_zone(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_revenue_by_zone(_data(spark, root).enriched())


def fleet_share_by_month(spark: SparkSession, root: str) -> DataFrame:
    return reports.fleet_share_by_month(_data(spark, root).valid())


def weekly_zone_trips(spark: SparkSession, root: str) -> DataFrame:
    return reports.weekly_zone_trips(_data(spark, root).enriched())


def trip_outliers(spark: SparkSession, root: str, max_distance: float = 100.0,
                  max_duration_sec: int = 86400) -> DataFrame:
    return reports.trip_outliers(_data(spark, root).valid(), max_distance, max_duration_sec)


def trip_speed_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return reports.trip_speed_by_hour(_data(spark, root).featured())


def negative_charge_trips(spark: SparkSession, root: str) -> DataFrame:
    return reports.negative_charge_trips(_data(spark, root).valid())


def total_amount_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return reports.total_amount_mismatch(_data(spark, root).valid())


def _pickup_attribute(data: TripData, value: str, as_name: str) -> DataFrame:
    return attach(data.valid(), data.zones(), "PULocationID", value, as_name)


def borough_summary(spark: SparkSession, root: str) -> DataFrame:
    data = _data(spark, root)
    return reports.borough_summary(_pickup_attribute(data, "Borough", "pickup_borough"))


def service_zone_summary(spark: SparkSession, root: str) -> DataFrame:
    data = _data(spark, root)
    return reports.service_zone_summary(_pickup_attribute(data, "service_zone", "service_zone"))


def cross_borough_share(spark: SparkSession, root: str) -> DataFrame:
    data = _data(spark, root)
    both = attach(_pickup_attribute(data, "Borough", "pickup_borough"), data.zones(),
                  "DOLocationID", "Borough", "dropoff_borough")
    return reports.cross_borough_share(both)


def borough_zone_rollup(spark: SparkSession, root: str) -> DataFrame:
    data = _data(spark, root)
    zones = data.zones()
    side = zones.side(zones.index.select(F.col("location_id").alias("__pu_key"),
                                         F.col("Borough").alias("pickup_borough"),
                                         F.col("Zone").alias("pickup_zone")))
    trips = data.valid().join(side, F.col("PULocationID") == F.col("__pu_key"), "left")
    return reports.borough_zone_rollup(trips)


def airport_pickup_summary(spark: SparkSession, root: str) -> DataFrame:
    data = _data(spark, root)
    airports = semi_match(data.enriched(), data.zones(), "PULocationID",
                          F.col("service_zone") == F.lit("Airports"))
    return reports.airport_pickup_summary(airports)


def zone_median_total(spark: SparkSession, root: str) -> DataFrame:
    return reports.zone_median_total(_data(spark, root).enriched())


def rule_failure_counts(spark: SparkSession, root: str) -> DataFrame:
    return quality.rule_failure_counts(_data(spark, root).with_duration())


def feed_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows read per feed table against rows that pass the cleaning rules."""
    from meterline.operators.clean import valid_condition, with_duration
    data = _data(spark, root)
    parts = None
    for feed in data.feeds:
        counted = (with_duration(feed.read_conformed(spark))
                   .agg(F.count(F.lit(1)).alias("rows_read"),
                        F.count_if(valid_condition(data.rules)).alias("rows_valid"))
                   .select(F.lit(feed.name).alias("source"), "rows_read", "rows_valid"))
        parts = counted if parts is None else parts.unionByName(counted)
    return parts


def null_field_counts(spark: SparkSession, root: str) -> DataFrame:
    return quality.null_field_counts(_data(spark, root).unified())


def out_of_period_trips(spark: SparkSession, root: str, year: int = 2024) -> DataFrame:
    return quality.out_of_period_trips(_data(spark, root).unified(), year)


def repeated_trip_records(spark: SparkSession, root: str) -> DataFrame:
    return quality.repeated_records(_data(spark, root).unified())


def distinct_trips(spark: SparkSession, root: str) -> DataFrame:
    return quality.distinct_records(_data(spark, root).unified()).select(*UNIFIED_COLUMNS)


def zone_lookup_issues(spark: SparkSession, root: str) -> DataFrame:
    return quality.zone_lookup_issues(_data(spark, root).lookup())


def unmatched_location_ids(spark: SparkSession, root: str) -> DataFrame:
    data = _data(spark, root)
    return quality.unmatched_location_ids(data.valid(), data.zones())


def trip_preview(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    return ranking.preview(enriched_trips(spark, root), n)


def zone_rank_by_month(spark: SparkSession, root: str) -> DataFrame:
    return ranking.zone_rank_by_month(_data(spark, root).enriched())


def top_fares_per_zone(spark: SparkSession, root: str) -> DataFrame:
    return ranking.top_fares_per_zone(_data(spark, root).enriched())


def busiest_hour_per_zone(spark: SparkSession, root: str) -> DataFrame:
    return ranking.busiest_hour_per_zone(_data(spark, root).enriched())


def rolling_7day_trips(spark: SparkSession, root: str) -> DataFrame:
    return ranking.rolling_7day_trips(_data(spark, root).valid())


def zone_share_of_total(spark: SparkSession, root: str) -> DataFrame:
    return ranking.zone_share_of_total(_data(spark, root).enriched())


def approx_distinct_routes(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_distinct_routes(_data(spark, root).valid())


def approx_zone_total_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_zone_total_quantiles(_data(spark, root).enriched())


def route_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile trip minutes per zone pair."""
    return sketches.route_duration_quantiles(_data(spark, root).enriched())


def approx_frequent_routes(spark: SparkSession, root: str) -> DataFrame:
    return sketches.frequent_routes(_data(spark, root).enriched())


def zone_flow_rank(spark: SparkSession, root: str) -> DataFrame:
    """PageRank of location ids over the trip-weighted pickup -> drop-off graph."""
    checkpoint_root(spark)
    return graph.page_rank(graph.flow_edges(_data(spark, root).valid()))


def trip_duration_model(spark: SparkSession, root: str) -> DataFrame:
    return models.trip_duration_model(_data(spark, root).enriched())


def total_amount_model(spark: SparkSession, root: str) -> DataFrame:
    return models.total_amount_model(_data(spark, root).enriched())


def zone_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    data = _data(spark, root)
    return forecast.zone_demand_forecast(data.enriched(), forecast.last_whole_day(data.valid()))


def demand_forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    """The error of hourly demand forecasts for a held-out week, and of repeating the week before."""
    return forecast.backtest(_data(spark, root).enriched())


def peak_trips_under_way(spark: SparkSession, root: str) -> DataFrame:
    """How many cabs of each fleet were busy at once, at most, in every clock hour."""
    return concurrency.peak_trips_under_way(_data(spark, root).valid())


def shareable_trips(spark: SparkSession, root: str) -> DataFrame:
    """Per pickup location, the share of trips that another trip on the same route could have joined."""
    return concurrency.shareable_trips(_data(spark, root).valid())


def overpriced_trips(spark: SparkSession, root: str) -> DataFrame:
    """Trips that cost over three times the median fare of their route and rate code."""
    return audit.overpriced_trips(_data(spark, root).valid())


def unusual_zone_days(spark: SparkSession, root: str) -> DataFrame:
    """Days on which a pickup zone was far busier or quieter than usual for the weekday."""
    return audit.unusual_zone_days(_data(spark, root).enriched())


def zone_demand_groups(spark: SparkSession, root: str) -> DataFrame:
    """Six groups of pickup zones with a similar weekly rhythm of demand."""
    path = new_folder(spark, "profiles")
    rhythm.weekly_profiles(_data(spark, root).enriched()).write.parquet(path)
    return rhythm.demand_groups(spark.read.parquet(path)).drop("profile")


def _stream_run(spark: SparkSession, purpose: str) -> StreamRun:
    base = new_folder(spark, purpose)
    return StreamRun(output=f"{base}/output", checkpoint=f"{base}/checkpoint")


def stream_enriched_trips(spark: SparkSession, root: str) -> DataFrame:
    """The trip tables taken as file streams until no file is left: the enriched table written."""
    data = _data(spark, root)
    run = _stream_run(spark, "stream-enriched")
    quarantine = run.output.replace("/output", "/quarantine")
    start_enrichment(spark, data.feeds, data.zones(), run, quarantine).awaitTermination()
    return read_enriched_output(spark, run.output)


def stream_zone_high_fare(spark: SparkSession, root: str) -> DataFrame:
    """The live zone high-fare report after the stream has taken every file."""
    data = _data(spark, root)
    run = _stream_run(spark, "stream-high-fare")
    start_zone_high_fare(spark, data.feeds, data.zones(), run).awaitTermination()
    return spark.read.parquet(run.output)


def stream_rule_failure_counts(spark: SparkSession, root: str) -> DataFrame:
    """The live rule failure counts after the stream has taken every file."""
    data = _data(spark, root)
    run = _stream_run(spark, "stream-rule-failures")
    start_rule_failure_counts(spark, data.feeds, run).awaitTermination()
    return spark.read.parquet(run.output)


def stream_hourly_zone_counts(spark: SparkSession, root: str) -> DataFrame:
    """Event-time hourly pickups per zone, and how many came over six hours late."""
    data = _data(spark, root)
    run = _stream_run(spark, "stream-hourly")
    start_hourly_zone_counts(spark, data.feeds, data.zones(), run).awaitTermination()
    return read_hourly_zone_counts(spark, run.output)


def live_zone_hours(spark: SparkSession, root: str) -> DataFrame:
    """Hourly pickups per zone from the live feed, on time and over two hours late."""
    run = _stream_run(spark, "live-zone-hours")
    start_zone_hours(spark, table_path(root, "live_trips"), _data(spark, root).zones(), run,
                     run.output.replace("/output", "/late-trips"), max_files_per_trigger=1_000).awaitTermination()
    return read_zone_hours(spark, run.output)
