"""Hourly trip counts from the live feed, with late trips kept apart.

Whether a trip is late follows from its own row: the time its message was
received against the end of the hour in which it began. No watermark is
involved, so a stray clock can't close an hour, and neither the order of the
messages nor how they fall into batches changes a count.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from meterline.functions.time import epoch_seconds_to_ntz
from meterline.operators.clean import keep_valid, with_duration
from meterline.operators.zones import ZoneLookup, attach
from meterline.schema import UNIFIED_TYPES
from meterline.streaming.feeds import stream_glob
from meterline.streaming.jobs import StreamRun

LIVE_FILE_SCHEMA = T.StructType([
    T.StructField("message_id", T.LongType()), T.StructField("received_at", T.TimestampNTZType()),
    *(T.StructField(name, UNIFIED_TYPES[name]) for name in (
        "pickup_datetime", "dropoff_datetime", "PULocationID", "DOLocationID", "trip_distance", "fare_amount", "total_amount"))])


def with_lateness(live: DataFrame, zones: ZoneLookup, lateness: str = "2 hours") -> DataFrame:
    """Valid live trips with their pickup zone, the hour they began in and whether they came ``late``."""
    trips = attach(keep_valid(with_duration(live)), zones, "PULocationID", "Zone", "pickup_zone")
    hour = F.floor(F.unix_timestamp("pickup_datetime") / 3600) * 3600
    closed = F.col("hour_start") + F.expr(f"INTERVAL 1 HOUR + INTERVAL {lateness}")
    return trips.withColumn("hour_start", epoch_seconds_to_ntz(hour)).withColumn("late", F.col("received_at") > closed)


def start_zone_hours(spark: SparkSession, path: str, zones: ZoneLookup, run: StreamRun, late_trips: str,
                     lateness: str = "2 hours", max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Count trips per zone and hour in ``run.output`` and write the late ones to the table ``late_trips``.

    Each batch writes to a folder of its own in both tables, and a batch repeated after
    a stop overwrites what its first attempt left, so no trip is lost or counted twice.
    """
    reader = spark.readStream.schema(LIVE_FILE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    zones.broadcastable()

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        trips = with_lateness(batch, zones, lateness).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            trips.where("late").drop("late").write.mode("overwrite").parquet(f"{late_trips}/batch_id={batch_id}")
            (trips.groupBy("pickup_zone", "hour_start")
             .agg(F.count_if(~F.col("late")).alias("on_time_trips"), F.count_if("late").alias("late_trips"))
             .write.mode("overwrite").parquet(f"{run.output}/batch_id={batch_id}"))
        finally:
            trips.unpersist()

    return run.start(reader.parquet(stream_glob(path)).writeStream.foreachBatch(write_batch))


def read_zone_hours(spark: SparkSession, path: str) -> DataFrame:
    """The counts of all batches so far, one row per zone and hour."""
    return (spark.read.parquet(path).groupBy("pickup_zone", "hour_start")
            .agg(F.sum("on_time_trips").alias("on_time_trips"), F.sum("late_trips").alias("late_trips")))
