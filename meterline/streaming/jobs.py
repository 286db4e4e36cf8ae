"""Streaming jobs: enrichment with quarantine, live reports and hourly windows.

Every job checkpoints its progress (and its aggregate state) under the
checkpoint path it is given. Sinks are idempotent per micro-batch: the
enrichment job writes each batch into its own ``batch_id=<n>`` folder with
overwrite, and the live reports overwrite the whole (small) result, so a
batch re-run after a failure replaces what its first attempt wrote instead
of adding to it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterline.functions.aggregates import row_count, share
from meterline.functions.time import as_event_time, epoch_seconds_to_ntz
from meterline.operators.clean import DEFAULT_RULES, any_failure, keep_valid, rejected, with_duration, with_rule_flags
from meterline.operators.features import add_time_features
from meterline.operators.reports import HIGH_FARE_THRESHOLD
from meterline.operators.zones import ZoneLookup, attach_zones
from meterline.schema import ENRICHED_COLUMNS, UNIFIED_COLUMNS
from meterline.sources.feeds import Feed
from meterline.streaming.feeds import unified_stream


@dataclass
class StreamRun:
    """Where a streaming job keeps its output and its checkpoint, and how it triggers."""

    output: str
    checkpoint: str
    available_now: bool = True
    processing_time: str | None = None

    def start(self, writer) -> StreamingQuery:
        writer = writer.option("checkpointLocation", self.checkpoint)
        if self.available_now:
            writer = writer.trigger(availableNow=True)
        elif self.processing_time:
            writer = writer.trigger(processingTime=self.processing_time)
        return writer.start()


def enrich(trips_with_duration: DataFrame, zones: ZoneLookup) -> DataFrame:
    """Valid trips with time features and zones, in the enriched column order."""
    return attach_zones(add_time_features(keep_valid(trips_with_duration)), zones).select(*ENRICHED_COLUMNS)


def start_enrichment(spark: SparkSession, feeds: Sequence[Feed], zones: ZoneLookup, run: StreamRun,
                     quarantine: str, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append valid enriched trips to ``run.output`` and rejected rows to ``quarantine``.

    Each micro-batch is persisted once and written to both tables under its
    own batch id; a restart re-runs at most the batch that had not been
    committed, and its overwrite removes any partial first attempt.
    """
    trips = with_duration(unified_stream(spark, feeds, max_files_per_trigger))
    zones.broadcastable()

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            enrich(batch, zones).write.mode("overwrite").parquet(f"{run.output}/batch_id={batch_id}")
            rejected(batch).write.mode("overwrite").parquet(f"{quarantine}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    return run.start(trips.writeStream.foreachBatch(write_batch))


def read_batches(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Rows of every committed batch folder under ``path``, without the batch id."""
    return spark.read.parquet(path).select(*columns)


def read_enriched_output(spark: SparkSession, path: str) -> DataFrame:
    return read_batches(spark, path, ENRICHED_COLUMNS)


def read_quarantine_output(spark: SparkSession, path: str) -> DataFrame:
    return read_batches(spark, path, list(UNIFIED_COLUMNS) + ["duration_sec"]
                        + [r.flag for r in DEFAULT_RULES])


def _overwrite_each_epoch(path: str):
    """A batch writer replacing ``path`` with the whole live result as one file.

    The small result is shuffled into one partition, so the stateful stage
    before it keeps running in parallel, which ``coalesce(1)`` would not.
    """
    def write(result: DataFrame, batch_id: int) -> None:
        result.repartition(1).write.mode("overwrite").parquet(path)
    return write


def start_zone_high_fare(spark: SparkSession, feeds: Sequence[Feed], zones: ZoneLookup, run: StreamRun,
                         threshold: float = HIGH_FARE_THRESHOLD,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep per-zone trips and high-fare share current in ``run.output``.

    The aggregate state (one row per zone) lives in the checkpoint, so a
    restart resumes the counts instead of recounting earlier files.
    """
    trips = enrich(with_duration(unified_stream(spark, feeds, max_files_per_trigger)), zones)
    live = (trips.groupBy("pickup_zone")
            .agg(row_count().alias("total_trips"),
                 share(F.col("total_amount") > F.lit(threshold)).alias("high_fare_share")))
    return run.start(live.writeStream.outputMode("complete").foreachBatch(_overwrite_each_epoch(run.output)))


def start_rule_failure_counts(spark: SparkSession, feeds: Sequence[Feed], run: StreamRun,
                              max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep per-fleet rule failure counts and kept trips current in ``run.output``."""
    flagged = with_rule_flags(with_duration(unified_stream(spark, feeds, max_files_per_trigger)))
    live = (flagged.groupBy("taxi_type")
            .agg(row_count().alias("trips"),
                 *[F.count_if(F.col(r.flag)).alias(r.flag.replace("bad_", "fail_")) for r in DEFAULT_RULES],
                 F.count_if(~any_failure()).alias("kept")))
    return run.start(live.writeStream.outputMode("complete").foreachBatch(_overwrite_each_epoch(run.output)))


def start_hourly_zone_counts(spark: SparkSession, feeds: Sequence[Feed], zones: ZoneLookup, run: StreamRun,
                             max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Count hourly pickups per zone, each trip once, however late it arrives.

    Every micro-batch is aggregated on its own and writes its counts to its
    own folder, which a re-run overwrites. Nothing is kept between batches, so
    a stray pickup far ahead cannot close the hours of trips still to come.
    Counts are kept per file, so that a batch can take many files and still tell
    their order; which counts came late is told by :func:`read_hourly_zone_counts`.
    """
    trips = with_duration(unified_stream(spark, feeds, max_files_per_trigger, with_file=True))
    zones.broadcastable()

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        hour = F.window(as_event_time("pickup_datetime"), "1 hour").alias("w")
        (attach_zones(keep_valid(batch), zones).groupBy(hour, "pickup_zone", "file")
         .agg(row_count().alias("trips"), F.max("pickup_datetime").alias("newest"))
         .select(epoch_seconds_to_ntz(F.unix_timestamp("w.start")).alias("window_start"),
                 "pickup_zone", "file", "trips", "newest", F.lit(batch_id).cast("bigint").alias("epoch"))
         .write.mode("overwrite").parquet(f"{run.output}/batch_id={batch_id}"))

    return run.start(trips.writeStream.foreachBatch(write_batch))


def read_hourly_zone_counts(spark: SparkSession, path: str, lateness: str = "6 hours") -> DataFrame:
    """All trips of every (hour window, zone), and how many of them came after the window had closed.

    A window closes once an earlier file held a pickup ``lateness`` past its end.
    Within a batch the feeds deliver side by side: the first file of each, then the
    second of each, oldest first. Only one row per such step is put in order by a single task.
    """
    counts = spark.read.parquet(path).withColumn("window_end", F.col("window_start") + F.expr("INTERVAL 1 HOUR"))
    in_feed = Window.partitionBy("epoch", "file.feed").orderBy("file.time", "file.path")
    files = (counts.groupBy("epoch", "file").agg(F.max("newest").alias("newest"))
             .withColumn("step", F.row_number().over(in_feed)))
    earlier = Window.orderBy("epoch", "step").rowsBetween(Window.unboundedPreceding, -1)
    closed = (files.groupBy("epoch", "step").agg(F.max("newest").alias("newest"))
              .select("epoch", "step", (F.max("newest").over(earlier) - F.expr(f"INTERVAL {lateness}")).alias("closed_until")))
    late = F.when(F.col("window_end") <= F.col("closed_until"), F.col("trips")).otherwise(0)
    closed = files.select("epoch", "file", "step").join(closed, ["epoch", "step"])
    return (counts.join(closed, ["epoch", "file"]).groupBy("window_start", "window_end", "pickup_zone")
            .agg(F.sum("trips").alias("trips"), F.sum(late).alias("late_trips")))
