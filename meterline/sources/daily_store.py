"""Stored tables kept current by merging batches of new trips.

The table keeps mergeable state per (fleet, pickup date): trips, revenue,
and the sum and count of non-NULL distances, so a day seen in an earlier
load and again in a late batch is updated exactly. Each merge writes a new
version folder, ``versions/v=<n>``, and then appends the batch id and the
version to the ``batches`` log. Readers take the newest logged version,
so a merge that dies before logging leaves the table as it was, and a batch
id already in the log is never merged again. The zone summary store keeps
the flagship per-zone state the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.functions.aggregates import ratio, row_count
from meterline.functions.time import calendar_date
from meterline.operators import reports

KEY = ("taxi_type", "pickup_date")

STATE_SCHEMA = T.StructType([
    T.StructField("taxi_type", T.StringType(), True),
    T.StructField("pickup_date", T.DateType(), True),
    T.StructField("total_trips", T.LongType(), True),
    T.StructField("revenue", T.DoubleType(), True),
    T.StructField("distance_sum", T.DoubleType(), True),
    T.StructField("distance_count", T.LongType(), True),
])

LOG_SCHEMA = T.StructType([
    T.StructField("batch_id", T.StringType(), False),
    T.StructField("version", T.LongType(), False),
])


def daily_state(valid: DataFrame) -> DataFrame:
    """Mergeable per-(fleet, day) state of valid trips."""
    return (valid.groupBy("taxi_type", calendar_date("pickup_datetime").alias("pickup_date"))
            .agg(row_count().alias("total_trips"),
                 F.coalesce(F.sum("total_amount"), F.lit(0.0)).alias("revenue"),
                 F.sum("trip_distance").alias("distance_sum"),
                 F.count("trip_distance").alias("distance_count")))


def combine_states(*states: DataFrame) -> DataFrame:
    """Days present in several states are added up; the others pass through."""
    union = states[0]
    for state in states[1:]:
        union = union.unionByName(state)
    return (union.groupBy(*KEY)
            .agg(F.sum("total_trips").alias("total_trips"), F.sum("revenue").alias("revenue"),
                 F.sum("distance_sum").alias("distance_sum"),
                 F.sum("distance_count").alias("distance_count")))


def as_daily_trips(state: DataFrame) -> DataFrame:
    """The published columns: trips, revenue and mean distance per fleet and day."""
    return state.select(*KEY, "total_trips", "revenue",
                        ratio(F.col("distance_sum"), F.col("distance_count")).alias("avg_trip_distance"))


class MergedStateStore:
    """A table stored under ``path`` as mergeable state, with its log of merged batches.

    Subclasses say how a batch becomes state (``batch_state``), how states
    combine (``combine``) and what is published (``publish``). Each merge
    aggregates the batch before it meets the stored state, so it shuffles
    groups, not trips.
    """

    state_schema: T.StructType | str

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def batch_state(self, batch: DataFrame) -> DataFrame:
        raise NotImplementedError

    def combine(self, *states: DataFrame) -> DataFrame:
        raise NotImplementedError

    def publish(self, state: DataFrame) -> DataFrame:
        raise NotImplementedError

    @property
    def _log_path(self) -> str:
        return f"{self.path}/batches"

    def _version_path(self, version: int) -> str:
        return f"{self.path}/versions/v={version:08d}"

    def batches(self) -> DataFrame:
        """The merged batches: batch_id and the version each one produced."""
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(self._log_path)
        except Exception as error:
            if "PATH_NOT_FOUND" not in str(error) and "does not exist" not in str(error):
                raise
            return self.spark.createDataFrame([], LOG_SCHEMA)

    def _latest(self) -> tuple[int, set[str]]:
        rows = self.batches().collect()
        return max((r["version"] for r in rows), default=0), {r["batch_id"] for r in rows}

    def state(self) -> DataFrame:
        version, _ = self._latest()
        if version == 0:
            return self.spark.createDataFrame([], self.state_schema)
        return self.spark.read.schema(self.state_schema).parquet(self._version_path(version))

    def table(self) -> DataFrame:
        """The current published table."""
        return self.publish(self.state())

    def merge(self, batch: DataFrame, batch_id: str) -> bool:
        """Merge a batch of trips; False if ``batch_id`` was merged before."""
        version, merged = self._latest()
        if batch_id in merged:
            return False
        fresh = self.batch_state(batch)
        states = [fresh] if version == 0 else [self.state(), fresh]
        self.combine(*states).write.mode("overwrite").parquet(self._version_path(version + 1))
        log = self.spark.createDataFrame([(batch_id, version + 1)], LOG_SCHEMA)
        log.coalesce(1).write.mode("append").parquet(self._log_path)
        return True


class DailyTripStore(MergedStateStore):
    """The daily table of valid trips: trips, revenue and mean distance per fleet and day."""

    state_schema = STATE_SCHEMA

    def batch_state(self, batch: DataFrame) -> DataFrame:
        return daily_state(batch)

    def combine(self, *states: DataFrame) -> DataFrame:
        return combine_states(*states)

    def publish(self, state: DataFrame) -> DataFrame:
        return as_daily_trips(state)


# Per-(pickup zone, weekday) state of the zone reports, as built by
# reports.zone_weekday_partials (a DDL schema string).
ZONE_STATE_SCHEMA = (
    "pickup_zone string, pickup_day_of_week string, total_trips bigint, "
    "sum_trip_distance double, n_trip_distance bigint, sum_total_amount double, n_total_amount bigint, "
    "sum_tip_amount double, n_tip_amount bigint, max_trip_distance double, min_tip_amount double, "
    "yellow_trips bigint, green_trips bigint, high_fare_trips bigint")
ZONE_STATE_COLUMNS = tuple(field.split()[0] for field in ZONE_STATE_SCHEMA.split(", "))


class ZoneSummaryStore(MergedStateStore):
    """The flagship zone summary of enriched trips, kept current batch by batch.

    The state is one row per (pickup zone, weekday), at most seven rows per
    zone, so a late batch is merged without rescanning earlier trips. The
    same state also gives the weekday report (``weekday_table``).
    """

    state_schema = ZONE_STATE_SCHEMA

    def batch_state(self, batch: DataFrame) -> DataFrame:
        return reports.zone_weekday_partials(batch).select(*ZONE_STATE_COLUMNS)

    def combine(self, *states: DataFrame) -> DataFrame:
        return reports.combine_zone_weekday_partials(*states).select(*ZONE_STATE_COLUMNS)

    def publish(self, state: DataFrame) -> DataFrame:
        return reports.zone_summary_from_partials(state)

    def weekday_table(self) -> DataFrame:
        return reports.zone_weekday_from_partials(self.state())
