"""Publishing jobs: dated report folders, the partitioned trip store and the quarantine.

Each job writes through Spark's file committer: a task's files become
visible only when the job commits, so a run that dies leaves no data file
in the target folder, only the hidden ``_temporary`` folder readers skip.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.aggregates import row_count
from meterline.functions.time import month_start
from meterline.operators import reports
from meterline.operators.clean import DEFAULT_RULES, Rule, rejected
from meterline.schema import ENRICHED_COLUMNS, REPORT_SCHEMAS, UNIFIED_COLUMNS
from meterline.sources.sinks import (date_folders, iso_date, read_checked, read_dated_history,
                                     spread_over_writers, write_dated, write_partitioned)
from meterline.sources.tables import TripData

REPORT_NAMES: tuple[str, ...] = tuple(REPORT_SCHEMAS)


def build_reports(data: TripData) -> tuple[dict[str, DataFrame], DataFrame]:
    """Both published reports, rolled up from one shared per-(zone, weekday) state.

    The state is persisted so the two writes do not rescan the trips; it
    holds at most seven rows per zone. A lost executor recomputes it from
    its lineage.
    """
    partials = reports.zone_weekday_partials(data.enriched()).persist(StorageLevel.MEMORY_AND_DISK)
    frames = {
        "zone_summary": reports.zone_summary_from_partials(partials),
        "zone_weekday_summary": reports.zone_weekday_from_partials(partials),
    }
    return frames, partials


def publish_reports(data: TripData, root: str, run_date: str | dt.date) -> DataFrame:
    """Write both reports under ``<root>/<report>/<run_date>/`` and read them back.

    Each folder is replaced as a whole and holds one data file; folders of
    other dates are not touched. Every saved report is read back with its
    expected schema, so a wrong table in a folder fails the job. Returns
    one row per report: report, run_date and the rows read back.
    """
    date = iso_date(run_date)
    frames, partials = build_reports(data)
    written = []
    try:
        for name, frame in frames.items():
            schema = REPORT_SCHEMAS[name]
            path = write_dated(frame.select(*schema.names), root, name, date)
            saved = read_checked(data.spark, path, schema)
            written.append(saved.agg(row_count().alias("row_count")).select(
                F.lit(name).alias("report"), F.lit(date).cast("date").alias("run_date"), "row_count"))
    finally:
        partials.unpersist()
    result = written[0]
    for frame in written[1:]:
        result = result.unionByName(frame)
    return result


def published_folders(spark: SparkSession, root: str,
                      names: Sequence[str] = REPORT_NAMES) -> DataFrame:
    """One row per ``(report, run_date)`` folder under ``root``: rows read back and data files.

    Only folders named by an ISO date count; hidden files and folders
    (``_SUCCESS``, ``_temporary``) are not data files.
    """
    result = None
    for name in names:
        files = date_folders(spark, root, name)
        rows = (read_dated_history(spark, root, name, REPORT_SCHEMAS[name])
                .groupBy("run_date").agg(row_count().alias("row_count")))
        one = (files.join(rows, "run_date", "left")
               .select(F.lit(name).alias("report"), "run_date",
                       F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
                       F.col("data_files").cast("bigint").alias("data_files")))
        result = one if result is None else result.unionByName(one)
    return result


def republish_run_date(data: TripData, root: str, run_date: str | dt.date) -> DataFrame:
    """Publish ``run_date`` again over whatever an earlier run left, then list every folder.

    Rerunning is safe: the date's folders are replaced whole, so a partial
    or complete earlier run leaves nothing behind, and other dates keep
    their contents.
    """
    publish_reports(data, root, run_date).collect()
    return published_folders(data.spark, root)


def zone_summary_history(spark: SparkSession, root: str) -> DataFrame:
    """Every saved ``<root>/zone_summary/<ISO date>/`` folder read back with its run date."""
    return read_dated_history(spark, root, "zone_summary", REPORT_SCHEMAS["zone_summary"])


STORE_PARTITIONS: tuple[str, ...] = ("taxi_type", "pickup_month")


def store_enriched(enriched: DataFrame, path: str) -> DataFrame:
    """Save enriched trips partitioned by fleet and pickup month, then count each partition written.

    Only the partitions present in ``enriched`` are replaced. The counts
    are read back from the files; the partitions written are found with a
    distinct over the two partition columns, which Spark computes from a
    pruned rescan.
    """
    spark = enriched.sparkSession
    table = enriched.select(*ENRICHED_COLUMNS).withColumn("pickup_month", month_start("pickup_datetime"))
    by = list(STORE_PARTITIONS)
    write_partitioned(spread_over_writers(table, by, "pickup_datetime"), path, by)
    written = table.select(*by).distinct()
    saved = read_enriched_store(spark, path)
    counts = saved.groupBy(*by).agg(row_count().alias("rows"))
    return counts.join(written, by, "left_semi")


def read_enriched_store(spark: SparkSession, path: str) -> DataFrame:
    """The stored enriched trips with their ``pickup_month`` partition column."""
    return (spark.read.option("basePath", path).parquet(path)
            .withColumn("pickup_month", F.col("pickup_month").cast("date")))


def write_quarantine(trips_with_duration: DataFrame, path: str,
                     rules: tuple[Rule, ...] = DEFAULT_RULES) -> None:
    """Write the trips of one load that fail a rule, with one failure flag per rule."""
    rejected(trips_with_duration, rules).write.mode("overwrite").parquet(path)


def read_quarantined(spark: SparkSession, path: str,
                     rules: tuple[Rule, ...] = DEFAULT_RULES) -> DataFrame:
    """The rejected trips of a load, with their failure flags."""
    columns = list(UNIFIED_COLUMNS) + ["duration_sec"] + [r.flag for r in rules]
    return spark.read.parquet(path).select(*columns)
