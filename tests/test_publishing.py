"""Dated report folders, reruns, history, the partitioned store and the quarantine."""

from __future__ import annotations

import glob
import os

from meterline.plans import jobs
from meterline.schema import REPORT_SCHEMAS
from meterline.sources.sinks import spread_over_writers
from meterline.sources.tables import TripData


def data_files(folder: str) -> list[str]:
    return [p for p in glob.glob(f"{folder}/*") if not os.path.basename(p).startswith(("_", "."))]


def test_publish_writes_one_file_per_report_and_keeps_other_dates(spark, small, scratch):
    data = TripData.in_folder(spark, small)
    first = {r.report: r.row_count for r in jobs.publish_reports(data, scratch, "2025-01-01").collect()}
    jobs.publish_reports(data, scratch, "2025-01-02").collect()
    again = {r.report: r.row_count for r in jobs.publish_reports(data, scratch, "2025-01-02").collect()}
    assert first == again and set(first) == {"zone_summary", "zone_weekday_summary"}
    for name in first:
        for date in ("2025-01-01", "2025-01-02"):
            files = data_files(f"{scratch}/{name}/{date}")
            assert len(files) == 1, files
            saved = spark.read.parquet(f"{scratch}/{name}/{date}")
            assert saved.schema == REPORT_SCHEMAS[name] or \
                [(f.name, f.dataType) for f in saved.schema] == [(f.name, f.dataType) for f in REPORT_SCHEMAS[name]]
            assert saved.count() == first[name]
    weekday = spark.read.parquet(f"{scratch}/zone_weekday_summary/2025-01-01")
    assert "pickup_day_of_week" in weekday.columns


def test_republish_replaces_a_partial_run(spark, small, scratch):
    data = TripData.in_folder(spark, small)
    jobs.publish_reports(data, scratch, "2025-01-01").collect()
    target = f"{scratch}/zone_summary/2025-01-02"
    # Leftovers of a run killed mid-write: a stale data file and an uncommitted task file.
    spark.range(3).write.parquet(target)
    spark.range(5).write.parquet(f"{target}/_temporary/0/task_0")
    status = jobs.republish_run_date(data, scratch, "2025-01-02").collect()
    twice = jobs.republish_run_date(data, scratch, "2025-01-02").collect()
    assert sorted(status) == sorted(twice)
    assert len(status) == 4 and all(r.data_files == 1 for r in status)
    counts = {(r.report, str(r.run_date)): r.row_count for r in status}
    assert counts[("zone_summary", "2025-01-01")] == counts[("zone_summary", "2025-01-02")]
    assert not os.path.exists(f"{target}/_temporary")


def test_history_reads_dated_folders_only(spark, small, scratch):
    data = TripData.in_folder(spark, small)
    jobs.publish_reports(data, scratch, "2025-01-01").collect()
    jobs.publish_reports(data, scratch, "2025-02-01").collect()
    frames, partials = jobs.build_reports(data)
    frames["zone_summary"].write.parquet(f"{scratch}/zone_summary/latest")
    partials.unpersist()
    history = jobs.zone_summary_history(spark, scratch)
    per_date = {str(r.run_date): r["count"] for r in history.groupBy("run_date").count().collect()}
    assert set(per_date) == {"2025-01-01", "2025-02-01"}
    assert history.columns[0] == "run_date" and len(history.columns) == 10


def test_store_round_trips_enriched_trips(spark, small, scratch):
    data = TripData.in_folder(spark, small)
    counts = jobs.store_enriched(data.enriched(), scratch).collect()
    enriched = data.enriched()
    assert sum(r.rows for r in counts) == enriched.count()
    stored = jobs.read_enriched_store(spark, scratch).drop("pickup_month")
    assert stored.select(*enriched.columns).exceptAll(enriched).count() == 0
    assert enriched.exceptAll(stored.select(*enriched.columns)).count() == 0


def test_store_overwrites_only_written_partitions(spark, small, scratch):
    from pyspark.sql import functions as F
    enriched = TripData.in_folder(spark, small).enriched()
    jobs.store_enriched(enriched, scratch).collect()
    green = enriched.where(F.col("taxi_type") == "green")
    written = jobs.store_enriched(green, scratch).collect()
    assert {r.taxi_type for r in written} == {"green"}
    assert jobs.read_enriched_store(spark, scratch).count() == enriched.count()


def test_store_files_do_not_multiply_with_tasks(spark, small, scratch):
    enriched = TripData.in_folder(spark, small).enriched().repartition(40)
    partitions = jobs.store_enriched(enriched, scratch).count()
    files = glob.glob(f"{scratch}/*/*/part-*.parquet")
    assert partitions <= len(files) <= 2 * partitions


def test_a_large_partition_has_several_writers(spark, small, scratch):
    enriched = TripData.in_folder(spark, small).enriched().coalesce(1)
    # So few trips would go to one task again.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        jobs.store_enriched(enriched, scratch).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(glob.glob(f"{scratch}/taxi_type=yellow/pickup_month=2024-03-01/*.parquet")) > 2


def test_tasks_do_not_hold_what_they_deal_to_writers(spark, small):
    trips = TripData.in_folder(spark, small).unified()
    # For more than 200 partitions Spark sorts all rows of a task before it sends them.
    spark.conf.set("spark.sql.shuffle.partitions", "400")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert spread_over_writers(trips, ["taxi_type"], "pickup_datetime").rdd.getNumPartitions() <= 200
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_quarantine_holds_only_rejected_trips(spark, small, scratch):
    data = TripData.in_folder(spark, small)
    jobs.write_quarantine(data.with_duration(), scratch)
    stored = spark.read.parquet(scratch)
    assert stored.where("not (bad_distance or bad_fare or bad_duration)").count() == 0
    assert jobs.read_quarantined(spark, scratch).count() + data.valid().count() == data.unified().count()
