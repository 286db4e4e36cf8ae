"""The live feed stopped, resumed and cut up anew; trip files of mixed layouts under one pattern."""

from __future__ import annotations

from pyspark.sql import functions as F

from frames import assert_same_rows, duckdb_over
from meterline.operators.zones import ZoneLookup
from meterline.plans import reference_sql
from meterline.sources.feeds import feeds_by_layout
from meterline.sources.lookup import read_zone_lookup
from meterline.streaming.jobs import StreamRun
from meterline.streaming.live import read_zone_hours, start_zone_hours


def test_live_hours_survive_a_stop_and_any_order(spark, odd, scratch):
    live = spark.read.parquet(f"{odd}/live_trips.parquet").orderBy(F.xxhash64("message_id"))
    zones = ZoneLookup.from_frame(read_zone_lookup(spark, f"{odd}/taxi_zones.parquet"))
    feed, late = f"{scratch}/feed", f"{scratch}/late"
    run = StreamRun(f"{scratch}/hours", f"{scratch}/checkpoint")
    for part in range(2):
        live.where(F.col("message_id") % 2 == part).repartition(3).write.mode("append").parquet(feed)
        start_zone_hours(spark, feed, zones, run, late, max_files_per_trigger=2).awaitTermination()
    found = read_zone_hours(spark, run.output)
    expected = duckdb_over(odd).execute(reference_sql.LIVE_ZONE_HOURS_SQL).fetchall()
    assert_same_rows(found.collect(), expected, found.columns)
    assert spark.read.parquet(late).count() == sum(row[3] for row in expected) > 0


def test_files_are_sorted_by_layout(spark, small, scratch):
    trips = spark.read.parquet(f"{small}/yellow_trips.parquet").limit(20)
    legacy = spark.read.parquet(f"{small}/yellow_trips_legacy.parquet").limit(30)
    for frame in (trips, trips.select(*reversed(trips.columns)), legacy):
        frame.coalesce(1).write.mode("append").parquet(f"{scratch}/yellow")
    feeds = feeds_by_layout(spark, f"{scratch}/yellow", "yellow")
    assert sorted(len(feed.paths) for feed in feeds) == [1, 2]
    assert sum(feed.read_conformed(spark).count() for feed in feeds) == 70
