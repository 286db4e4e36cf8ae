"""Edge cases of conforming, cleaning, time features and zone matching."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from builders import T0, green, legacy, trip_data, yellow
from frames import assert_same_rows
from meterline.operators import quality, reports
from meterline.operators.clean import rejected
from meterline.operators.combine import FeedSchemaError, conform_feed
from meterline.operators.zones import ZoneLookup, attach_zones
from meterline.schema import ENRICHED_COLUMNS, LOOKUP_COLUMNS, LOOKUP_SCHEMA, UNIFIED_COLUMNS, UNIFIED_TYPES
from meterline.sources.lookup import read_zone_lookup
from meterline.sources.tables import TripData


def test_duration_cuts_each_end_to_its_second(spark, scratch):
    start = dt.datetime(2024, 5, 1, 0, 0, 0, 900000)
    rows = [yellow(pickup=start, dropoff=dt.datetime(2024, 5, 1, 0, 1, 0, 100000)),
            yellow(pickup=start, dropoff=dt.datetime(2024, 5, 1, 0, 0, 59, 999000))]
    data = trip_data(spark, scratch, yellow_rows=rows)
    got = sorted(r.duration_sec for r in data.with_duration().collect())
    assert got == [59, 60]
    assert [r.duration_sec for r in data.valid().collect()] == [60]


def test_bounds_are_inclusive_nulls_fail_and_nan_passes(spark, scratch):
    rows = [yellow(distance=0.1, fare=2.0), yellow(distance=0.09), yellow(fare=1.99),
            yellow(distance=None), yellow(fare=None), yellow(dropoff=None),
            yellow(distance=float("nan")), yellow(dropoff=T0 - dt.timedelta(minutes=5)),
            yellow(dropoff=T0 + dt.timedelta(seconds=59))]
    data = trip_data(spark, scratch, yellow_rows=rows)
    valid = data.valid().collect()
    assert len(valid) == 2
    assert any(math.isnan(r.trip_distance) for r in valid)
    bad = rejected(data.with_duration()).collect()
    assert len(bad) == len(rows) - 2
    nan_rows = [r for r in data.with_duration().collect() if r.trip_distance is not None
                and math.isnan(r.trip_distance)]
    assert nan_rows
    flags = {(r.bad_distance, r.bad_fare, r.bad_duration) for r in bad}
    assert (True, False, False) in flags and (False, True, False) in flags and (False, False, True) in flags


def test_feeds_conform_by_name_and_type(spark, scratch):
    data = trip_data(spark, scratch, yellow_rows=[yellow()], green_rows=[green()], legacy_rows=[legacy()])
    unified = data.unified()
    assert [(f.name, f.dataType) for f in unified.schema.fields] == [(c, UNIFIED_TYPES[c]) for c in UNIFIED_COLUMNS]
    rows = {r.VendorID: r for r in unified.collect()}
    assert rows[1].taxi_type == "yellow" and rows[1].passenger_count == 2 and rows[1].Airport_fee == 0.0
    assert rows[1].trip_type is None and rows[1].ehail_fee is None
    green_row = [r for r in unified.collect() if r.taxi_type == "green"][0]
    assert green_row.Airport_fee is None and green_row.trip_type == 1


def test_feed_missing_a_required_column_fails(spark):
    df = spark.createDataFrame([(1, 2.0)], "VendorID int, trip_distance double")
    with pytest.raises(FeedSchemaError):
        conform_feed(df, "yellow")


def test_feed_with_text_in_a_number_column_fails(spark, scratch):
    data = trip_data(spark, scratch, yellow_rows=[yellow()])
    df = data.feeds[0].read(spark).withColumn("fare_amount", F.lit("ten"))
    with pytest.raises(FeedSchemaError):
        conform_feed(df, "yellow")


def test_time_features(spark, scratch):
    rows = [yellow(pickup=dt.datetime(2024, 3, 10, 23, 30), dropoff=dt.datetime(2024, 3, 11, 0, 0, 30))]
    data = trip_data(spark, scratch, yellow_rows=rows)
    row = data.featured().collect()[0]
    assert (row.pickup_hour, row.pickup_day_of_week, row.duration_min) == (23, "Sun", 30.5)


def test_zone_ids_match_trimmed_and_repeated_ids_multiply(spark, scratch):
    rows = [yellow(pu=3, do=4), yellow(pu=None, do=99), yellow(pu=5, do=1)]
    data = trip_data(spark, scratch, yellow_rows=rows)
    enriched = data.enriched()
    assert enriched.columns == list(ENRICHED_COLUMNS)
    got = sorted((r.pickup_zone or "", r.dropoff_zone or "") for r in enriched.collect())
    assert got == [("", ""), ("", "Alpha Field"), ("Gamma Row", "Delta"), ("Gamma Row", "Delta")]


def test_zone_summary_leaves_out_trips_without_zone(spark, scratch):
    rows = [yellow(pu=1, total=40.0), yellow(pu=1, total=None, tip=None), yellow(pu=99)]
    data = trip_data(spark, scratch, yellow_rows=rows, green_rows=[green(pu=1, total=30.0)])
    enriched = data.enriched()
    summary = reports.zone_summary(enriched).collect()
    assert len(summary) == 1
    row = summary[0]
    assert row.total_trips == 3 and row.avg_total_amount == 35.0
    assert math.isclose(row.yellow_share, 2 / 3) and math.isclose(row.green_share, 1 / 3)
    weekday = {r.pickup_zone: r for r in reports.zone_weekday_summary(enriched).collect()}
    assert weekday[None].total_trips == 1
    assert math.isclose(weekday["Alpha Field"].high_fare_share, 1 / 3)


def test_published_rollup_equals_direct_reports(spark, medium):
    enriched = TripData.in_folder(spark, medium).enriched()
    partials = reports.zone_weekday_partials(enriched)
    direct = {r.pickup_zone: r for r in reports.zone_summary(enriched).collect()}
    rolled = {r.pickup_zone: r for r in reports.zone_summary_from_partials(partials).collect()}
    assert direct.keys() == rolled.keys()
    for zone, row in direct.items():
        for name in row.asDict():
            a, b = row[name], rolled[zone][name]
            if isinstance(a, float):
                assert (math.isnan(a) and math.isnan(b)) or math.isclose(a, b, rel_tol=1e-9)
            else:
                assert a == b


def test_lookup_issues(spark, scratch):
    data = trip_data(spark, scratch, yellow_rows=[yellow()])
    issues = sorted((r.LocationID, r.issue) for r in quality.zone_lookup_issues(data.lookup()).collect())
    assert issues == [("", "bad_id"), (" 3", "padded_id"), ("4", "repeated_id"), ("4", "repeated_id"),
                      ("5", "missing_name"), ("LOC-x", "bad_id")]


def test_results_do_not_depend_on_time_zone(spark, medium):
    from meterline.plans import catalog
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = sorted(catalog.weekday_hour_counts(spark, medium).collect())
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        local = sorted(catalog.weekday_hour_counts(spark, medium).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == local


def test_lookup_from_csv_keeps_ids_as_text(spark, scratch):
    from meterline.sources.lookup import read_zone_lookup
    path = f"{scratch}/zones.csv"
    with open(path, "w") as out:
        out.write("LocationID,Borough,Zone,service_zone\n 12,Queens,Twelve,Boro Zone\nLOC-x,,Bad,\n")
    rows = read_zone_lookup(spark, path).collect()
    assert [r.LocationID for r in rows] == [" 12", "LOC-x"]
    assert all(isinstance(f.dataType, T.StringType) for f in read_zone_lookup(spark, path).schema.fields)


def test_dropoff_weekday_report_counts_a_trip_on_the_day_it_ends(spark, scratch):
    # Made-up trips: one crosses midnight from Monday into Tuesday, one has no drop-off zone.
    late = dt.datetime(2024, 3, 4, 23, 50)
    rows = [yellow(pickup=late, dropoff=late + dt.timedelta(minutes=20), do=2, total=45.0),
            yellow(pickup=late - dt.timedelta(hours=2), dropoff=late - dt.timedelta(hours=1), do=2, total=30.0),
            yellow(do=99)]
    data = trip_data(spark, scratch, yellow_rows=rows)
    got = {(r.dropoff_zone, r.dropoff_day_of_week): (r.total_trips, r.high_fare_share)
           for r in reports.dropoff_zone_weekday_summary(data.enriched()).collect()}
    assert got == {("Beta Park", "Tue"): (1, 1.0), ("Beta Park", "Mon"): (1, 0.0), (None, "Mon"): (1, 0.0)}


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_lookup_too_large_to_broadcast_gives_the_same_rows(spark, request, folder):
    data = TripData.in_folder(spark, request.getfixturevalue(folder))
    broadcast = attach_zones(data.featured(), data.zones())
    capped = ZoneLookup.from_frame(data.lookup(), max_broadcast_rows=0)
    assert data.zones().broadcastable() and not capped.broadcastable()
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = attach_zones(data.featured(), capped)
        assert "BroadcastHashJoin" not in shuffled._jdf.queryExecution().executedPlan().toString()
        assert_same_rows(shuffled.collect(), broadcast.collect(), shuffled.columns)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_lookup_from_csv_is_read_by_header_name(spark, scratch):
    path = f"{scratch}/zones.csv"
    with open(path, "w", encoding="utf-8") as out:
        out.write('service_zone,note,Zone,LocationID,Borough\nBoro Zone,x,"Oak, ""Old"" Park\nEast", 12,""\n,,,7,B\n')
    rows = [tuple(r) for r in read_zone_lookup(spark, path).select(*LOOKUP_COLUMNS).collect()]
    named = [dict(zip(LOOKUP_COLUMNS, r)) for r in rows]
    assert named == [{"LocationID": " 12", "Borough": "", "Zone": 'Oak, "Old" Park\nEast', "service_zone": "Boro Zone"},
                     {"LocationID": "7", "Borough": "B", "Zone": None, "service_zone": None}]


def test_ids_too_wide_for_an_integer_are_compared_too(spark):
    lookup = spark.createDataFrame([("99999999999", "B", "A", "N"), ("099999999999", "B", "A", "N"), ("5", "B", "A", "N")],
                                   LOOKUP_SCHEMA)
    assert [r.issue for r in quality.zone_lookup_issues(lookup).collect()] == ["repeated_id"] * 2


def test_whole_numbers_delivered_as_fractions(spark, scratch):
    trips = trip_data(spark, scratch, legacy_rows=[legacy()]).feeds
    frame = next(feed for feed in trips if "legacy" in feed.name).read(spark)
    nan = conform_feed(frame.withColumn("passenger_count", F.lit(float("nan"))), "yellow")
    assert nan.first()["passenger_count"] is None
    with pytest.raises(Exception, match="passenger_count should hold whole numbers"):
        conform_feed(frame.withColumn("passenger_count", F.lit(1.5)), "yellow").collect()
