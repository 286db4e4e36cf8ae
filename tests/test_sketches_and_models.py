"""Approximate reports against exact brute force, and the held-out models."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from meterline.operators import sketches
from meterline.plans import catalog
from meterline.sources.tables import TripData


def test_quantiles_are_within_one_percent_of_rank(spark, medium):
    enriched = TripData.in_folder(spark, medium).enriched().where(F.col("total_amount").isNotNull())
    totals: dict = {}
    for r in enriched.select("pickup_zone", "total_amount").collect():
        totals.setdefault(r.pickup_zone, []).append(r.total_amount)
    got = catalog.approx_zone_total_quantiles(spark, medium).collect()
    assert len(got) == len(totals)
    for row in got:
        values = sorted(totals[row.pickup_zone])
        n = len(values)
        assert row.trips == n
        for p, value in ((0.5, row.p50_total_amount), (0.9, row.p90_total_amount), (0.99, row.p99_total_amount)):
            exact = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and min(abs(k - exact) for k in ranks) <= 0.01 * n + 1e-9


def test_route_duration_quantiles_are_within_one_percent_of_rank(spark, medium):
    enriched = TripData.in_folder(spark, medium).enriched()
    minutes: dict = {}
    for r in enriched.where("pickup_zone IS NOT NULL AND dropoff_zone IS NOT NULL AND duration_min IS NOT NULL") \
            .select("pickup_zone", "dropoff_zone", "duration_min").collect():
        minutes.setdefault((r.pickup_zone, r.dropoff_zone), []).append(r.duration_min)
    got = catalog.route_duration_quantiles(spark, medium).collect()
    assert len(got) == len(minutes)
    for row in got:
        values = sorted(minutes[(row.pickup_zone, row.dropoff_zone)])
        n = len(values)
        assert row.trips == n
        for p, value in ((0.5, row.p50_duration_min), (0.9, row.p90_duration_min)):
            exact = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and min(abs(k - exact) for k in ranks) <= 0.01 * n + 1e-9


def test_distinct_routes_within_five_percent(spark, medium):
    got = {(r.taxi_type, r.pickup_month): r for r in catalog.approx_distinct_routes(spark, medium).collect()}
    valid = TripData.in_folder(spark, medium).valid().where("PULocationID IS NOT NULL AND DOLocationID IS NOT NULL")
    exact = (valid.groupBy("taxi_type", F.trunc(F.to_date("pickup_datetime"), "month").alias("m"))
             .agg(F.count_distinct("PULocationID", "DOLocationID").alias("routes"), F.count("*").alias("trips"))
             .collect())
    assert len(exact) == len(got)
    for r in exact:
        row = got[(r.taxi_type, r.m)]
        assert row.trips == r.trips
        assert abs(row.routes - r.routes) <= 0.05 * r.routes


def test_frequent_routes_hold_every_heavy_pair(spark, small):
    enriched = TripData.in_folder(spark, small).enriched()
    frame = sketches.frequent_routes(enriched, min_share=0.002)
    pairs = enriched.where("pickup_zone IS NOT NULL AND dropoff_zone IS NOT NULL")
    n = pairs.count()
    exact = {(r.pickup_zone, r.dropoff_zone): r["count"] for r in pairs.groupBy("pickup_zone", "dropoff_zone").count().collect()}
    got = {(r.pickup_zone, r.dropoff_zone): r.trips for r in frame.collect()}
    assert got and set(got) == {k for k, v in exact.items() if v >= 0.002 * n}
    assert all(got[k] == exact[k] for k in got)


@pytest.mark.parametrize("name,error,baseline", [("trip_duration_model", "rmse", "baseline_rmse"),
                                                 ("total_amount_model", "mae", "baseline_mae")])
def test_models_beat_the_naive_baseline(spark, medium, name, error, baseline):
    row = getattr(catalog, name)(spark, medium).collect()
    assert len(row) == 1
    assert row[0].test_trips > 0
    assert row[0][error] < 0.8 * row[0][baseline]


def test_forecast_is_the_mean_of_the_last_weeks(spark, small):
    import datetime as dt
    enriched = TripData.in_folder(spark, small).enriched()
    start = dt.date(2024, 6, 3)
    got = {(r.pickup_zone, r.forecast_hour): r.forecast_trips
           for r in catalog.forecast.zone_demand_forecast(enriched, start - dt.timedelta(days=1), weeks=4).collect()}
    history = enriched.where((F.col("pickup_datetime") >= F.lit("2024-05-06").cast("timestamp_ntz"))
                             & (F.col("pickup_datetime") < F.lit("2024-06-03").cast("timestamp_ntz"))).collect()
    want: dict = {}
    for r in history:
        t = r.pickup_datetime
        slot = dt.datetime.combine(start, dt.time()) + dt.timedelta(days=t.weekday(), hours=t.hour)
        want[(r.pickup_zone, slot)] = want.get((r.pickup_zone, slot), 0) + 0.25
    assert got.keys() == want.keys()
    assert all(math.isclose(got[k], want[k]) for k in want)


def test_forecast_leaves_out_the_week_that_the_data_breaks_off_in(spark, scratch):
    import datetime as dt

    from builders import trip_data, yellow
    # Made-up trips: five a day until Wednesday 2024-03-27, and one stray pickup a year ahead.
    at = [dt.datetime(2024, 2, 19, 9) + dt.timedelta(days=i // 5) for i in range(5 * 38)] + [dt.datetime(2025, 5, 1, 9)]
    data = trip_data(spark, scratch, yellow_rows=[
        yellow(pickup=t, dropoff=t + dt.timedelta(minutes=10), pu=1) for t in at])
    last = catalog.forecast.last_whole_day(data.valid())
    assert last == dt.date(2024, 3, 27)
    rows = catalog.forecast.zone_demand_forecast(data.enriched(), last).collect()
    assert {r.forecast_trips for r in rows} == {5.0}
    assert sorted(r.forecast_hour for r in rows) == [dt.datetime(2024, 4, 1 + i, 9) for i in range(7)]


def test_forecast_follows_a_lasting_fall_and_leaves_out_a_day_still_arriving(spark):
    import datetime as dt
    # Made-up trips: ten at each of three hours a day, from 2024-03-04 on one; the last Sunday has its morning only.
    first, fall, sunday = dt.date(2024, 1, 1), dt.date(2024, 3, 4), dt.date(2024, 3, 31)
    days = [first + dt.timedelta(days=i) for i in range((sunday - first).days + 1)]
    at = [(dt.datetime.combine(day, dt.time(hour)),) for day in days for hour in (8, 15, 22)
          for _ in range(10 if day < fall else 1) if day < sunday or hour == 8]
    trips = spark.createDataFrame(at, "pickup_datetime timestamp_ntz")
    assert catalog.forecast.last_whole_day(trips) == dt.date(2024, 3, 30)
    assert catalog.forecast.last_whole_day(trips.limit(0)) is None
