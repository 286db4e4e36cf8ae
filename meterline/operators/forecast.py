"""Seasonal forecast of hourly pickups per zone for the week after the data.

The forecast for a zone, weekday and hour is the mean pickup count of that
weekly slot over the last ``weeks`` complete weeks, a week without pickups in
the slot counting as zero. It is the classic seasonal-average baseline for
weekly and daily demand cycles.

One aggregate over the trips in the history window computes it; slots
without any pickup in the window are not listed (their forecast is 0), so
no zone-by-slot grid is ever built.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.functions.aggregates import row_count


#: A date with pickups on fewer of the seven dates before it stands alone, as those of wrong clocks do.
LEAST_DAYS_BEFORE = 3


def last_whole_day(trips: DataFrame) -> dt.date | None:
    """The last date that continues the data and whose trips are all there.

    How many trips a date has doesn't matter, so a lasting fall in demand
    counts. A date is whole if its pickups go on to an hour in which one of the
    seven dates before it ended; one that breaks off earlier is still arriving.
    Without any such date it is the last one.
    """
    ends = {row["day"]: row["hour"] for row in
            trips.where("pickup_datetime is not null").groupBy(F.to_date("pickup_datetime").alias("day"))
            .agg(F.max(F.hour("pickup_datetime")).alias("hour")).collect()}
    for day in sorted(ends, reverse=True):
        before = [ends[other] for i in range(1, 8) if (other := day - dt.timedelta(days=i)) in ends]
        if len(before) >= LEAST_DAYS_BEFORE and ends[day] >= min(before):
            return day
    return max(ends, default=None)


def zone_demand_forecast(enriched: DataFrame, last_day: dt.date | None, weeks: int = 4) -> DataFrame:
    """Forecast pickups per (pickup zone, hour) of the first week that begins after ``last_day``.

    ``last_day`` is the last date whose trips are all there; without one the
    result is empty. Columns: pickup_zone, forecast_hour (the wall-clock hour
    forecast), pickup_day_of_week, pickup_hour, forecast_trips (mean over the
    history weeks) and history_weeks.
    """
    spark = enriched.sparkSession
    if last_day is None:
        return spark.createDataFrame(
            [], "pickup_zone string, forecast_hour timestamp_ntz, pickup_day_of_week string, "
                "pickup_hour int, forecast_trips double, history_weeks int")
    start = last_day + dt.timedelta(days=7 - last_day.weekday())
    # The week that last_day breaks off in is not complete.
    history_end = start if last_day.weekday() == 6 else start - dt.timedelta(weeks=1)
    history_start = history_end - dt.timedelta(weeks=weeks)
    ts = F.col("pickup_datetime")
    window = enriched.where((ts >= F.lit(dt.datetime.combine(history_start, dt.time())).cast("timestamp_ntz"))
                            & (ts < F.lit(dt.datetime.combine(history_end, dt.time())).cast("timestamp_ntz")))
    # Days since the Monday of the week: 0 for Monday to 6 for Sunday.
    day_index = (F.dayofweek(ts) + F.lit(5)) % F.lit(7)
    counts = (window.groupBy("pickup_zone", day_index.alias("day_index"), "pickup_day_of_week", "pickup_hour")
              .agg(row_count().alias("trips")))
    slot = (F.lit(dt.datetime.combine(start, dt.time())).cast("timestamp_ntz")
            + F.make_dt_interval(days=F.col("day_index"), hours=F.col("pickup_hour")))
    return counts.select(
        "pickup_zone", slot.alias("forecast_hour"), "pickup_day_of_week", "pickup_hour",
        (F.col("trips") / F.lit(float(weeks))).alias("forecast_trips"),
        F.lit(weeks).alias("history_weeks"))


def backtest(enriched: DataFrame, test_start: str = "2024-12-23", weeks: int = 8) -> DataFrame:
    """How far hourly forecasts of a held-out week are off, against repeating the week before.

    The forecast of a zone and hour of the week is its mean over the ``weeks`` weeks
    before ``test_start``; only trips picked up before then are used. Zones are those
    with a pickup in that time, and each has a forecast for all 168 hours. Hours in
    which neither side has a trip add to the number of forecasts only.
    """
    start = F.lit(test_start).cast("timestamp_ntz")
    hours = F.floor((F.unix_timestamp("pickup_datetime") - F.unix_timestamp(start)) / 3600)
    rows = (enriched.where(F.col("pickup_zone").isNotNull()).withColumn("hour", hours)
            .where(F.col("hour").between(-168 * weeks, 167)))
    slots = rows.groupBy("pickup_zone", F.pmod("hour", F.lit(168)).alias("slot")).agg(
        F.count_if(F.col("hour") >= 0).alias("actual"),
        F.count_if(F.col("hour") < 0).alias("before"),
        F.count_if(F.col("hour").between(-168, -1)).alias("last_week"))
    error = lambda forecast: F.sum(F.pow(F.col("actual") - forecast, F.lit(2)))
    zones = slots.groupBy("pickup_zone").agg(
        F.sum("before").alias("before"), error(F.col("before") / weeks).alias("error"), error(F.col("last_week")).alias("baseline"))
    forecasts = 168 * row_count()
    return zones.where("before > 0").agg(
        forecasts.cast("bigint").alias("forecasts"), F.sqrt(F.sum("error") / forecasts).alias("rmse"),
        F.sqrt(F.sum("baseline") / forecasts).alias("baseline_rmse"))
