"""Small trip tables built by the tests, in each feed layout.

The rows are made up for the tests: each one isolates an edge case of the
cleaning, conforming or zone rules.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from meterline.schema import GREEN_FILE_SCHEMA, LOOKUP_SCHEMA, YELLOW_FILE_SCHEMA, YELLOW_LEGACY_FILE_SCHEMA
from meterline.sources.feeds import Feed
from meterline.sources.tables import TripData

T0 = dt.datetime(2024, 3, 4, 10, 0, 0)  # a Monday


def yellow(pickup=T0, dropoff=T0 + dt.timedelta(minutes=10), distance=2.0, fare=10.0, total=15.0,
           tip=2.0, pu=1, do=2, payment=1, vendor=2, flag="N", airport=0.0):
    row = {n: None for n in YELLOW_FILE_SCHEMA.names}
    row.update(VendorID=vendor, pickup_datetime=pickup, dropoff_datetime=dropoff, passenger_count=1,
               trip_distance=distance, RatecodeID=1, store_and_fwd_flag=flag, PULocationID=pu,
               DOLocationID=do, payment_type=payment, fare_amount=fare, extra=0.0, mta_tax=0.5,
               tip_amount=tip, tolls_amount=0.0, improvement_surcharge=1.0, total_amount=total,
               congestion_surcharge=0.0, Airport_fee=airport)
    return row


def green(pickup=T0, dropoff=T0 + dt.timedelta(minutes=10), distance=2.0, fare=10.0, total=15.0,
          tip=2.0, pu=1, do=2, payment=1):
    row = {n: None for n in GREEN_FILE_SCHEMA.names}
    row.update(VendorID=2, pickup_datetime=pickup, dropoff_datetime=dropoff, store_and_fwd_flag="N",
               RatecodeID=1, PULocationID=pu, DOLocationID=do, passenger_count=1, trip_distance=distance,
               fare_amount=fare, extra=0.0, mta_tax=0.5, tip_amount=tip, tolls_amount=0.0,
               improvement_surcharge=1.0, total_amount=total, payment_type=payment, trip_type=1,
               congestion_surcharge=0.0)
    return row


def legacy(pickup=T0, dropoff=T0 + dt.timedelta(minutes=10), distance=2.0, fare=10.0, total=15.0, pu=1, do=2):
    row = {n: None for n in YELLOW_LEGACY_FILE_SCHEMA.names}
    row.update(VendorID=1, tpep_pickup_datetime=pickup, tpep_dropoff_datetime=dropoff, passenger_count=2.0,
               trip_distance=distance, RatecodeID=1.0, store_and_fwd_flag="N", PULocationID=pu,
               DOLocationID=do, payment_type=1, fare_amount=fare, extra=0.0, mta_tax=0.5, tip_amount=1.0,
               tolls_amount=0.0, improvement_surcharge=1.0, total_amount=total, congestion_surcharge=0.0,
               airport_fee=0.0)
    return row


ZONES = [
    ("1", "Airport", "Alpha Field", "Airports"),
    ("2", "North", "Beta Park", "Yellow Zone"),
    (" 3", "North", "Gamma Row", "Boro Zone"),
    ("4", "South", "Delta", "Boro Zone"),
    ("4", "South", "Delta", "Boro Zone"),
    ("LOC-x", "Nowhere", "Bad Id", None),
    ("", None, "Empty Id", None),
    ("5", "South", None, "Boro Zone"),
]


def trip_data(spark: SparkSession, folder: str, yellow_rows=(), green_rows=(), legacy_rows=(),
              zones=ZONES) -> TripData:
    """Write the rows as the three feeds and a lookup under ``folder``."""
    feeds = []
    for name, fleet, schema, rows in (("yellow_trips", "yellow", YELLOW_FILE_SCHEMA, yellow_rows),
                                      ("yellow_trips_legacy", "yellow", YELLOW_LEGACY_FILE_SCHEMA, legacy_rows),
                                      ("green_trips", "green", GREEN_FILE_SCHEMA, green_rows)):
        path = f"{folder}/{name}.parquet"
        spark.createDataFrame([tuple(r[n] for n in schema.names) for r in rows], schema) \
            .coalesce(1).write.parquet(path)
        feeds.append(Feed(name, fleet, (path,), schema))
    lookup = f"{folder}/taxi_zones.parquet"
    spark.createDataFrame(list(zones), LOOKUP_SCHEMA).coalesce(1).write.parquet(lookup)
    return TripData(spark, feeds, lookup)
