"""Canonical trip schema and the feed layouts it is conformed from."""

from __future__ import annotations

from pyspark.sql import types as T

# The unified trip columns, in output order, with their Spark types.
UNIFIED_FIELDS: tuple[tuple[str, T.DataType], ...] = (
    ("VendorID", T.IntegerType()),
    ("pickup_datetime", T.TimestampNTZType()),
    ("dropoff_datetime", T.TimestampNTZType()),
    ("passenger_count", T.LongType()),
    ("trip_distance", T.DoubleType()),
    ("RatecodeID", T.LongType()),
    ("store_and_fwd_flag", T.StringType()),
    ("PULocationID", T.IntegerType()),
    ("DOLocationID", T.IntegerType()),
    ("payment_type", T.LongType()),
    ("fare_amount", T.DoubleType()),
    ("extra", T.DoubleType()),
    ("mta_tax", T.DoubleType()),
    ("tip_amount", T.DoubleType()),
    ("tolls_amount", T.DoubleType()),
    ("improvement_surcharge", T.DoubleType()),
    ("total_amount", T.DoubleType()),
    ("congestion_surcharge", T.DoubleType()),
    ("Airport_fee", T.DoubleType()),
    ("ehail_fee", T.DoubleType()),
    ("trip_type", T.LongType()),
    ("taxi_type", T.StringType()),
)

UNIFIED_COLUMNS: tuple[str, ...] = tuple(name for name, _ in UNIFIED_FIELDS)
UNIFIED_TYPES: dict[str, T.DataType] = dict(UNIFIED_FIELDS)
UNIFIED_SCHEMA = T.StructType([T.StructField(n, t, n != "taxi_type") for n, t in UNIFIED_FIELDS])

# Columns only one fleet delivers; the other fleet's rows hold NULL there.
YELLOW_ONLY = ("Airport_fee",)
GREEN_ONLY = ("ehail_fee", "trip_type")

# Columns every feed of a fleet must deliver (under any known alias).
FLEET_COLUMNS: dict[str, tuple[str, ...]] = {
    "yellow": tuple(c for c in UNIFIED_COLUMNS if c not in GREEN_ONLY and c != "taxi_type"),
    "green": tuple(c for c in UNIFIED_COLUMNS if c not in YELLOW_ONLY and c != "taxi_type"),
}

# Older exports prefix the timestamps with the meter family: tpep_ for
# yellow and lpep_ for green. Other names differ from the canonical ones
# only by letter case (for example airport_fee).
NAME_ALIASES: dict[str, tuple[str, ...]] = {
    "pickup_datetime": ("tpep_pickup_datetime", "lpep_pickup_datetime"),
    "dropoff_datetime": ("tpep_dropoff_datetime", "lpep_dropoff_datetime"),
}

ENRICHED_EXTRA_FIELDS: tuple[tuple[str, T.DataType], ...] = (
    ("duration_sec", T.LongType()),
    ("pickup_hour", T.IntegerType()),
    ("pickup_day_of_week", T.StringType()),
    ("duration_min", T.DoubleType()),
    ("pickup_zone", T.StringType()),
    ("dropoff_zone", T.StringType()),
)
ENRICHED_COLUMNS: tuple[str, ...] = UNIFIED_COLUMNS + tuple(n for n, _ in ENRICHED_EXTRA_FIELDS)

# Zone lookup columns; all of them are text.
LOOKUP_COLUMNS: tuple[str, ...] = ("LocationID", "Borough", "Zone", "service_zone")
LOOKUP_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in LOOKUP_COLUMNS])


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# File schemas of the feed layouts, declared for file streams (which cannot
# infer a schema) and used to validate batch reads.
YELLOW_FILE_SCHEMA = _struct([(n, UNIFIED_TYPES[n]) for n in FLEET_COLUMNS["yellow"]])

GREEN_FILE_SCHEMA = _struct([
    (n, UNIFIED_TYPES[n]) for n in (
        "VendorID", "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag", "RatecodeID",
        "PULocationID", "DOLocationID", "passenger_count", "trip_distance", "fare_amount",
        "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee", "improvement_surcharge",
        "total_amount", "payment_type", "trip_type", "congestion_surcharge",
    )
])

YELLOW_LEGACY_FILE_SCHEMA = _struct([
    ("VendorID", T.LongType()),
    ("tpep_pickup_datetime", T.TimestampNTZType()),
    ("tpep_dropoff_datetime", T.TimestampNTZType()),
    ("passenger_count", T.DoubleType()),
    ("trip_distance", T.DoubleType()),
    ("RatecodeID", T.DoubleType()),
    ("store_and_fwd_flag", T.StringType()),
    ("PULocationID", T.LongType()),
    ("DOLocationID", T.LongType()),
    ("payment_type", T.LongType()),
    ("fare_amount", T.DoubleType()),
    ("extra", T.DoubleType()),
    ("mta_tax", T.DoubleType()),
    ("tip_amount", T.DoubleType()),
    ("tolls_amount", T.DoubleType()),
    ("improvement_surcharge", T.DoubleType()),
    ("total_amount", T.DoubleType()),
    ("congestion_surcharge", T.DoubleType()),
    ("airport_fee", T.DoubleType()),
])

# Saved report layouts: the columns and types a published report must hold.
ZONE_SUMMARY_SCHEMA = T.StructType([
    T.StructField("pickup_zone", T.StringType(), True),
    T.StructField("total_trips", T.LongType(), True),
    T.StructField("avg_trip_distance", T.DoubleType(), True),
    T.StructField("avg_total_amount", T.DoubleType(), True),
    T.StructField("avg_tip_amount", T.DoubleType(), True),
    T.StructField("max_trip_distance", T.DoubleType(), True),
    T.StructField("min_tip_amount", T.DoubleType(), True),
    T.StructField("yellow_share", T.DoubleType(), True),
    T.StructField("green_share", T.DoubleType(), True),
])

ZONE_WEEKDAY_SCHEMA = T.StructType([
    T.StructField("pickup_zone", T.StringType(), True),
    T.StructField("pickup_day_of_week", T.StringType(), True),
    T.StructField("total_trips", T.LongType(), True),
    T.StructField("high_fare_share", T.DoubleType(), True),
])

REPORT_SCHEMAS: dict[str, T.StructType] = {
    "zone_summary": ZONE_SUMMARY_SCHEMA,
    "zone_weekday_summary": ZONE_WEEKDAY_SCHEMA,
}
