"""Reference SQL (DuckDB dialect) stating what each report returns.

The tests run these statements in DuckDB over the same tables,
registered as views ``yellow_trips``, ``yellow_trips_legacy``,
``green_trips``, ``live_trips`` and ``taxi_zones``, and compare the rows with the Spark
query. Every statement starts from the same chain of stages, written out
once in ``STAGES_SQL``: ``sourced`` (the feeds conformed and tagged),
``unified``, ``timed`` (with ``duration_sec``), ``valid``, ``featured``,
``zones`` (the lookup with parsed ids) and ``enriched``.
"""

from __future__ import annotations

from meterline.schema import UNIFIED_COLUMNS

STAGES_SQL = """
sourced AS (
  SELECT VendorID, pickup_datetime, dropoff_datetime, passenger_count, trip_distance, RatecodeID,
         store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax,
         tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge,
         Airport_fee, CAST(NULL AS DOUBLE) AS ehail_fee, CAST(NULL AS BIGINT) AS trip_type,
         'yellow' AS taxi_type, 'yellow_trips' AS source
  FROM yellow_trips
  UNION ALL
  SELECT CAST(VendorID AS INTEGER), tpep_pickup_datetime, tpep_dropoff_datetime,
         CAST(passenger_count AS BIGINT), trip_distance, CAST(RatecodeID AS BIGINT),
         store_and_fwd_flag, CAST(PULocationID AS INTEGER), CAST(DOLocationID AS INTEGER),
         payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
         improvement_surcharge, total_amount, congestion_surcharge, airport_fee,
         CAST(NULL AS DOUBLE), CAST(NULL AS BIGINT), 'yellow', 'yellow_trips_legacy'
  FROM yellow_trips_legacy
  UNION ALL
  SELECT VendorID, pickup_datetime, dropoff_datetime, passenger_count, trip_distance, RatecodeID,
         store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax,
         tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge,
         CAST(NULL AS DOUBLE), ehail_fee, trip_type, 'green', 'green_trips'
  FROM green_trips
),
unified AS (SELECT * EXCLUDE (source) FROM sourced),
timed_sourced AS (
  SELECT *,
         CAST(epoch(date_trunc('second', dropoff_datetime)) AS BIGINT)
           - CAST(epoch(date_trunc('second', pickup_datetime)) AS BIGINT) AS duration_sec
  FROM sourced
),
timed AS (SELECT * EXCLUDE (source) FROM timed_sourced),
valid AS (
  SELECT * FROM timed
  WHERE trip_distance >= 0.1 AND fare_amount >= 2 AND duration_sec >= 60
),
featured AS (
  SELECT *, CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour,
         strftime(pickup_datetime, '%a') AS pickup_day_of_week,
         CAST(duration_sec AS DOUBLE) / 60 AS duration_min
  FROM valid
),
zones AS (
  SELECT TRY_CAST(trim(LocationID) AS INTEGER) AS location_id, Borough, Zone, service_zone
  FROM taxi_zones
  WHERE regexp_full_match(trim(LocationID), '[+-]?[0-9]+')
    AND TRY_CAST(trim(LocationID) AS INTEGER) IS NOT NULL
),
enriched AS (
  SELECT f.*, pz.Zone AS pickup_zone, dz.Zone AS dropoff_zone
  FROM featured f
  LEFT JOIN zones pz ON f.PULocationID = pz.location_id
  LEFT JOIN zones dz ON f.DOLocationID = dz.location_id
)
"""


def over_stages(body: str) -> str:
    """A full statement: the stage chain followed by ``body``."""
    return "WITH " + STAGES_SQL + body


def _share(condition: str) -> str:
    return f"CAST(count(*) FILTER (WHERE {condition}) AS DOUBLE) / count(*)"


_ZONE_STATS = """count(*) AS total_trips,
       avg(trip_distance) AS avg_trip_distance,
       avg(total_amount) AS avg_total_amount,
       avg(tip_amount) AS avg_tip_amount,
       max(trip_distance) AS max_trip_distance,
       min(tip_amount) AS min_tip_amount"""

_FLEET_SHARES = f"""{_share("taxi_type = 'yellow'")} AS yellow_share,
       {_share("taxi_type = 'green'")} AS green_share"""

_HIGH_FARE = _share("total_amount > 30")

_MONTH = "CAST(date_trunc('month', pickup_datetime) AS DATE)"

UNIFIED_TRIPS_SQL = over_stages("SELECT * FROM unified")

VALID_TRIPS_SQL = over_stages("SELECT * FROM valid")

ENRICHED_TRIPS_SQL = over_stages("SELECT * FROM enriched")

REJECTED_TRIPS_SQL = over_stages("""
SELECT *,
       (trip_distance IS NULL OR trip_distance < 0.1) AS bad_distance,
       (fare_amount IS NULL OR fare_amount < 2) AS bad_fare,
       (duration_sec IS NULL OR duration_sec < 60) AS bad_duration
FROM timed
WHERE NOT coalesce(trip_distance >= 0.1 AND fare_amount >= 2 AND duration_sec >= 60, false)
""")

ZONE_SUMMARY_SQL = over_stages(f"""
SELECT pickup_zone, {_ZONE_STATS}, {_FLEET_SHARES}
FROM enriched WHERE pickup_zone IS NOT NULL GROUP BY pickup_zone
""")

ZONE_STATS_SQL = over_stages(f"""
SELECT pickup_zone, {_ZONE_STATS} FROM enriched GROUP BY pickup_zone
""")

ZONE_SUMMARY_BY_FLEET_SQL = over_stages(f"""
SELECT pickup_zone, taxi_type, {_ZONE_STATS}
FROM enriched WHERE pickup_zone IS NOT NULL GROUP BY pickup_zone, taxi_type
""")

DROPOFF_ZONE_SUMMARY_SQL = over_stages(f"""
SELECT dropoff_zone, count(*) AS total_trips, avg(trip_distance) AS avg_trip_distance,
       avg(total_amount) AS avg_total_amount, avg(tip_amount) AS avg_tip_amount, {_FLEET_SHARES}
FROM enriched WHERE dropoff_zone IS NOT NULL GROUP BY dropoff_zone
""")

ZONE_WEEKDAY_SUMMARY_SQL = over_stages(f"""
SELECT pickup_zone, pickup_day_of_week, count(*) AS total_trips, {_HIGH_FARE} AS high_fare_share
FROM enriched GROUP BY pickup_zone, pickup_day_of_week
""")

DROPOFF_ZONE_WEEKDAY_SUMMARY_SQL = over_stages(f"""
SELECT dropoff_zone, strftime(dropoff_datetime, '%a') AS dropoff_day_of_week, count(*) AS total_trips,
       {_HIGH_FARE} AS high_fare_share
FROM enriched GROUP BY dropoff_zone, strftime(dropoff_datetime, '%a')
""")

ZONE_HIGH_FARE_SQL = over_stages(f"""
SELECT pickup_zone, count(*) AS total_trips, {_HIGH_FARE} AS high_fare_share
FROM enriched GROUP BY pickup_zone
""")

TRIP_PREVIEW_SQL = over_stages("""
SELECT * FROM enriched
ORDER BY pickup_datetime ASC NULLS FIRST, dropoff_datetime ASC NULLS FIRST, taxi_type ASC NULLS FIRST,
         PULocationID ASC NULLS FIRST, DOLocationID ASC NULLS FIRST, total_amount ASC NULLS FIRST
LIMIT 5
""")

FLEET_SHARE_BY_MONTH_SQL = over_stages(f"""
SELECT {_MONTH} AS pickup_month, count(*) AS total_trips, {_FLEET_SHARES}
FROM valid GROUP BY 1
""")

TRIP_OUTLIERS_SQL = over_stages("""
SELECT taxi_type, count(*) AS trips,
       count(*) FILTER (WHERE trip_distance > 100 OR isnan(trip_distance)) AS far,
       count(*) FILTER (WHERE duration_sec > 86400) AS "long",
       count(*) FILTER (WHERE trip_distance > 100 OR isnan(trip_distance) OR duration_sec > 86400)
         AS either
FROM valid GROUP BY taxi_type
""")

_PICKUP_ATTRS = """
with_pickup AS (
  SELECT v.*, z.Borough AS pickup_borough, z.Zone AS pickup_zone, z.service_zone AS service_zone
  FROM valid v LEFT JOIN zones z ON v.PULocationID = z.location_id
)
"""

BOROUGH_SUMMARY_SQL = "WITH " + STAGES_SQL + "," + _PICKUP_ATTRS + f"""
SELECT pickup_borough, count(*) AS total_trips, avg(total_amount) AS avg_total_amount,
       avg(tip_amount) AS avg_tip_amount, {_share("taxi_type = 'yellow'")} AS yellow_share
FROM with_pickup GROUP BY pickup_borough
"""

SERVICE_ZONE_SUMMARY_SQL = "WITH " + STAGES_SQL + "," + _PICKUP_ATTRS + """
SELECT service_zone, taxi_type, count(*) AS total_trips,
       coalesce(sum(total_amount), 0) AS revenue, avg(trip_distance) AS avg_trip_distance
FROM with_pickup GROUP BY service_zone, taxi_type
"""

BOROUGH_ZONE_ROLLUP_SQL = "WITH " + STAGES_SQL + "," + _PICKUP_ATTRS + """
SELECT CASE grouping(pickup_borough, pickup_zone) WHEN 0 THEN 'zone' WHEN 1 THEN 'borough'
            ELSE 'all' END AS level,
       pickup_borough, pickup_zone, count(*) AS total_trips,
       coalesce(sum(total_amount), 0) AS revenue
FROM with_pickup GROUP BY ROLLUP (pickup_borough, pickup_zone)
"""

CROSS_BOROUGH_SHARE_SQL = over_stages(f"""
, both_ends AS (
  SELECT pz.Borough AS pickup_borough, dz.Borough AS dropoff_borough
  FROM valid v
  LEFT JOIN zones pz ON v.PULocationID = pz.location_id
  LEFT JOIN zones dz ON v.DOLocationID = dz.location_id
)
SELECT pickup_borough, count(*) AS total_trips,
       {_share("pickup_borough <> dropoff_borough")} AS cross_share
FROM both_ends WHERE pickup_borough IS NOT NULL AND dropoff_borough IS NOT NULL
GROUP BY pickup_borough
""")

HOURLY_PROFILE_SQL = over_stages(f"""
SELECT taxi_type, pickup_hour, count(*) AS total_trips, avg(duration_min) AS avg_duration_min,
       avg(trip_distance) AS avg_trip_distance, {_HIGH_FARE} AS high_fare_share
FROM featured GROUP BY taxi_type, pickup_hour
""")

WEEKDAY_HOUR_COUNTS_SQL = over_stages("""
SELECT pickup_day_of_week, pickup_hour, count(*) AS total_trips
FROM featured GROUP BY pickup_day_of_week, pickup_hour
""")

ZONE_HOUR_SUMMARY_SQL = over_stages("""
SELECT pickup_zone, pickup_hour, count(*) AS total_trips, avg(duration_min) AS avg_duration_min
FROM enriched GROUP BY pickup_zone, pickup_hour
""")

DAILY_TRIPS_SQL = over_stages("""
SELECT taxi_type, CAST(pickup_datetime AS DATE) AS pickup_date, count(*) AS total_trips,
       coalesce(sum(total_amount), 0) AS revenue, avg(trip_distance) AS avg_trip_distance
FROM valid GROUP BY 1, 2
""")

MONTHLY_SUMMARY_SQL = over_stages(f"""
SELECT taxi_type, {_MONTH} AS pickup_month, count(*) AS total_trips,
       sum(fare_amount) AS fare_sum, sum(tip_amount) AS tip_sum,
       sum(tip_amount) FILTER (WHERE payment_type = 1 AND tip_amount IS NOT NULL
                               AND fare_amount IS NOT NULL)
         / nullif(sum(fare_amount) FILTER (WHERE payment_type = 1 AND tip_amount IS NOT NULL
                                           AND fare_amount IS NOT NULL), 0) AS card_tip_rate
FROM valid GROUP BY 1, 2
""")

VENDOR_SUMMARY_SQL = over_stages(f"""
SELECT taxi_type, VendorID, count(*) AS total_trips, avg(duration_sec) AS avg_duration_sec,
       {_share("store_and_fwd_flag = 'Y'")} AS store_forward_share
FROM valid GROUP BY taxi_type, VendorID
""")

PAYMENT_SUMMARY_SQL = over_stages("""
SELECT taxi_type, payment_type, count(*) AS total_trips,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY taxi_type) AS fleet_share,
       avg(tip_amount) AS avg_tip_amount
FROM valid GROUP BY taxi_type, payment_type
""")

PASSENGER_COUNT_MIX_SQL = over_stages("""
SELECT taxi_type, passenger_count, count(*) AS total_trips,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY taxi_type) AS share
FROM valid GROUP BY taxi_type, passenger_count
""")

RATECODE_SUMMARY_SQL = over_stages("""
SELECT taxi_type, RatecodeID, count(*) AS total_trips, avg(fare_amount) AS avg_fare_amount,
       avg(trip_distance) AS avg_trip_distance
FROM valid GROUP BY taxi_type, RatecodeID
""")

DISTANCE_HISTOGRAM_SQL = over_stages("""
SELECT taxi_type,
       CASE WHEN trip_distance < 50 THEN CAST(floor(trip_distance) AS INTEGER) ELSE 50 END AS bin,
       count(*) AS total_trips
FROM valid GROUP BY 1, 2
""")

DURATION_HISTOGRAM_SQL = over_stages("""
SELECT taxi_type,
       CASE WHEN duration_sec < 10800 THEN CAST(floor(duration_sec / 300) AS INTEGER) ELSE 36 END
         AS bin,
       count(*) AS total_trips
FROM valid GROUP BY 1, 2
""")

FARE_PER_MILE_BY_ZONE_SQL = over_stages("""
SELECT pickup_zone, count(*) AS total_trips, sum(fare_amount) / sum(trip_distance) AS fare_per_mile
FROM enriched
WHERE fare_amount IS NOT NULL AND trip_distance IS NOT NULL AND isfinite(trip_distance)
GROUP BY pickup_zone
""")

CARD_TIP_RATE_BY_ZONE_SQL = over_stages(f"""
SELECT pickup_zone, count(*) AS card_trips,
       sum(tip_amount) / nullif(sum(fare_amount), 0) AS tip_rate,
       {_share("tip_amount > 0")} AS tipped_share
FROM enriched
WHERE payment_type = 1 AND tip_amount IS NOT NULL AND fare_amount IS NOT NULL
GROUP BY pickup_zone
""")

ZONE_TIP_RATE_BY_HOUR_SQL = over_stages(f"""
SELECT pickup_zone, pickup_hour, count(*) AS card_trips,
       sum(tip_amount) / nullif(sum(fare_amount), 0) AS tip_rate,
       {_share("tip_amount > 0")} AS tipped_share
FROM enriched
WHERE payment_type = 1 AND tip_amount IS NOT NULL AND fare_amount IS NOT NULL
GROUP BY pickup_zone, pickup_hour
""")

AIRPORT_PICKUP_SUMMARY_SQL = over_stages("""
SELECT pickup_zone, taxi_type, pickup_day_of_week, count(*) AS total_trips,
       avg(total_amount) AS avg_total_amount, avg(Airport_fee) AS avg_airport_fee
FROM enriched e
WHERE EXISTS (SELECT 1 FROM zones z WHERE z.location_id = e.PULocationID
              AND z.service_zone = 'Airports')
GROUP BY pickup_zone, taxi_type, pickup_day_of_week
""")

ZONE_WEEKDAY_PIVOT_SQL = over_stages(
    "SELECT pickup_zone, "
    + ", ".join(f"count(*) FILTER (WHERE pickup_day_of_week = '{d}') AS \"{d}\""
                for d in ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"))
    + ", count(*) AS total_trips FROM enriched GROUP BY pickup_zone")

ZONE_PAIR_TRIPS_SQL = over_stages("""
SELECT pickup_zone, dropoff_zone, count(*) AS total_trips, avg(trip_distance) AS avg_trip_distance,
       avg(duration_min) AS avg_duration_min, avg(total_amount) AS avg_total_amount
FROM enriched GROUP BY pickup_zone, dropoff_zone
""")

APPROX_FREQUENT_ROUTES_SQL = over_stages("""
, pairs AS (
  SELECT pickup_zone, dropoff_zone, count(*) AS trips FROM enriched
  WHERE pickup_zone IS NOT NULL AND dropoff_zone IS NOT NULL GROUP BY 1, 2
)
SELECT pickup_zone, dropoff_zone, trips FROM pairs
WHERE trips >= 0.01 * (SELECT sum(trips) FROM pairs)
""")

MONTHLY_REVENUE_BY_ZONE_SQL = over_stages(f"""
SELECT {_MONTH} AS pickup_month, pickup_zone,
       coalesce(sum(fare_amount), 0) AS fare_sum, coalesce(sum(tip_amount), 0) AS tip_sum,
       coalesce(sum(extra), 0) + coalesce(sum(mta_tax), 0) + coalesce(sum(improvement_surcharge), 0)
         + coalesce(sum(congestion_surcharge), 0) + coalesce(sum(Airport_fee), 0) AS surcharge_sum,
       coalesce(sum(total_amount), 0) AS total_sum
FROM enriched GROUP BY 1, 2
""")

WEEKLY_ZONE_TRIPS_SQL = over_stages("""
SELECT CAST(date_trunc('week', pickup_datetime) AS DATE) AS week_start, pickup_zone, taxi_type,
       count(*) AS total_trips
FROM enriched GROUP BY 1, 2, 3
""")

TRIP_SPEED_BY_HOUR_SQL = over_stages("""
SELECT pickup_hour, count(*) AS trips,
       sum(trip_distance) / sum(CAST(duration_sec AS DOUBLE) / 3600) AS avg_speed_mph
FROM featured
WHERE trip_distance IS NOT NULL AND isfinite(trip_distance) AND trip_distance < 100
GROUP BY pickup_hour
""")

NEGATIVE_CHARGE_TRIPS_SQL = over_stages(f"""
SELECT taxi_type, {_MONTH} AS pickup_month, count(*) AS trips, sum(total_amount) AS total_amount_sum
FROM valid WHERE total_amount < 0 GROUP BY 1, 2
""")

# The charge components, in the order they are added up.
_COMPONENT_SUM = " + ".join(
    f"coalesce({c}, 0)" for c in ("fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
                                  "improvement_surcharge", "congestion_surcharge", "Airport_fee",
                                  "ehail_fee"))

TOTAL_AMOUNT_MISMATCH_SQL = over_stages(f"""
SELECT taxi_type, payment_type, count(*) AS trips FROM valid
WHERE total_amount IS NOT NULL AND abs(total_amount - ({_COMPONENT_SUM})) > 0.01
GROUP BY 1, 2
""")

RULE_FAILURE_COUNTS_SQL = over_stages("""
SELECT taxi_type, count(*) AS trips,
       count(*) FILTER (WHERE trip_distance IS NULL OR trip_distance < 0.1) AS fail_distance,
       count(*) FILTER (WHERE fare_amount IS NULL OR fare_amount < 2) AS fail_fare,
       count(*) FILTER (WHERE duration_sec IS NULL OR duration_sec < 60) AS fail_duration,
       count(*) FILTER (WHERE trip_distance >= 0.1 AND fare_amount >= 2 AND duration_sec >= 60)
         AS kept
FROM timed GROUP BY taxi_type
""")

FEED_ROW_COUNTS_SQL = over_stages("""
SELECT source, count(*) AS rows_read,
       count(*) FILTER (WHERE trip_distance >= 0.1 AND fare_amount >= 2 AND duration_sec >= 60)
         AS rows_valid
FROM timed_sourced GROUP BY source
""")

NULL_FIELD_COUNTS_SQL = over_stages("\nUNION ALL\n".join(
    f"SELECT taxi_type, '{c}' AS column_name, count(*) AS rows, "
    f"count(*) FILTER (WHERE \"{c}\" IS NULL) AS nulls FROM unified GROUP BY taxi_type"
    for c in UNIFIED_COLUMNS))

OUT_OF_PERIOD_TRIPS_SQL = over_stages(f"""
SELECT taxi_type, {_MONTH} AS pickup_month, count(*) AS trips FROM unified
WHERE pickup_datetime IS NOT NULL AND year(pickup_datetime) <> 2024
GROUP BY 1, 2
""")

_ALL_COLUMNS = ", ".join(UNIFIED_COLUMNS)

REPEATED_TRIP_RECORDS_SQL = over_stages(f"""
SELECT {_ALL_COLUMNS}, count(*) AS copies FROM unified GROUP BY ALL HAVING count(*) >= 2
""")

DISTINCT_TRIPS_SQL = over_stages("SELECT DISTINCT * FROM unified")

ZONE_LOOKUP_ISSUES_SQL = """
WITH parsed AS (
  SELECT LocationID, Zone,
         coalesce(regexp_full_match(trim(LocationID), '[+-]?[0-9]+'), false) AS decimal_id,
         CASE WHEN regexp_full_match(trim(LocationID), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(LocationID) AS INTEGER) END AS id
  FROM taxi_zones
),
copies AS (SELECT id, count(*) AS n FROM parsed WHERE id IS NOT NULL GROUP BY id),
classified AS (
  SELECT LocationID, Zone,
         CASE WHEN NOT decimal_id THEN 'bad_id'
              WHEN n > 1 THEN 'repeated_id'
              WHEN LocationID <> trim(LocationID) THEN 'padded_id'
              WHEN Zone IS NULL OR regexp_full_match(Zone, '\\s*') THEN 'missing_name' END AS issue
  FROM parsed LEFT JOIN copies USING (id)
)
SELECT LocationID, Zone, issue FROM classified WHERE issue IS NOT NULL
"""

UNMATCHED_LOCATION_IDS_SQL = over_stages("""
SELECT 'pickup' AS role, taxi_type, PULocationID AS location_id, count(*) AS trips FROM valid v
WHERE PULocationID IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM zones z WHERE z.location_id = v.PULocationID)
GROUP BY 1, 2, 3
UNION ALL
SELECT 'dropoff', taxi_type, DOLocationID, count(*) FROM valid v
WHERE DOLocationID IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM zones z WHERE z.location_id = v.DOLocationID)
GROUP BY 1, 2, 3
""")

ZONE_RANK_BY_MONTH_SQL = over_stages(f"""
, counts AS (
  SELECT {_MONTH} AS pickup_month, pickup_zone, count(*) AS total_trips
  FROM enriched WHERE pickup_zone IS NOT NULL GROUP BY 1, 2
),
ranked AS (
  SELECT *, CAST(dense_rank() OVER (PARTITION BY pickup_month ORDER BY total_trips DESC)
                 AS INTEGER) AS zone_rank
  FROM counts
)
SELECT * FROM ranked WHERE zone_rank <= 10
""")

TOP_FARES_PER_ZONE_SQL = over_stages("""
, counts AS (
  SELECT pickup_zone, total_amount, count(*) AS trips FROM enriched
  WHERE pickup_zone IS NOT NULL AND total_amount IS NOT NULL GROUP BY 1, 2
),
ranked AS (
  SELECT pickup_zone,
         CAST(dense_rank() OVER (PARTITION BY pickup_zone ORDER BY total_amount DESC) AS INTEGER)
           AS fare_rank,
         total_amount, trips
  FROM counts
)
SELECT * FROM ranked WHERE fare_rank <= 3
""")

BUSIEST_HOUR_PER_ZONE_SQL = over_stages("""
, counts AS (
  SELECT pickup_zone, pickup_hour, count(*) AS trips FROM enriched GROUP BY 1, 2
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY pickup_zone ORDER BY trips DESC, pickup_hour) AS pos,
         CAST(sum(trips) OVER (PARTITION BY pickup_zone) AS BIGINT) AS zone_trips
  FROM counts
)
SELECT pickup_zone, pickup_hour, trips, zone_trips FROM ranked WHERE pos = 1
""")

ROLLING_7DAY_TRIPS_SQL = over_stages("""
, daily AS (
  SELECT taxi_type, CAST(pickup_datetime AS DATE) AS pickup_date, count(*) AS trips
  FROM valid GROUP BY 1, 2
)
SELECT taxi_type, pickup_date, trips,
       CAST(sum(trips) OVER (PARTITION BY taxi_type ORDER BY pickup_date
                             RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS BIGINT)
         AS trips_7d
FROM daily
""")

ZONE_SHARE_OF_TOTAL_SQL = over_stages("""
, counts AS (SELECT pickup_zone, count(*) AS total_trips FROM enriched GROUP BY 1),
shared AS (
  SELECT *, CAST(total_trips AS DOUBLE) / sum(total_trips) OVER () AS share FROM counts
)
SELECT pickup_zone, total_trips, share,
       sum(share) OVER (ORDER BY total_trips DESC, pickup_zone ASC NULLS LAST
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_share
FROM shared
""")

ZONE_MEDIAN_TOTAL_SQL = over_stages("""
SELECT pickup_zone, count(*) AS trips,
       quantile_cont(total_amount, 0.5) AS p50_total_amount,
       quantile_cont(total_amount, 0.9) AS p90_total_amount
FROM enriched WHERE total_amount IS NOT NULL GROUP BY pickup_zone
""")

PEAK_TRIPS_UNDER_WAY_SQL = over_stages("""
, trips AS (SELECT DISTINCT * FROM valid WHERE duration_sec <= 86400),
events AS (
  SELECT taxi_type, pickup_datetime AS moment, 1 AS change FROM trips
  UNION ALL SELECT taxi_type, dropoff_datetime, -1 FROM trips
  UNION ALL
  SELECT DISTINCT taxi_type, unnest(generate_series(date_trunc('hour', pickup_datetime),
                                                    date_trunc('hour', dropoff_datetime - INTERVAL 1 MICROSECOND),
                                                    INTERVAL 1 HOUR)), 0
  FROM trips
),
moments AS (SELECT taxi_type, moment, sum(change) AS change FROM events GROUP BY ALL),
levels AS (SELECT taxi_type, moment, sum(change) OVER (PARTITION BY taxi_type ORDER BY moment) AS under_way FROM moments)
SELECT taxi_type, date_trunc('hour', moment) AS hour_start, CAST(max(under_way) AS BIGINT) AS peak_trips
FROM levels GROUP BY ALL HAVING max(under_way) > 0
""")

SHAREABLE_TRIPS_SQL = over_stages("""
, trips AS (
  SELECT PULocationID, DOLocationID, pickup_datetime FROM (SELECT DISTINCT * FROM valid)
  WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
),
near AS (
  SELECT PULocationID, count(*) OVER (PARTITION BY PULocationID, DOLocationID ORDER BY pickup_datetime
    RANGE BETWEEN INTERVAL 300 SECONDS PRECEDING AND INTERVAL 300 SECONDS FOLLOWING) > 1 AS shareable
  FROM trips
)
SELECT PULocationID, count(*) AS trips, count(*) FILTER (WHERE shareable) AS shareable_trips,
       CAST(count(*) FILTER (WHERE shareable) AS DOUBLE) / count(*) AS shareable_share
FROM near GROUP BY ALL
""")

OVERPRICED_TRIPS_SQL = over_stages("""
, trips AS (
  SELECT * FROM valid
  WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL AND NOT isnan(fare_amount)
)
SELECT taxi_type, VendorID, pickup_datetime, dropoff_datetime, PULocationID, DOLocationID, RatecodeID,
       trip_distance, fare_amount, typical_fare
FROM (SELECT *, quantile_cont(fare_amount, 0.5) OVER (PARTITION BY PULocationID, DOLocationID, RatecodeID) AS typical_fare
      FROM trips)
WHERE fare_amount > 3 * typical_fare + 0.001
""")

UNUSUAL_ZONE_DAYS_SQL = over_stages("""
, counted AS (
  SELECT pickup_zone, CAST(pickup_datetime AS DATE) AS pickup_date, count(*) AS trips FROM enriched
  WHERE pickup_zone IS NOT NULL AND pickup_datetime >= DATE '2024-01-01' AND pickup_datetime < DATE '2025-01-01'
  GROUP BY ALL
),
days AS (
  SELECT pickup_zone, CAST(day AS DATE) AS pickup_date
  FROM (SELECT DISTINCT pickup_zone FROM counted),
       generate_series(DATE '2024-01-01', DATE '2024-12-31', INTERVAL 1 DAY) AS calendar(day)
),
filled AS (SELECT pickup_zone, pickup_date, coalesce(trips, 0) AS trips FROM days LEFT JOIN counted USING (pickup_zone, pickup_date)),
expected AS (
  SELECT d.pickup_zone, d.pickup_date, d.trips, avg(e.trips) AS expected_trips
  FROM filled d JOIN filled e ON d.pickup_zone = e.pickup_zone
   AND date_diff('day', e.pickup_date, d.pickup_date) IN (7, 14, 21, 28)
  WHERE d.pickup_date >= DATE '2024-01-29'
  GROUP BY ALL
)
SELECT *, (trips - expected_trips) / CASE WHEN expected_trips < 1 THEN 1 ELSE sqrt(expected_trips) END AS deviation
FROM expected
WHERE abs(deviation) > 4
""")

DEMAND_FORECAST_BACKTEST_SQL = over_stages("""
, hours AS (
  SELECT pickup_zone, date_trunc('hour', pickup_datetime) AS hour, count(*) AS trips FROM enriched
  WHERE pickup_zone IS NOT NULL GROUP BY ALL
),
grid AS (
  SELECT pickup_zone, slot AS hour
  FROM (SELECT DISTINCT pickup_zone FROM hours WHERE hour >= DATE '2024-10-28' AND hour < DATE '2024-12-23'),
       generate_series(TIMESTAMP '2024-12-23', TIMESTAMP '2024-12-29 23:00:00', INTERVAL 1 HOUR) AS week(slot)
),
compared AS (
  SELECT g.pickup_zone, g.hour, coalesce(sum(h.trips) FILTER (WHERE h.hour = g.hour), 0) AS actual,
         coalesce(sum(h.trips) FILTER (WHERE h.hour < g.hour), 0) / 8.0 AS forecast,
         coalesce(sum(h.trips) FILTER (WHERE h.hour = g.hour - INTERVAL 7 DAY), 0) AS last_week
  FROM grid g LEFT JOIN hours h ON h.pickup_zone = g.pickup_zone AND h.hour BETWEEN g.hour - INTERVAL 56 DAY AND g.hour
   AND date_diff('hour', h.hour, g.hour) % 168 = 0
  GROUP BY ALL
)
SELECT count(*) AS forecasts, sqrt(avg((actual - forecast) ** 2)) AS rmse, sqrt(avg((actual - last_week) ** 2)) AS baseline_rmse
FROM compared
""")

LIVE_ZONE_HOURS_SQL = over_stages("""
, live AS (
  SELECT date_trunc('hour', pickup_datetime) AS hour_start, received_at, PULocationID FROM live_trips
  WHERE trip_distance >= 0.1 AND fare_amount >= 2
    AND date_diff('second', date_trunc('second', pickup_datetime), date_trunc('second', dropoff_datetime)) >= 60
)
SELECT Zone AS pickup_zone, hour_start, count(*) FILTER (WHERE received_at <= hour_start + INTERVAL 3 HOUR) AS on_time_trips,
       count(*) FILTER (WHERE received_at > hour_start + INTERVAL 3 HOUR) AS late_trips
FROM live LEFT JOIN zones ON PULocationID = location_id
GROUP BY ALL
""")
