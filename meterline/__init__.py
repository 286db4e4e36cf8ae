"""meterline: Spark-native analytics for city taxi trip feeds.

The library reads yellow and green trip feeds in every layout they are
delivered in, conforms them to one schema, removes anomalous trips,
derives time features, attaches pickup and drop-off zones from the zone
lookup and publishes per-zone, per-weekday and fleet reports.

Every operator is a lazy ``DataFrame -> DataFrame`` function built from
built-in Spark expressions, so Catalyst prunes columns, pushes filters
into the Parquet scans and plans partial aggregation before each shuffle.
"""

from meterline.sources.tables import TripData

__all__ = ["TripData"]
