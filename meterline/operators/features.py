"""Time features of a trip: pickup hour, weekday and duration in minutes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.functions.time import hour_of_day, weekday_abbrev


def add_time_features(trips: DataFrame, start: str = "pickup_datetime",
                      seconds: str = "duration_sec") -> DataFrame:
    """Append ``pickup_hour``, ``pickup_day_of_week`` and ``duration_min``.

    One projection, so whole-stage code generation fuses it with the scan.
    """
    return trips.withColumns({
        "pickup_hour": hour_of_day(start),
        "pickup_day_of_week": weekday_abbrev(start),
        "duration_min": F.col(seconds) / F.lit(60.0),
    })
