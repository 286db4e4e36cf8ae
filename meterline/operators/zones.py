"""Attach zone attributes from the lookup to trips.

The lookup's ``LocationID`` is text. A row matches the trip id it reads as
once the spaces around it are removed; ids that read as no integer match
nothing. Lookup ids are not unique: an id listed k times yields a matching
trip k times, per role, exactly like a plain left join.

The index is broadcast only after its row count has been checked against
``max_broadcast_rows``; a larger lookup falls back to a shuffled join, which
adaptive execution splits when one zone is hot.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.functions.ids import location_id

# Largest lookup, in rows, that is shipped to every executor.
DEFAULT_MAX_BROADCAST_ROWS = 2_000_000


@dataclass
class ZoneLookup:
    """Parsed zone lookup: one row per lookup row with a readable id."""

    index: DataFrame
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS
    _rows: int | None = field(default=None, repr=False)

    @classmethod
    def from_frame(cls, lookup: DataFrame,
                   max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> "ZoneLookup":
        index = lookup.select(
            location_id("LocationID").alias("location_id"),
            *[F.col(c) for c in lookup.columns if c != "LocationID"],
        ).where(F.col("location_id").isNotNull())
        return cls(index, max_broadcast_rows)

    @property
    def rows(self) -> int:
        if self._rows is None:
            self._rows = self.index.count()
        return self._rows

    def broadcastable(self) -> bool:
        return self.rows <= self.max_broadcast_rows

    def side(self, frame: DataFrame) -> DataFrame:
        """``frame`` (a projection of the index) hinted for broadcast when small."""
        return F.broadcast(frame) if self.broadcastable() else frame

    def role(self, value: str, key_as: str, value_as: str) -> DataFrame:
        """The index narrowed to key and one attribute, renamed for a role."""
        return self.index.select(F.col("location_id").alias(key_as), F.col(value).alias(value_as))

    def ids(self, key_as: str = "location_id") -> DataFrame:
        """Distinct readable ids, for semi and anti joins."""
        return self.index.select(F.col("location_id").alias(key_as)).distinct()


def attach(trips: DataFrame, zones: ZoneLookup, id_column: str, value: str, as_name: str) -> DataFrame:
    """Left-join one lookup attribute on ``id_column``; unmatched ids give NULL."""
    key = f"__{as_name}_key"
    side = zones.side(zones.role(value, key, as_name))
    return trips.join(side, F.col(id_column) == F.col(key), "left").drop(key)


def attach_zones(trips: DataFrame, zones: ZoneLookup, value: str = "Zone",
                 pickup_as: str = "pickup_zone", dropoff_as: str = "dropoff_zone") -> DataFrame:
    """Attach the pickup and the drop-off role of one lookup attribute."""
    trips = attach(trips, zones, "PULocationID", value, pickup_as)
    return attach(trips, zones, "DOLocationID", value, dropoff_as)


def semi_match(trips: DataFrame, zones: ZoneLookup, id_column: str, where=None) -> DataFrame:
    """Trips whose ``id_column`` matches a lookup row (optionally one meeting ``where``)."""
    index = zones.index if where is None else zones.index.where(where)
    ids = index.select(F.col("location_id").alias("__match_key")).distinct()
    return trips.join(zones.side(ids), F.col(id_column) == F.col("__match_key"), "left_semi")


def anti_match(frame: DataFrame, zones: ZoneLookup, id_column: str) -> DataFrame:
    """Rows whose ``id_column`` matches no lookup row."""
    ids = zones.ids("__match_key")
    return frame.join(zones.side(ids), F.col(id_column) == F.col("__match_key"), "left_anti")
