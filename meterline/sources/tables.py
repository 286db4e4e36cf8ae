"""The trip data of one deployment: feeds, lookup and the derived stages."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from meterline.operators.clean import DEFAULT_RULES, Rule, keep_valid, with_duration
from meterline.operators.combine import union_sources
from meterline.operators.features import add_time_features
from meterline.operators.zones import ZoneLookup, attach_zones
from meterline.sources.feeds import Feed, feeds_by_layout, standard_feeds, table_path
from meterline.sources.lookup import read_zone_lookup


@dataclass
class TripData:
    """Feeds and zone lookup, with lazy accessors for each pipeline stage.

    Every accessor returns a new lazy DataFrame; nothing is cached, so each
    report is one Spark job that scans each feed once.
    """

    spark: SparkSession
    feeds: Sequence[Feed]
    lookup_path: str | None = None
    rules: tuple[Rule, ...] = DEFAULT_RULES
    _zones: ZoneLookup | None = field(default=None, repr=False)

    @classmethod
    def in_folder(cls, spark: SparkSession, root: str, lookup_path: str | None = None) -> "TripData":
        """The standard tables of a data folder: the three trip feeds and taxi_zones."""
        return cls(spark, standard_feeds(root), lookup_path or table_path(root, "taxi_zones"))

    @classmethod
    def from_files(cls, spark: SparkSession, patterns: dict[str, str], lookup_path: str) -> "TripData":
        """Trip files of any layouts, by one path pattern per fleet, and the zone lookup as CSV or Parquet."""
        feeds = [feed for fleet, pattern in patterns.items() for feed in feeds_by_layout(spark, pattern, fleet)]
        return cls(spark, feeds, lookup_path)

    def unified(self) -> DataFrame:
        """All feeds conformed, tagged with their fleet and unioned (repeats kept)."""
        return union_sources(feed.read_conformed(self.spark) for feed in self.feeds)

    def with_duration(self) -> DataFrame:
        return with_duration(self.unified())

    def valid(self) -> DataFrame:
        """Unified trips that pass the cleaning rules, with ``duration_sec``."""
        return keep_valid(self.with_duration(), self.rules)

    def featured(self) -> DataFrame:
        """Valid trips with pickup hour, weekday and minutes."""
        return add_time_features(self.valid())

    def lookup(self) -> DataFrame:
        if self.lookup_path is None:
            raise ValueError("no zone lookup configured")
        return read_zone_lookup(self.spark, self.lookup_path)

    def zones(self) -> ZoneLookup:
        if self._zones is None:
            self._zones = ZoneLookup.from_frame(self.lookup())
        return self._zones

    def enriched(self) -> DataFrame:
        """Featured trips with pickup and drop-off zone names."""
        return attach_zones(self.featured(), self.zones())
