"""Trip feeds: where each feed's files are and which fleet it delivers."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from meterline.operators.combine import conform_feed
from meterline.schema import GREEN_FILE_SCHEMA, YELLOW_FILE_SCHEMA, YELLOW_LEGACY_FILE_SCHEMA


@dataclass(frozen=True)
class Feed:
    """One group of like Parquet files: a name, its fleet and its paths.

    Files whose column types differ must be separate feeds: each feed is
    read with its own footer schema and conformed before the union.
    ``file_schema`` is the declared layout, needed when the feed is read as
    a file stream.
    """

    name: str
    fleet: str
    paths: tuple[str, ...]
    file_schema: T.StructType | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """The feed's rows as stored (no renames or casts)."""
        return spark.read.parquet(*self.paths)

    def read_conformed(self, spark: SparkSession) -> DataFrame:
        return conform_feed(self.read(spark), self.fleet)


# File layouts of the standard trip tables: (table name, fleet, declared schema).
STANDARD_FEEDS: tuple[tuple[str, str, T.StructType], ...] = (
    ("yellow_trips", "yellow", YELLOW_FILE_SCHEMA),
    ("yellow_trips_legacy", "yellow", YELLOW_LEGACY_FILE_SCHEMA),
    ("green_trips", "green", GREEN_FILE_SCHEMA),
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def standard_feeds(root: str) -> list[Feed]:
    """The three trip tables of a data folder as feeds."""
    return [Feed(name, fleet, (table_path(root, name),), schema)
            for name, fleet, schema in STANDARD_FEEDS]


def feeds_by_layout(spark: SparkSession, pattern: str, fleet: str, readers: int = 16) -> list[Feed]:
    """The Parquet files that ``pattern`` names, sorted into one feed per layout.

    A year of monthly files can change layout in any month. Files whose columns
    have the same names and types, in whatever order, form a feed. Only their
    footers are read, ``readers`` at a time.
    """
    listed = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(pattern)
    paths = sorted(row["path"] for row in listed.select("path").collect())

    def layout(path: str) -> tuple[tuple[str, str], ...]:
        return tuple(sorted((f.name, f.dataType.simpleString()) for f in spark.read.parquet(path).schema))

    groups: dict[tuple[tuple[str, str], ...], list[str]] = defaultdict(list)
    with ThreadPoolExecutor(readers) as pool:
        for path, found in zip(paths, pool.map(layout, paths)):
            groups[found].append(path)
    return [Feed(f"{fleet}-{number}", fleet, tuple(own)) for number, own in enumerate(groups.values(), 1)]


def read_parquet(spark: SparkSession, paths: Sequence[str], schema: T.StructType | None = None) -> DataFrame:
    """Read every Parquet file under ``paths`` (globs allowed) as one table."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(*paths)
