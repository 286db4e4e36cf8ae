"""Conform trip feeds of every layout to the unified schema and union them.

Feeds are matched by column name, never by position: an exact name wins,
then a case-insensitive match, then a known alias such as the ``tpep_``
timestamps of older yellow exports. Numbers are cast to the unified types
before the union, so the union never has to widen a type.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.schema import FLEET_COLUMNS, NAME_ALIASES, UNIFIED_FIELDS

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
            T.DecimalType)
_TIMESTAMPS = (T.TimestampNTZType, T.TimestampType)


class FeedSchemaError(ValueError):
    """A feed lacks a required column or holds a type that cannot be conformed."""


def tag_source(df: DataFrame, tag: str, column: str = "taxi_type") -> DataFrame:
    """Add a constant column naming the feed's fleet."""
    return df.withColumn(column, F.lit(tag))


def _castable(source: T.DataType, target: T.DataType) -> bool:
    if isinstance(source, T.NullType) or source == target:
        return True
    if isinstance(target, _NUMERIC):
        return isinstance(source, _NUMERIC)
    if isinstance(target, _TIMESTAMPS):
        return isinstance(source, _TIMESTAMPS)
    return False


def find_column(columns: Iterable[str], name: str) -> str | None:
    """The source column that carries canonical column ``name``, if any."""
    columns = list(columns)
    if name in columns:
        return name
    for candidate in (name,) + NAME_ALIASES.get(name, ()):
        hits = [c for c in columns if c.lower() == candidate.lower()]
        if len(hits) > 1:
            raise FeedSchemaError(f"columns {hits} differ only by case; cannot pick one for {name}")
        if hits:
            return hits[0]
    return None


def _whole(number: Column, source: str) -> Column:
    """A whole number delivered as a fraction type: NaN reads as NULL, a true fraction is an error."""
    message = F.concat(F.lit(f"column {source} should hold whole numbers, but has "), number.cast("string"))
    return F.when(number.isNotNull() & ~F.isnan(number),
                  F.when(number == F.rint(number), number).otherwise(F.raise_error(message).cast("double")))


def conform_feed(df: DataFrame, fleet: str, tag_column: str = "taxi_type",
                 renames: dict[str, str] | None = None, keep: Iterable[str] = ()) -> DataFrame:
    """Rename, cast and pad one feed to the unified columns and tag its fleet.

    ``renames`` maps extra source names to canonical names for layouts the
    built-in aliases do not know; columns in ``keep`` are passed on as they are. A column the fleet must deliver but the
    feed lacks raises ``FeedSchemaError``, as does a type that cannot be
    cast (text in a numeric column, for example). Columns the fleet does
    not deliver become typed NULLs.
    """
    if fleet not in FLEET_COLUMNS:
        raise ValueError(f"unknown fleet {fleet!r}; expected one of {sorted(FLEET_COLUMNS)}")
    if renames:
        df = df.withColumnsRenamed(renames)
    types = {f.name: f.dataType for f in df.schema.fields}
    required = set(FLEET_COLUMNS[fleet])
    out: list[Column] = []
    for name, dtype in UNIFIED_FIELDS:
        if name == tag_column:
            out.append(F.lit(fleet).alias(name))
            continue
        source = find_column(types, name)
        if source is None:
            if name in required:
                raise FeedSchemaError(f"{fleet} feed lacks required column {name}")
            out.append(F.lit(None).cast(dtype).alias(name))
            continue
        if not _castable(types[source], dtype):
            raise FeedSchemaError(
                f"{fleet} feed column {source} has type {types[source].simpleString()}, "
                f"which cannot be conformed to {dtype.simpleString()}")
        c = F.col(f"`{source}`")
        if isinstance(types[source], (T.FloatType, T.DoubleType)) and isinstance(dtype, (T.IntegerType, T.LongType)):
            c = _whole(c, source)
        out.append((c if types[source] == dtype else c.cast(dtype)).alias(name))
    return df.select(*out, *keep)


def union_sources(frames: Iterable[DataFrame]) -> DataFrame:
    """UNION ALL of conformed feeds by column name; repeats are kept."""
    frames = list(frames)
    if not frames:
        raise ValueError("no feeds to union")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
