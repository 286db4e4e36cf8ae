"""Read the zone lookup with every column as text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.schema import LOOKUP_COLUMNS


def read_zone_lookup(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Read the lookup from CSV (with a header row) or Parquet.

    CSV columns are found by their header names, in any order, and stay text,
    so an id like `` 12`` or ``LOC-x`` survives as written. Parquet columns are
    cast to text. The four lookup columns must be present; others are ignored.
    """
    fmt = fmt or ("csv" if path.lower().endswith(".csv") else "parquet")
    if fmt == "csv":
        # With a NULL mark that no text holds, an empty field is NULL and a quoted empty one stays text.
        df = spark.read.csv(path, header=True, inferSchema=False, multiLine=True, escape='"', nullValue="\x00")
    else:
        df = spark.read.parquet(path)
    missing = [c for c in LOOKUP_COLUMNS if c not in df.columns]
    if missing:
        raise ValueError(f"zone lookup {path} lacks columns {missing}")
    return df.select([F.col(c).cast("string").alias(c) for c in LOOKUP_COLUMNS])
