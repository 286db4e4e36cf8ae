"""Keep an intermediate table so that later steps read it instead of computing it again,
and name helper columns so that they don't clash with a table's own."""

from __future__ import annotations

from pyspark.sql import DataFrame

from meterline.sources.scratch import new_folder


def saved(frame: DataFrame, purpose: str) -> DataFrame:
    """``frame`` written once as Parquet to a new folder under the shared
    checkpoint folder, and read back.

    Unlike a cached frame, the files outlive a lost executor, and unlike
    ``checkpoint()`` the plan behind them runs a single time.
    """
    path = new_folder(frame.sparkSession, purpose)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def unused_name(frame: DataFrame, name: str) -> str:
    """``name``, with underscores added until ``frame`` has no such column."""
    taken = {column.lower() for column in frame.columns}
    while name.lower() in taken:
        name += "_"
    return name
