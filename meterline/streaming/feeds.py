"""Trip feeds read as file streams.

A file stream cannot infer a schema, so each feed is read with its
declared file layout and conformed exactly as in batch. New files in a
feed's folder become new micro-batches; the stream's checkpoint records
which files were taken, so a restart neither skips nor repeats one.

Every micro-batch has a fixed cost (its plan, its logs, a state file per
shuffle partition), so a batch takes up to ``BATCH_BYTES`` of each feed
unless the caller sets a number of files. The number of batches then follows
the amount of data and not the number of files it came in.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.operators.combine import conform_feed, union_sources
from meterline.sources.feeds import Feed


# What one micro-batch takes of each feed, at most: many small files or a few large ones.
BATCH_BYTES = 1 << 30


def stream_glob(path: str) -> str:
    """``path`` as a one-name glob, which a file stream accepts for a file or a folder."""
    head, _, name = path.rstrip("/").rpartition("/")
    return f"{head}/{{{name}}}" if name and "{" not in name else path


def read_feed_stream(spark: SparkSession, feed: Feed, max_files_per_trigger: int | None = None,
                     with_file: bool = False) -> DataFrame:
    """One feed as a conformed stream of trips, on request with the ``file`` each came in: feed, time and path."""
    if feed.file_schema is None:
        raise ValueError(f"feed {feed.name} needs a declared file schema to be streamed")
    reader = spark.readStream.schema(feed.file_schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    frames = [reader.parquet(stream_glob(p)) for p in feed.paths]
    if not with_file:
        return conform_feed(union_sources(frames), feed.fleet)
    file = F.struct(F.lit(feed.name).alias("feed"), F.col("_metadata.file_modification_time").alias("time"),
                    F.col("_metadata.file_path").alias("path"))
    return conform_feed(union_sources(f.select("*", file.alias("file")) for f in frames), feed.fleet, keep=["file"])


def unified_stream(spark: SparkSession, feeds: Sequence[Feed],
                   max_files_per_trigger: int | None = None, with_file: bool = False) -> DataFrame:
    """All feeds as one stream of unified trips."""
    return union_sources(read_feed_stream(spark, f, max_files_per_trigger, with_file) for f in feeds)
