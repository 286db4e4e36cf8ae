"""Report sinks: single-file outputs, run-date folders and partitioned stores.

Every write goes through Spark's file committer, so a task's files become
visible only when the job commits; files of an interrupted job stay in the
hidden ``_temporary`` folder, which readers skip.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Folder names of a run date: an ISO calendar date.
DATE_FOLDER_GLOB = "[0-9][0-9][0-9][0-9]-[0-9][0-9]-[0-9][0-9]"
# Parts of a partition that can go to different writers.
WRITER_PARTS = 6
# Spark sends rows to up to 200 shuffle partitions as it reads them; for more it first holds and sorts all that a
# task reads. Large shuffle partitions are divided anyway, so a larger input needs no more of them.
SHUFFLE_PARTITIONS = 200


def iso_date(run_date: str | dt.date) -> str:
    """The run date as ``YYYY-MM-DD``; raises for anything else."""
    if isinstance(run_date, dt.datetime):
        raise ValueError("run_date must be a date, not a timestamp")
    if isinstance(run_date, dt.date):
        return run_date.isoformat()
    return dt.date.fromisoformat(str(run_date)).isoformat()


def write_single_file(df: DataFrame, path: str) -> None:
    """Replace ``path`` with a folder holding exactly one Parquet data file.

    Meant for reports (one row per zone or similar): the final exchange to
    one partition puts every row in one writing task.
    """
    df.repartition(1).write.mode("overwrite").parquet(path)


def dated_path(root: str, name: str, run_date: str | dt.date) -> str:
    return f"{root.rstrip('/')}/{name}/{iso_date(run_date)}"


def write_dated(df: DataFrame, root: str, name: str, run_date: str | dt.date) -> str:
    """Write a report as ``<root>/<name>/<run_date>/`` with one data file.

    Only that date's folder is replaced; folders of other dates are not
    touched.
    """
    path = dated_path(root, name, run_date)
    write_single_file(df, path)
    return path


def read_checked(spark: SparkSession, path: str, expected: T.StructType) -> DataFrame:
    """Read a saved report back and fail unless its columns and types are ``expected``."""
    df = spark.read.parquet(path)
    got = [(f.name, f.dataType) for f in df.schema.fields]
    want = [(f.name, f.dataType) for f in expected.fields]
    if got != want:
        raise ValueError(f"saved report {path} has schema {got}, expected {want}")
    return df


def folder_of(path_column: str = "_metadata.file_path") -> "F.Column":
    """The folder part of a file path column."""
    return F.regexp_extract(F.col(path_column), r"^(.*)/[^/]+$", 1)


def date_folders(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One row per ISO-dated folder of ``<root>/<name>``: run_date and data_files.

    Listed by Spark's binary-file source without reading file contents.
    Files whose names start with ``_`` or ``.`` are not data files.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet")
             .load(f"{root.rstrip('/')}/{name}/{DATE_FOLDER_GLOB}")
             .select(F.col("path")))
    return (files.select(F.regexp_extract("path", r"/(\d{4}-\d{2}-\d{2})/[^/]+$", 1).alias("folder"))
            .select(F.try_to_date("folder").alias("run_date")).where(F.col("run_date").isNotNull())
            .groupBy("run_date").agg(F.count(F.lit(1)).alias("data_files")))


def read_dated_history(spark: SparkSession, root: str, name: str, schema: T.StructType) -> DataFrame:
    """Every ``<root>/<name>/<ISO date>/`` folder read back into one table with ``run_date``."""
    rows = spark.read.schema(schema).parquet(f"{root.rstrip('/')}/{name}/{DATE_FOLDER_GLOB}")
    run_date = F.try_to_date(F.regexp_extract(F.col("_metadata.file_path"),
                                              r"/(\d{4}-\d{2}-\d{2})/[^/]+$", 1))
    return (rows.select(run_date.alias("run_date"), *[F.col(f.name) for f in schema.fields])
            .where(F.col("run_date").isNotNull()))


def spread_over_writers(df: DataFrame, partition_by: list[str], spread_by: str) -> DataFrame:
    """Deal rows to the tasks of a partitioned write: few files, and no task that holds a large partition alone.

    What one task reads of a part of a partition goes to a single writer, so parts are made by a hash of
    ``spread_by``, such as the pickup time: an input file sorted by time, which can hold a single day, is
    spread over them like any other.
    """
    return (df.withColumn("_part", F.pmod(F.xxhash64(spread_by), F.lit(WRITER_PARTS)))
            .hint("rebalance", SHUFFLE_PARTITIONS, *partition_by, "_part").drop("_part"))


def write_partitioned(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Write a table partitioned by ``partition_by``, replacing only the partitions written.

    No shuffle: each task writes the partitions it holds, and files are
    capped in rows so a hot partition is split over many files.
    """
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("maxRecordsPerFile", 5_000_000).partitionBy(*partition_by).parquet(path))
