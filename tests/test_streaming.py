"""Streaming jobs end equal to the batch results, also across a stop and a crashed batch,
and hourly windows count every trip and tell which came behind the lateness bound."""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq

from builders import ZONES, yellow
from frames import assert_same_rows
from meterline.operators.clean import rejected
from meterline.operators.zones import ZoneLookup
from meterline.plans import catalog
from meterline.schema import LOOKUP_SCHEMA, YELLOW_FILE_SCHEMA
from meterline.sources.feeds import STANDARD_FEEDS, Feed
from meterline.sources.tables import TripData
from meterline.streaming.jobs import (StreamRun, read_enriched_output, read_hourly_zone_counts,
                                      read_quarantine_output, start_enrichment, start_hourly_zone_counts,
                                      start_rule_failure_counts, start_zone_high_fare)


def split_feeds(source: str, folder: str, parts: int = 3) -> dict[str, list[str]]:
    """Each trip table of ``source`` cut into ``parts`` files of consecutive rows."""
    pieces = {}
    for name, _, _ in STANDARD_FEEDS:
        table = pq.read_table(f"{source}/{name}.parquet")
        step = -(-table.num_rows // parts)
        files = []
        for i in range(parts):
            path = f"{folder}/pieces/{name}/part-{i}.parquet"
            os.makedirs(os.path.dirname(path), exist_ok=True)
            pq.write_table(table.slice(i * step, step), path)
            # A stream takes files by their time; small ones written in a row can share it.
            os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
            files.append(path)
        pieces[name] = files
    return pieces


def arriving_feeds(folder: str) -> list[Feed]:
    return [Feed(name, fleet, (f"{folder}/arrived/{name}",), schema) for name, fleet, schema in STANDARD_FEEDS]


def deliver(pieces: dict[str, list[str]], folder: str, index: int) -> None:
    for name, files in pieces.items():
        target = f"{folder}/arrived/{name}/part-{index}.parquet"
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(files[index], "rb") as src, open(target, "wb") as out:
            out.write(src.read())


def test_enrichment_survives_stop_and_a_crashed_batch(spark, small, scratch):
    pieces = split_feeds(small, scratch)
    feeds = arriving_feeds(scratch)
    zones = TripData.in_folder(spark, small).zones()
    run = StreamRun(f"{scratch}/enriched", f"{scratch}/checkpoint")
    quarantine = f"{scratch}/quarantine"
    deliver(pieces, scratch, 0)
    start_enrichment(spark, feeds, zones, run, quarantine, max_files_per_trigger=1).awaitTermination()
    # A crash after the last batch wrote its output but before it committed:
    # the restarted query runs that batch again.
    commits = sorted(glob.glob(f"{scratch}/checkpoint/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    os.remove(commits[-1])
    checksum = os.path.join(os.path.dirname(commits[-1]), f".{os.path.basename(commits[-1])}.crc")
    if os.path.exists(checksum):
        os.remove(checksum)
    for index in (1, 2):
        deliver(pieces, scratch, index)
    start_enrichment(spark, feeds, zones, run, quarantine, max_files_per_trigger=1).awaitTermination()
    batch = TripData.in_folder(spark, small)
    got = read_enriched_output(spark, run.output)
    want = batch.enriched()
    assert_same_rows(got.collect(), want.collect(), got.columns)
    assert_same_rows(read_quarantine_output(spark, quarantine).collect(),
                     rejected(batch.with_duration()).collect(), got.columns)


def test_live_reports_survive_a_restart(spark, small, scratch):
    pieces = split_feeds(small, scratch)
    feeds = arriving_feeds(scratch)
    zones = TripData.in_folder(spark, small).zones()
    high_fare = StreamRun(f"{scratch}/high_fare", f"{scratch}/ck_high_fare")
    failures = StreamRun(f"{scratch}/failures", f"{scratch}/ck_failures")
    for index in range(3):
        deliver(pieces, scratch, index)
        start_zone_high_fare(spark, feeds, zones, high_fare, max_files_per_trigger=1).awaitTermination()
        start_rule_failure_counts(spark, feeds, failures, max_files_per_trigger=1).awaitTermination()
    got = spark.read.parquet(high_fare.output)
    assert_same_rows(got.collect(), catalog.zone_high_fare(spark, small).collect(), got.columns)
    got = spark.read.parquet(failures.output)
    assert_same_rows(got.collect(), catalog.rule_failure_counts(spark, small).collect(), got.columns)


def in_pieces(source: str, folder: str, parts: int = 3) -> str:
    """A data folder with the tables of ``source``, each trip table in ``parts`` files."""
    split_feeds(source, folder, parts)
    for name, _, _ in STANDARD_FEEDS:
        os.rename(f"{folder}/pieces/{name}", f"{folder}/pieces/{name}.parquet")
    shutil.copyfile(f"{source}/taxi_zones.parquet", f"{folder}/pieces/taxi_zones.parquet")
    return f"{folder}/pieces"


def batches_of(monkeypatch, query, spark, root) -> tuple[list, int]:
    """The rows of a streaming query of the catalog, and how many micro-batches it took."""
    runs = []
    make = catalog._stream_run
    monkeypatch.setattr(catalog, "_stream_run", lambda *args: runs.append(make(*args)) or runs[-1])
    rows = query(spark, root).collect()
    return rows, len(glob.glob(f"{runs[0].checkpoint}/commits/[0-9]*"))


def test_small_files_share_a_batch_of_the_high_fare_report(spark, small, scratch, monkeypatch):
    rows, batches = batches_of(monkeypatch, catalog.stream_zone_high_fare, spark, in_pieces(small, scratch))
    want = catalog.zone_high_fare(spark, small)
    assert_same_rows(rows, want.collect(), want.columns)
    assert batches < 3


def test_small_files_share_a_batch_of_the_rule_failure_counts(spark, small, scratch, monkeypatch):
    rows, batches = batches_of(monkeypatch, catalog.stream_rule_failure_counts, spark, in_pieces(small, scratch))
    want = catalog.rule_failure_counts(spark, small)
    assert_same_rows(rows, want.collect(), want.columns)
    assert batches < 3


def test_small_files_share_a_batch_of_the_enriched_trips(spark, small, scratch, monkeypatch):
    rows, batches = batches_of(monkeypatch, catalog.stream_enriched_trips, spark, in_pieces(small, scratch))
    want = catalog.enriched_trips(spark, small)
    assert_same_rows(rows, want.collect(), want.columns)
    assert batches < 3


def test_hourly_windows_count_every_trip_however_the_files_are_cut(spark, small, scratch):
    pieces = split_feeds(small, scratch)
    ahead = pq.read_table(pieces["yellow_trips"][0]).slice(0, 400).to_pandas()
    ahead["pickup_datetime"] += dt.timedelta(days=60 * 365)  # clocks that are wrong on purpose
    ahead["dropoff_datetime"] += dt.timedelta(days=60 * 365)
    pq.write_table(pa.Table.from_pandas(ahead, pq.read_schema(pieces["yellow_trips"][0]), preserve_index=False),
                   f"{scratch}/pieces/yellow_trips/part-00.parquet")
    feeds = [Feed(name, fleet, (f"{scratch}/pieces/{name}",), schema) for name, fleet, schema in STANDARD_FEEDS]
    data = TripData(spark, feeds, f"{small}/taxi_zones.parquet")
    run = StreamRun(f"{scratch}/hourly", f"{scratch}/ck_hourly")
    start_hourly_zone_counts(spark, feeds, data.zones(), run, max_files_per_trigger=1).awaitTermination()
    counts = read_hourly_zone_counts(spark, run.output)
    got = {(r.window_start, r.pickup_zone): r.trips for r in counts.collect()}
    want = {}
    for row in data.enriched().select("pickup_datetime", "pickup_zone").collect():
        key = row.pickup_datetime.replace(minute=0, second=0, microsecond=0), row.pickup_zone
        want[key] = want.get(key, 0) + 1
    assert got == want
    assert counts.where("late_trips > 0").count() > 0


def test_hourly_windows_find_the_same_late_trips_in_larger_batches(spark, small, scratch, monkeypatch):
    root = in_pieces(small, scratch)
    rows, batches = batches_of(monkeypatch, catalog.stream_hourly_zone_counts, spark, root)
    data = TripData.in_folder(spark, root)
    run = StreamRun(f"{scratch}/hourly", f"{scratch}/ck_hourly")
    start_hourly_zone_counts(spark, data.feeds, data.zones(), run, max_files_per_trigger=1).awaitTermination()
    want = read_hourly_zone_counts(spark, run.output)
    assert_same_rows(rows, want.collect(), want.columns)
    assert batches < 3 and any(r.late_trips for r in rows)


def test_hourly_windows_tell_which_trips_came_late(spark, scratch):
    def at(hour, minute):
        return dt.datetime(2024, 3, 4, hour, minute)

    def trip(hour, minute, zone):
        return yellow(pickup=at(hour, minute), dropoff=at(hour, minute) + dt.timedelta(minutes=10), pu=zone)

    def arrive(rows, index):
        staged = f"{scratch}/staged/{index}"
        spark.createDataFrame([tuple(r[n] for n in YELLOW_FILE_SCHEMA.names) for r in rows],
                              YELLOW_FILE_SCHEMA).coalesce(1).write.parquet(staged)
        part = glob.glob(f"{staged}/part-*.parquet")[0]
        shutil.copyfile(part, f"{scratch}/arrived/yellow_trips/part-{index}.parquet")

    for name, _, _ in STANDARD_FEEDS:
        os.makedirs(f"{scratch}/arrived/{name}", exist_ok=True)
    feeds = arriving_feeds(scratch)
    zones = ZoneLookup.from_frame(spark.createDataFrame(ZONES, LOOKUP_SCHEMA))
    run = StreamRun(f"{scratch}/hourly", f"{scratch}/ck_hourly")
    # Made-up trips: the first file moves the newest pickup to 20:10, so with a
    # six-hour bound every pickup before 14:10 that arrives later is too late.
    arrive([trip(10, 5, 1), trip(20, 10, 2)], 0)
    start_hourly_zone_counts(spark, feeds, zones, run, max_files_per_trigger=1).awaitTermination()
    arrive([trip(9, 30, 1), trip(10, 40, 1), trip(14, 30, 1), trip(15, 20, 2)], 1)
    start_hourly_zone_counts(spark, feeds, zones, run, max_files_per_trigger=1).awaitTermination()
    got = {(r.window_start.hour, r.pickup_zone): (r.trips, r.late_trips)
           for r in read_hourly_zone_counts(spark, run.output).collect()}
    assert got == {(9, "Alpha Field"): (1, 1), (10, "Alpha Field"): (2, 1), (20, "Beta Park"): (1, 0),
                   (14, "Alpha Field"): (1, 0), (15, "Beta Park"): (1, 0)}
