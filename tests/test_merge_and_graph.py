"""The merge stores and PageRank against brute-force versions."""

from __future__ import annotations

import math

import numpy as np
import pytest

from builders import green, trip_data, yellow
from frames import assert_same_rows
from meterline.operators import graph, reports
from meterline.sources.daily_store import DailyTripStore, ZoneSummaryStore
from meterline.sources.tables import TripData


def test_merge_equals_daily_trips_over_all_batches(spark, small, scratch):
    data = TripData.in_folder(spark, small)
    feeds = data.feeds
    store = DailyTripStore(spark, scratch)
    parts = [TripData(spark, [f], data.lookup_path).valid() for f in feeds]
    assert store.merge(parts[0], "a")
    assert store.merge(parts[1], "b")
    assert not store.merge(parts[1], "b")
    assert store.merge(parts[2], "c")
    expected = reports.daily_trips(data.valid()).collect()
    got = store.table().collect()
    assert_same_rows(got, expected, store.table().columns)
    assert sorted(r.batch_id for r in store.batches().collect()) == ["a", "b", "c"]


def brute_force_rank(edges, damping=0.85):
    nodes = sorted({u for u, _, _ in edges} | {v for _, v, _ in edges})
    index = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out = np.zeros(n)
    m = np.zeros((n, n))
    for u, v, w in edges:
        m[index[v], index[u]] += w
        out[index[u]] += w
    dangling = out == 0
    m[:, ~dangling] /= out[~dangling]
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        new = (1 - damping) / n + damping * (m @ r + r[dangling].sum() / n)
        if np.abs(new - r).sum() < 1e-15:
            break
        r = new
    return dict(zip(nodes, new))


def test_page_rank_matches_power_iteration_with_dangling_nodes(spark):
    edges = [(1, 2, 3), (2, 3, 1), (3, 1, 2), (3, 3, 5), (1, 4, 1), (5, 1, 2)]
    frame = spark.createDataFrame(edges, "src int, dst int, weight bigint")
    got = {r.location_id: r.rank for r in graph.page_rank(frame).collect()}
    want = brute_force_rank(edges)
    assert got.keys() == want.keys()
    for k in want:
        assert math.isclose(got[k], want[k], rel_tol=1e-7)
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-9)


def test_page_rank_on_trip_flows(spark, small):
    edges_frame = graph.flow_edges(TripData.in_folder(spark, small).valid())
    edges = [(r.src, r.dst, r.weight) for r in edges_frame.collect()]
    got = {r.location_id: r.rank for r in graph.page_rank(edges_frame).collect()}
    want = brute_force_rank(edges)
    assert got.keys() == want.keys()
    assert max(abs(got[k] - want[k]) for k in want) < 1e-9


def test_zone_summary_store_merges_late_batches_once(spark, scratch):
    # Made-up trips: the late batch adds to a zone and weekday already stored and brings a new zone.
    first = [yellow(pu=1, total=40.0), yellow(pu=2, tip=0.5), green(pu=1, distance=7.5)]
    late = [yellow(pu=1, tip=5.0), green(pu=3, total=10.0)]
    all_rows = trip_data(spark, f"{scratch}/all", yellow_rows=first[:2] + late[:1], green_rows=[first[2], late[1]])
    store = ZoneSummaryStore(spark, f"{scratch}/store")
    assert store.merge(trip_data(spark, f"{scratch}/first", yellow_rows=first[:2], green_rows=first[2:]).enriched(), "a")
    late_batch = trip_data(spark, f"{scratch}/late", yellow_rows=late[:1], green_rows=late[1:]).enriched()
    assert store.merge(late_batch, "b")
    assert not store.merge(late_batch, "b")
    want = reports.zone_summary(all_rows.enriched())
    assert_same_rows(store.table().collect(), want.collect(), want.columns)
    weekday = reports.zone_weekday_summary(all_rows.enriched())
    assert_same_rows(store.weekday_table().collect(), weekday.collect(), weekday.columns)


def test_page_rank_says_when_it_does_not_converge(spark):
    frame = spark.createDataFrame([(1, 2, 3), (2, 3, 1), (3, 1, 2), (3, 2, 5)], "src int, dst int, weight bigint")
    with pytest.raises(RuntimeError, match="after 3 iterations"):
        graph.page_rank(frame, max_iterations=3)
