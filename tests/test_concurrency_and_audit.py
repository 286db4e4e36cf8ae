"""Overlapping, close, overpriced trips and zone groups against brute force over small invented trips."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from statistics import median

import pytest

from meterline.operators import audit, rhythm

DAY = dt.datetime(2024, 3, 4)


def _trips(seed, count=250):
    """Trips crowded around midnights and hour ends, with equal times and repeated records."""
    draw, rows = random.Random(seed), []
    for number in range(count):
        start = DAY + dt.timedelta(days=draw.randrange(3), hours=draw.choice([0, 0, 5, 23]),
                                   seconds=draw.choice([0, 1, 299, 300, 301, 3599, draw.randrange(3600)]), microseconds=draw.choice([0, 0, 1, 500_000]))
        end = start + dt.timedelta(seconds=draw.choice([60, 61, 3600, 7200, 80_000, 90_000]))
        rows.append((draw.choice(["yellow", "green"]), number, start, end, draw.choice([1, 2, None]), draw.choice([1, 2, 3]),
                     draw.choice([1, 2, None]), float(draw.choice([3, 4, 5, 50, "nan"])), 1.0, int((end - start).total_seconds())))
    return rows + rows[:10]


SCHEMA = ("taxi_type string, VendorID int, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, PULocationID int, "
          "DOLocationID int, RatecodeID bigint, fare_amount double, trip_distance double, duration_sec bigint")


@pytest.mark.parametrize("most", [0, 1000])
def test_overpriced_trips_with_and_without_broadcast(spark, most):
    rows = _trips(4)
    peers = {}
    for row in rows:
        if row[4] and row[5] and row[7] == row[7]:
            peers.setdefault(row[4:7], []).append(row[7])
    expected = Counter((row[1], row[7], median(peers[row[4:7]])) for row in rows
                       if row[4:7] in peers and row[7] > 3 * median(peers[row[4:7]]) + 0.001)
    found = audit.overpriced_trips(spark.createDataFrame(rows, SCHEMA), max_broadcast_rows=most)
    assert Counter((row["VendorID"], row["fare_amount"], row["typical_fare"]) for row in found.collect()) == expected
    assert expected


@pytest.mark.parametrize("zones, k", [(40, 6), (5, 6), (1, 3), (0, 3)])
def test_zone_groups_are_stable_and_full(spark, zones, k):
    draw = random.Random(zones)
    rows = []
    for zone in range(zones):
        weights = [draw.random() * (slot % (2 + zone % 5) == 0) for slot in range(rhythm.SLOTS)]
        profile = [weight / sum(weights) for weight in weights]
        rows += [(f"zone {zone}", 5, profile), (f"twin {zone}", 7, profile)]
    profiles = spark.createDataFrame(rows, "pickup_zone string, total_trips bigint, profile array<double>")
    found = rhythm.demand_groups(profiles, k).collect()
    assert len(found) == len(rows)
    groups = {row["pickup_zone"]: row["zone_group"] for row in found}
    members = {}
    for row in found:
        members.setdefault(row["zone_group"], []).append(row["profile"])
    assert set(members) == set(range(min(zones, k)))
    centres = {group: [sum(slot) / len(own) for slot in zip(*own)] for group, own in members.items()}
    for row in found:
        distances = {group: sum((a - b) ** 2 for a, b in zip(row["profile"], centre)) ** 0.5 for group, centre in centres.items()}
        assert abs(row["distance"] - distances[row["zone_group"]]) < 1e-9 and row["distance"] <= min(distances.values()) + 1e-6
        assert groups[row["pickup_zone"].replace("twin", "zone")] == row["zone_group"]
