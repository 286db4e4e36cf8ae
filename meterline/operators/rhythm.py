"""Groups of zones whose demand follows a similar weekly rhythm."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.functions.aggregates import row_count
from meterline.functions.time import WEEKDAYS

SLOTS = 24 * len(WEEKDAYS)


def weekly_profiles(enriched: DataFrame) -> DataFrame:
    """Per pickup zone its trips and ``profile``: the share of them in each weekday and hour, Monday first."""
    day = F.array_position(F.lit(list(WEEKDAYS)), F.col("pickup_day_of_week")) - 1
    slots = (enriched.where(F.col("pickup_zone").isNotNull())
             .groupBy("pickup_zone", (day * 24 + F.col("pickup_hour")).cast("int").alias("slot")).agg(row_count().alias("trips")))
    zones = slots.groupBy("pickup_zone").agg(F.sum("trips").alias("total_trips"), F.map_from_entries(
        F.collect_list(F.struct("slot", "trips"))).alias("on"))
    share = lambda slot: F.coalesce(F.element_at("on", slot), F.lit(0)) / F.col("total_trips")
    return zones.select("pickup_zone", "total_trips", F.transform(F.sequence(F.lit(0), F.lit(SLOTS - 1)), share).alias("profile"))


def _nearest(profiles: DataFrame, centres: list[list[float]]) -> DataFrame:
    """``profiles`` with the number of the nearest centre and its distance; ties go to the smaller number."""
    def distance(centre: list[float]) -> Column:
        squares = F.zip_with("profile", F.lit(centre), lambda a, b: (a - b) * (a - b))
        return F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, square: total + square))

    nearest = F.array_min(F.array(*[F.struct(distance(centre).alias("distance"), F.lit(i).alias("zone_group"))
                                    for i, centre in enumerate(centres)]))
    return profiles.withColumn("nearest", nearest).select(*profiles.columns, "nearest.zone_group", "nearest.distance")


def demand_groups(profiles: DataFrame, k: int = 6, seed: int = 1, most_rounds: int = 200) -> DataFrame:
    """Divide zones into ``k`` groups (or one per distinct profile, if fewer) by the distance of their profiles.

    K-means finds the groups. Their centres are then checked and moved until every
    group has a member and each centre is the plain mean of the zones nearest to it, so
    no zone is nearer to another group's centre. Only the centres reach the driver.
    ``profiles`` is read again each round and should be a written table.
    """
    k = min(k, profiles.select("profile").distinct().count())
    if not k:
        return _nearest(profiles, [[0.0] * SLOTS])
    vectors = profiles.select(array_to_vector("profile").alias("features"))
    centres = [[0.0] * SLOTS]
    if k > 1:
        centres = [list(map(float, centre)) for centre in KMeans(k=k, seed=seed, maxIter=100, tol=0.0).fit(vectors).clusterCenters()]
    for _ in range(most_rounds):
        assigned = _nearest(profiles, centres)
        means: dict[int, list[float]] = {}
        rows = (assigned.select("zone_group", F.posexplode("profile").alias("slot", "share"))
                .groupBy("zone_group", "slot").agg(F.avg("share").alias("share")).orderBy("zone_group", "slot").collect())
        for row in rows:
            means.setdefault(row["zone_group"], []).append(row["share"])
        moved = max((abs(a - b) for i, mean in means.items() for a, b in zip(mean, centres[i])), default=0.0)
        if len(means) == k and moved < 1e-12:
            return assigned
        centres = list(means.values())
        if len(centres) < k:
            # An empty group starts anew at the zone that is worst served.
            centres.append(assigned.orderBy(F.desc("distance"), "pickup_zone").first()["profile"])
    raise RuntimeError(f"the groups still change after {most_rounds} rounds")
