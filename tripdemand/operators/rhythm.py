"""Zones grouped by their weekly rhythm: offices, nightlife, airports and the like.

Trips are reduced to a count per zone, weekday and hour first.  The grouping
itself works on one profile per zone, however many trips there are.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripdemand.session import materialize

HOURS = 7 * 24
ROUNDS = 300


def weekly_profiles(trips: DataFrame) -> DataFrame:
    """(zone_id, trips, profile): each pickup zone's share of pickups in every hour of the week, from Monday 0:00."""
    hour = (24 * F.weekday("pickup_ts") + F.hour("pickup_ts")).alias("hour")
    counts = trips.groupBy(F.col("pu_zone").alias("zone_id"), hour).agg(F.count("*").alias("n"))
    by_hour = F.map_from_entries(F.collect_list(F.struct("hour", "n")))
    zones = counts.where("hour is not null").groupBy("zone_id").agg(F.sum("n").alias("trips"), by_hour.alias("by_hour"))
    hours = F.sequence(F.lit(0), F.lit(HOURS - 1))
    share = F.transform(hours, lambda h: F.coalesce(F.try_element_at(F.col("by_hour"), h), F.lit(0)) / F.col("trips"))
    return zones.select("zone_id", "trips", share.alias("profile"))


def _distance(a: Column, b: Column) -> Column:
    squares = F.zip_with(a, b, lambda x, y: (x - y) * (x - y))
    return F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, s: total + s))


def group_by_rhythm(profiles: DataFrame, k: int = 5, seed: int = 1) -> DataFrame:
    """Add ``week_group`` (0 to k - 1) and ``distance`` to the group's centre to weekly profiles.

    k-means, with zones weighing by their trips, so a centre is the profile of
    all pickups of its zones.  It runs until no zone changes its group.
    """
    profiles = materialize(profiles, "profiles")
    if k < 2 or profiles.select("profile").distinct().count() < 2:
        grouped = profiles.withColumn("week_group", F.lit(0))
    else:
        vectors = profiles.withColumn("features", array_to_vector("profile"))
        # The row solver also takes fewer different profiles than k.
        means = KMeans(
            k=k, seed=seed, maxIter=ROUNDS, tol=0.0, solver="row", weightCol="trips", predictionCol="week_group"
        )
        grouped = materialize(means.fit(vectors).transform(vectors).drop("features"), "groups")
    hours = grouped.select("week_group", "trips", F.posexplode("profile").alias("hour", "share"))
    mean = F.sum(F.col("share") * F.col("trips")) / F.sum("trips")
    centres = hours.groupBy("week_group", "hour").agg(mean.alias("mean")).groupBy("week_group").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("hour", "mean"))), lambda s: s["mean"]).alias("centre")
    )
    return grouped.join(centres, "week_group").select(
        "zone_id", "trips", "week_group", _distance(F.col("profile"), F.col("centre")).alias("distance"), "profile"
    )
