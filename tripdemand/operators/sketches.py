"""Bounded-memory summaries: heavy-hitter flows, duration quantiles, distinct counts.

All three are mergeable summaries: each task summarises its own rows and
only the summaries are shuffled, so a hot zone or pair never concentrates
rows in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_flows(trips: DataFrame, phi: float = 0.001, eps: float = 0.0001) -> DataFrame:
    """Origin-destination pairs with at least a ``phi`` share of trips, in one pass.

    Every pair with true count >= phi*N appears, none below (phi - eps)*N,
    and est_count is within eps*N of the true count.  ``approx_top_k`` keeps ten
    times the 1/eps counters that this needs at least, so counts are exact while
    there are fewer pairs than that.  A NULL zone is a value of its own.
    """
    if not 0 < eps < phi <= 1:
        raise ValueError("need 0 < eps < phi <= 1")
    pair = F.struct(*[F.col(z).cast("string").alias(z) for z in ("pu_zone", "do_zone")])
    most = math.ceil(1 / (phi - eps))
    counters = min(math.ceil(10 / eps), 1_000_000)
    top = F.call_function("approx_top_k", F.to_json(pair), F.lit(most), F.lit(counters))
    found = trips.agg(top.alias("top"), F.count("*").alias("n")).select("n", F.inline("top"))
    zones = F.from_json("item", "pu_zone string, do_zone string")
    return found.where(F.col("count") >= phi * F.col("n")).select(
        zones["pu_zone"].alias("pu_zone"), zones["do_zone"].alias("do_zone"), F.col("count").alias("est_count")
    )


def duration_seconds(trips: DataFrame) -> DataFrame:
    """Trip duration (drop-off minus pickup) in seconds, fractions kept."""
    micros = F.timestamp_diff("MICROSECOND", F.col("pickup_ts"), F.col("dropoff_ts"))
    return trips.withColumn("duration", micros.cast("double") / 1e6)


def duration_quantiles(
    trips: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10000
) -> DataFrame:
    """Approximate duration quantiles per pickup zone with its exact trip count.

    ``percentile_approx`` keeps a mergeable quantile summary per task; its
    rank error is at most trips / accuracy.
    """
    d = duration_seconds(trips)
    q = F.percentile_approx("duration", list(quantiles), accuracy)
    g = d.groupBy(F.col("pu_zone").alias("zone_id")).agg(F.count("*").alias("trips"), q.alias("_q"))
    names = [f"p{round(x * 100):d}" for x in quantiles]
    return g.select("zone_id", "trips", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def distinct_trips_per_day(feed_trips: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct trip_uid per pickup date: day, est_trips."""
    return feed_trips.groupBy(F.to_date("pickup_ts").alias("day")).agg(
        F.approx_count_distinct("trip_uid", rsd).cast("long").alias("est_trips")
    )
