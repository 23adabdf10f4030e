"""Finding the zone that holds a point: trips with coordinates instead of zone ids.

A point lies in a polygon if a ray from it to the east crosses the polygon's
edges an odd number of times.  Only edges that reach the point's latitude can
be crossed, so the map is cut into flat bands of latitude, each with the edges
that reach it.  A point then joins one band and looks at a handful of edges,
and no point is compared with a whole map.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripdemand.session import bounded_broadcast, materialize

BANDS = 2000


def _edges(zones: DataFrame) -> DataFrame:
    """One row per edge of each drawable feature's parts; rings may be closed or not."""
    parts = zones.where(F.col("zone_id").isNotNull() & F.col("geometry").isNotNull()).select(
        "feature_no", "zone_id", F.posexplode("geometry").alias("part_no", "rings")
    )

    def pairs(ring: Column) -> Column:
        following = F.concat(F.slice(ring, 2, F.size(ring)), F.slice(ring, 1, 1))
        return F.zip_with(
            ring, following, lambda p, q: F.struct(p[0].alias("x0"), p[1].alias("y0"), q[0].alias("x1"), q[1].alias("y1"))
        )

    edges = parts.select("feature_no", "zone_id", "part_no", F.explode(F.flatten(F.transform("rings", pairs))).alias("edge"))
    return edges.where("edge.y0 <> edge.y1")  # a level edge is never crossed


def zone_bands(zones: DataFrame, count: int = BANDS) -> tuple[DataFrame, float]:
    """The map in bands of latitude, and the height of a band.

    Columns: band, parts.  ``parts`` has the polygon parts that reach the band,
    those of the highest feature_no first, each with its edges there.
    """
    edges = _edges(zones)
    low, high = F.least("edge.y0", "edge.y1"), F.greatest("edge.y0", "edge.y1")
    height = (edges.agg(F.max(high) - F.min(low)).first()[0] or 1.0) / count
    reached = F.explode(F.sequence(F.floor(low / height), F.floor(high / height))).alias("band")
    parts = edges.select("*", reached).groupBy("band", "feature_no", "part_no", "zone_id").agg(
        F.min(F.least("edge.x0", "edge.x1")).alias("west"),
        F.max(F.greatest("edge.x0", "edge.x1")).alias("east"),
        F.collect_list("edge").alias("edges"),
    )
    part = F.struct("feature_no", "part_no", "zone_id", "west", "east", "edges")
    listed = F.sort_array(F.collect_list(part), asc=False)
    return parts.groupBy("band").agg(listed.alias("parts")), height


def _holder(parts: Column, x: Column, y: Column) -> Column:
    def crossed(edge: Column) -> Column:
        at = edge["x0"] + (edge["x1"] - edge["x0"]) * (y - edge["y0"]) / (edge["y1"] - edge["y0"])
        return ((edge["y0"] > y) != (edge["y1"] > y)) & (x < at)

    def holds(part: Column) -> Column:
        return (part["west"] <= x) & (x < part["east"]) & (F.size(F.filter(part["edges"], crossed)) % 2 == 1)

    holders = F.filter(parts, holds)
    return F.get(holders, F.lit(0))["zone_id"]


def locate_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """(pickup_ts, dropoff_ts, pu_zone, do_zone) of trips that carry coordinates; one row per trip.

    ``trips`` has pickup_datetime, dropoff_datetime and a longitude and latitude
    for either end.  Where features overlap, the highest feature_no wins.  A
    point without a number, or that no feature holds, has no zone.
    """
    bands, height = zone_bands(zones)
    bands = bounded_broadcast(materialize(bands, "zone-bands"))
    for end, zone in (("pickup", "pu_zone"), ("dropoff", "do_zone")):
        x, y = F.col(f"{end}_longitude"), F.col(f"{end}_latitude")
        band = F.when(~F.isnan(x) & ~F.isnan(y), F.floor(y / height)).alias("band")
        trips = trips.select("*", band).join(bands, "band", "left")
        trips = trips.withColumn(zone, _holder(F.col("parts"), x, y)).drop("band", "parts")
    return trips.select(
        F.col("pickup_datetime").alias("pickup_ts"), F.col("dropoff_datetime").alias("dropoff_ts"), "pu_zone", "do_zone"
    )
