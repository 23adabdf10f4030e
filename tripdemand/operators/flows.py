"""Origin-destination flows: counts, the busiest drawable flows, bundling, layers.

Trips are reduced to one row per directed zone pair first; the pair table is
bounded by zones squared, however many trips there are.  Centroids, widths
and bundling all work on that small table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripdemand.functions.geometry import POINT, centroid, line
from tripdemand.functions.numeric import normalize


def od_counts(trips: DataFrame) -> DataFrame:
    """Trips per directed (pu_zone, do_zone) pair, self-loops included."""
    return trips.groupBy("pu_zone", "do_zone").agg(F.count("*").alias("trip_count"))


def pickup_centroids(od: DataFrame, polygons: DataFrame) -> DataFrame:
    """Centroids of the zones that occur as a pickup zone and have a polygon.

    Flows into a zone that is never an origin find no centroid and drop out.
    Columns: zone_id, centroid (struct x, y).
    """
    origins = od.select(F.col("pu_zone").alias("zone_id")).distinct()
    geo = origins.join(polygons, "zone_id", "inner").where(F.col("geometry").isNotNull())
    return geo.select("zone_id", centroid("geometry").alias("centroid")).where(
        F.col("centroid").isNotNull()
    )


def top_flows(
    od: DataFrame, centroids: DataFrame, min_trips: int = 30000, top_n: int | None = 200
) -> DataFrame:
    """The busiest drawable flows with their centroids and line widths.

    Keeps pairs with at least ``min_trips`` trips that are not self-loops and
    have centroids at both ends, then the ``top_n`` largest (ties by pu_zone,
    do_zone as text; None keeps all).  linewidth scales trip_count over the
    kept rows to [0.5, 5], or is 1.0 when they are all equal.
    """
    pu = centroids.select(F.col("zone_id").alias("pu_zone"), F.col("centroid").alias("pu_centroid"))
    do = centroids.select(F.col("zone_id").alias("do_zone"), F.col("centroid").alias("do_centroid"))
    f = (
        od.where((F.col("trip_count") >= min_trips) & (F.col("pu_zone") != F.col("do_zone")))
        .join(pu, "pu_zone", "inner")
        .join(do, "do_zone", "inner")
    )
    if top_n is not None:
        f = f.orderBy(F.desc("trip_count"), "pu_zone", "do_zone").limit(int(top_n))
    lo, hi = _range(f, "trip_count", bounded=top_n is not None)
    width = F.when(
        hi > lo, F.lit(0.5) + F.lit(4.5) * (F.col("trip_count") - lo).cast("double") / (hi - lo)
    ).otherwise(F.lit(1.0))
    return f.select(
        "pu_zone",
        "do_zone",
        "trip_count",
        width.alias("linewidth"),
        F.col("pu_centroid.x").alias("pu_x"),
        F.col("pu_centroid.y").alias("pu_y"),
        F.col("do_centroid.x").alias("do_x"),
        F.col("do_centroid.y").alias("do_y"),
    )


def _range(df: DataFrame, col: str, bounded: bool) -> tuple[Column, Column]:
    """Smallest and largest value of ``col`` over all rows of ``df``.

    For a result bounded by a top-N a window over the whole result is
    cheapest (at most N rows meet in one task); otherwise two scalar
    subqueries aggregate it in parallel.
    """
    if bounded:
        w = Window.partitionBy()
        return F.min(col).over(w), F.max(col).over(w)
    return df.agg(F.min(col)).scalar(), df.agg(F.max(col)).scalar()


def bundle_flows(flows: DataFrame, digits: int = 4) -> DataFrame:
    """Merge flows whose endpoints coincide after rounding to ``digits`` decimals.

    Rounding is half away from zero.  A bundle sums trip counts, averages
    widths and keeps the unrounded centroids of its first member (highest
    trip_count, then pu_zone, do_zone).  geometry is the member's line.
    """
    order = F.struct(-F.col("trip_count"), F.col("pu_zone"), F.col("do_zone"))
    ends = F.struct(
        F.struct(F.col("pu_x").alias("x"), F.col("pu_y").alias("y")).alias("pu"),
        F.struct(F.col("do_x").alias("x"), F.col("do_y").alias("y")).alias("do"),
    )
    keyed = flows.select(
        *[F.round(c, digits).alias(c) for c in ("pu_x", "pu_y", "do_x", "do_y")],
        "trip_count",
        "linewidth",
        order.alias("o"),
        ends.alias("e"),
    )
    b = keyed.groupBy("pu_x", "pu_y", "do_x", "do_y").agg(
        F.sum("trip_count").cast("long").alias("trip_count"),
        F.avg("linewidth").alias("linewidth"),
        F.min_by("e", "o").alias("first"),
    )
    return b.select(
        "pu_x",
        "pu_y",
        "do_x",
        "do_y",
        "trip_count",
        "linewidth",
        F.col("first.pu").cast(POINT).alias("pu_centroid"),
        F.col("first.do").cast(POINT).alias("do_centroid"),
        line(F.col("first.pu"), F.col("first.do")).alias("geometry"),
    )


def flow_layer(bundled: DataFrame, bounded: bool = True) -> DataFrame:
    """Bundled flows as a layer: line, width and a 0-1 intensity by trip count.

    ``bounded`` says the bundles come from a top-N, so their range is taken
    with a window over at most N rows.
    """
    lo, hi = _range(bundled, "trip_count", bounded)
    return bundled.select(
        "pu_x",
        "pu_y",
        "do_x",
        "do_y",
        F.col("geometry").alias("line"),
        "trip_count",
        "linewidth",
        normalize(F.col("trip_count").cast("double"), lo.cast("double"), hi.cast("double")).alias(
            "intensity"
        ),
    )


def flow_changes(old: DataFrame, new: DataFrame, top_old: DataFrame, top_new: DataFrame) -> DataFrame:
    """The top flows of two sets of trips with their counts and shares in both, and a line.

    ``old`` and ``new`` count all pairs of their set (see ``od_counts``), and
    ``top_old`` and ``top_new`` are their ``top_flows``.  A share is a pair's part
    of all trips in its set, 0 in an empty set.
    """
    ends = ("pu_x", "pu_y", "do_x", "do_y")
    tops = top_old.unionByName(top_new).groupBy("pu_zone", "do_zone").agg(*[F.max(c).alias(c) for c in ends])
    for name, od in (("old", old), ("new", new)):
        counts = od.select("pu_zone", "do_zone", F.col("trip_count").alias(f"trips_{name}"))
        tops = tops.join(counts, ["pu_zone", "do_zone"], "left").withColumn(
            f"trips_{name}", F.coalesce(f"trips_{name}", F.lit(0)).cast("long")
        )
        share = F.try_divide(f"trips_{name}", od.agg(F.sum("trip_count")).scalar())
        tops = tops.withColumn(f"share_{name}", F.coalesce(share, F.lit(0.0)))
    pu, do = (F.struct(F.col(f"{end}_x").alias("x"), F.col(f"{end}_y").alias("y")) for end in ("pu", "do"))
    return tops.select(
        "pu_zone",
        "do_zone",
        "trips_old",
        "trips_new",
        "share_old",
        "share_new",
        (F.col("share_new") - F.col("share_old")).alias("change"),
        line(pu, do).alias("line"),
    )
