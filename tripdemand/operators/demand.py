"""Descriptive demand: hourly and weekly profiles, per-zone totals and daily averages.

Every job aggregates the trips first and attaches zone polygons afterwards,
so no polygon is ever carried through a trip-level shuffle.  Aggregations on
zone ids are two-phase (partial per task, final after the shuffle), which
absorbs hot zones: a zone with a third of all trips still ships one partial
count per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripdemand.functions.calendar import calendar_columns, day_name, weekday
from tripdemand.functions.numeric import normalize
from tripdemand.operators.features import PERIOD_START
from tripdemand.sources.trips import side_columns

METRICS = ("average", "total")


def hourly_demand(trips: DataFrame) -> DataFrame:
    """Pickups per (date, hour) with the date's weekday (Monday = 0).

    Columns: date, day, hour, rides.  Trips without a pickup time are left out.
    """
    t = trips.where(F.col("pickup_ts").isNotNull()).select(
        F.to_date("pickup_ts").alias("date"), F.hour("pickup_ts").cast("int").alias("hour")
    )
    return (
        t.groupBy("date", "hour")
        .agg(F.count("*").alias("rides"))
        .select("date", weekday("date").alias("day"), "hour", "rides")
    )


def weekly_profile(hourly: DataFrame) -> DataFrame:
    """Mean rides per (weekday, hour) over the (date, hour) cells that had rides.

    Columns: Day, Hour, Demand.
    """
    return hourly.groupBy(F.col("day").alias("Day"), F.col("hour").alias("Hour")).agg(
        F.avg("rides").cast("double").alias("Demand")
    )


def weekly_matrix(profile: DataFrame) -> DataFrame:
    """Weekday rows by 24 hour columns ('0' to '23'), named by weekday value.

    Every hour column exists and is NULL for a cell the profile lacks.
    """
    wide = profile.groupBy("Day").pivot("Hour", list(range(24))).agg(F.first("Demand"))
    return wide.select(
        day_name(F.col("Day")).alias("day_name"),
        *[F.col(f"`{h}`").cast("double").alias(str(h)) for h in range(24)],
    )


def against_usual(hours: DataFrame, hourly: DataFrame) -> DataFrame:
    """Trips per zone and hour next to what is usual there at that time of the week.

    ``hours`` holds zone_id, window_start and trips; ``hourly`` the past
    pickups (zone_id, date, hour, rides).  ``usual`` is the mean over past
    dates of the same weekday that had a pickup in that hour, NULL without
    one; ``ratio`` is trips / usual.
    """
    usual = hourly.groupBy("zone_id", weekday("date").alias("_day"), F.col("hour").alias("_hour")).agg(
        F.avg("rides").alias("usual")
    )
    keyed = hours.withColumns({"_day": weekday("window_start"), "_hour": F.hour("window_start")})
    both = keyed.join(usual, ["zone_id", "_day", "_hour"], "left")
    return both.select("zone_id", "window_start", "trips", "usual", (F.col("trips") / F.col("usual")).alias("ratio"))


def zone_balance(trips: DataFrame) -> DataFrame:
    """Drop-offs against pickups per zone, weekday (Monday = 0) and hour.

    Each end of a trip counts once, in its own zone and at its own time.
    Columns: zone_id, day, hour, pickups, dropoffs, net (dropoffs - pickups).
    Each side is counted by itself, so only zones x 168 rows are combined.
    """
    keys, sides = ["zone_id", "day", "hour"], []
    for side in ("pickup", "dropoff"):
        ts, zone = side_columns(side)
        at = trips.select(F.col(zone).alias("zone_id"), weekday(ts).alias("day"), F.hour(ts).alias("hour"))
        n = at.groupBy(*keys).agg(F.count("*").alias("n"))
        sides.append(n.select(*keys, *[(F.col("n") * int(s == side)).alias(f"{s}s") for s in ("pickup", "dropoff")]))
    both = sides[0].union(sides[1]).groupBy(*keys).agg(F.sum("pickups").alias("pickups"), F.sum("dropoffs").alias("dropoffs"))
    return both.withColumn("net", F.col("dropoffs") - F.col("pickups"))


def observed_days(trips: DataFrame) -> DataFrame:
    """One row: the exact number of distinct pickup dates (``days``)."""
    return trips.where(F.col("pickup_ts").isNotNull()).agg(
        F.count_distinct(F.to_date("pickup_ts")).alias("days")
    )


def calendar_features(trips: DataFrame) -> DataFrame:
    """Calendar parts of every distinct pickup date: weekday, name, month, weekend flag."""
    days = trips.where(F.col("pickup_ts").isNotNull()).select(F.to_date("pickup_ts").alias("day"))
    cal = calendar_columns("day")
    return (
        days.distinct()
        .withColumns(cal)
        .select("day", "dayofweek", day_name(F.col("dayofweek")).alias("day_name"), "month", "is_weekend")
    )


def zone_total(trips: DataFrame, side: str) -> DataFrame:
    """Trips per zone on one side: zone_id, n."""
    _, zone = side_columns(side)
    return trips.groupBy(F.col(zone).alias("zone_id")).agg(F.count("*").alias("n"))


def zone_demand(
    trips: DataFrame, polygons: DataFrame, side: str, metric: str = "average"
) -> DataFrame:
    """Demand per zone on one side, with the zone polygon, for a zone map.

    ``metric='total'`` counts trips; ``metric='average'`` divides that count by
    the number of distinct pickup dates over all trips (one global figure,
    also for drop-offs).  ``polygons`` is a zone dimension (zone_id, geometry);
    callers hint it for broadcast after checking its size.  Zones with no trips do not appear; zones without a
    polygon stay with a NULL geometry.  Columns: zone_id, geometry and
    ``pickup_count`` or ``dropoff_count``.
    """
    if metric not in METRICS:
        raise ValueError(f"metric must be one of {METRICS}, not {metric!r}")
    out_col = f"{side}_count"
    counts = zone_total(trips, side)
    if metric == "average":
        days = observed_days(trips).scalar()
        value = F.try_divide(F.col("n").cast("double"), days).alias(out_col)
    else:
        value = F.col("n").alias(out_col)
    with_geom = counts.join(polygons, "zone_id", "left")
    return with_geom.select("zone_id", "geometry", value)


def zone_demand_layer(demand: DataFrame, value_col: str) -> DataFrame:
    """Map layer of the mapped zones: value and a 0-1 intensity over the data's range.

    The layer has one row per mapped zone, bounded by the zone map, so the
    range is a window over the whole layer rather than a second pass over trips.
    """
    mapped = demand.where(F.col("geometry").isNotNull()).select(
        "zone_id", "geometry", F.col(value_col).cast("double").alias("value")
    )
    w = Window.partitionBy()
    lo, hi = F.min("value").over(w), F.max("value").over(w)
    return mapped.withColumn("intensity", normalize(F.col("value"), lo, hi))


def unknown_zone_trips(trips: DataFrame, mapped_ids: DataFrame) -> DataFrame:
    """Pickups and drop-offs per zone id that the zone map cannot draw.

    One scan: each trip emits its pickup and its drop-off zone, and both are
    counted in one aggregation before the small anti-join.
    """
    ends = trips.select(
        F.explode(
            F.array(
                F.struct(F.col("pu_zone").alias("zone_id"), F.lit(1).alias("pu"), F.lit(0).alias("do")),
                F.struct(F.col("do_zone").alias("zone_id"), F.lit(0).alias("pu"), F.lit(1).alias("do")),
            )
        ).alias("e")
    ).select("e.*")
    counts = ends.groupBy("zone_id").agg(
        F.sum("pu").cast("long").alias("pickups"), F.sum("do").cast("long").alias("dropoffs")
    )
    return counts.join(mapped_ids, "zone_id", "left_anti")


def demand_report(pickups: DataFrame, dropoffs: DataFrame, zones: DataFrame) -> DataFrame:
    """Monthly pickups and drop-offs per zone, per borough and for the city.

    ``pickups`` and ``dropoffs`` are daily counts (zone_id, day, trip_count).
    ``level`` tells the rows apart: zone, borough or city.  A zone's borough is
    that of its highest feature_no; zones without one form a borough of their
    own.  ``change`` is pickups less those of the calendar month before, 0 if
    there were none, and NULL in the first month of the modelling period.
    """
    month = F.date_trunc("month", "day").cast("date").alias("month")
    none = F.lit(0).cast("long")
    both = pickups.select("zone_id", month, F.col("trip_count").alias("pickups"), none.alias("dropoffs")).unionByName(
        dropoffs.select("zone_id", month, none.alias("pickups"), F.col("trip_count").alias("dropoffs"))
    )
    sums = [F.sum(c).alias(c) for c in ("pickups", "dropoffs")]
    boroughs = zones.groupBy("zone_id").agg(F.max(F.struct("feature_no", "borough"))["borough"].alias("borough"))
    named = both.groupBy("month", "zone_id").agg(*sums).join(boroughs, "zone_id", "left")
    level = F.when(F.grouping("borough") == 1, "city").when(F.grouping("zone_id") == 1, "borough").otherwise("zone")
    report = named.rollup("month", "borough", "zone_id").agg(*sums, level.alias("level"), F.grouping("month").alias("all"))
    earlier = Window.partitionBy("level", "borough", "zone_id").orderBy("month")
    follows = F.lag("month").over(earlier) == F.add_months("month", -1)
    before = F.when(follows, F.lag("pickups").over(earlier)).otherwise(0)
    first = F.col("month") == F.date_trunc("month", F.lit(PERIOD_START)).cast("date")
    return report.where("all = 0").select(
        F.date_format("month", "yyyy-MM").alias("month"),
        "level",
        "borough",
        "zone_id",
        "pickups",
        "dropoffs",
        F.when(~first, F.col("pickups") - before).alias("change"),
    )
