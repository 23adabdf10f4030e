"""Zones of trips with coordinates, against a plain test of every point with every part."""

from __future__ import annotations

import math
import random

from tests.helpers import feature, multipolygon, polygon, square, ts, zone_table
from tripdemand.operators import flows
from tripdemand.operators.locate import locate_trips
from tripdemand.sources.zones import parse_zone_features

COLUMNS = (
    "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, pickup_longitude double, "
    "pickup_latitude double, dropoff_longitude double, dropoff_latitude double"
)


def _trips(spark, points):
    at = ts("2015-01-01 10:00:00")
    return spark.createDataFrame([(at, at, *p, *q) for p, q in points], COLUMNS)


def _inside(part, x, y):
    crossings = 0
    for ring in part:
        for (x0, y0), (x1, y1) in zip(ring, ring[1:]):
            crossings += (y0 > y) != (y1 > y) and x < x0 + (x1 - x0) * (y - y0) / (y1 - y0)
    return crossings % 2 == 1


def test_points_find_the_last_feature_that_holds_them(spark):
    draw = random.Random(3)
    shapes = []
    for n in range(12):
        cx, cy = draw.uniform(-1, 1), draw.uniform(-1, 1)
        star = [[cx + r * math.cos(a / 9), cy + r * math.sin(a / 9)] for a in range(56) for r in [draw.uniform(0.2, 0.6)]]
        shapes.append([[star + star[:1], *square(cx, cy, 0.1, clockwise=n % 2 == 0)]])  # a star with a hole
    shapes.append([square(0, 0), square(0.5, 0.5)])
    zones = parse_zone_features(
        zone_table(spark, [feature(str(n), multipolygon(s)) for n, s in enumerate(shapes)] + [feature(None, polygon(square(0, 0, 9)))])
    )
    points = [((draw.uniform(-2, 2), draw.uniform(-2, 2)), (draw.uniform(-1, 1), draw.uniform(-1, 1))) for _ in range(300)]

    def holder(x, y):
        return next((str(n) for n in reversed(range(len(shapes))) if any(_inside(p, x, y) for p in shapes[n])), None)

    got = locate_trips(_trips(spark, points), zones).select("pu_zone", "do_zone").collect()
    assert sorted(map(str, map(tuple, got))) == sorted(str((holder(*p), holder(*q))) for p, q in points)
    assert len({r.do_zone for r in got}) > 5


def test_points_without_a_number_or_far_away_have_no_zone_and_repeats_stay(spark):
    zones = parse_zone_features(zone_table(spark, [feature("7", polygon(square(0, 0))), feature("8", None)]))
    nan, inf = float("nan"), float("inf")
    odd = [(None, 0.0), (0.0, None), (nan, 0.0), (0.0, nan), (inf, 0.0), (0.0, -inf), (1e300, 1e300)]
    trips = _trips(spark, [((0.0, 0.0), p) for p in odd] + [((0.0, 0.0), (0.01, 0.01))] * 2)
    rows = locate_trips(trips, zones).collect()
    assert [r.pu_zone for r in rows] == ["7"] * 9
    assert sorted(str(r.do_zone) for r in rows) == ["7", "7"] + ["None"] * 7
    nowhere = locate_trips(trips, zones.limit(0))
    assert nowhere.where("pu_zone is null and do_zone is null").count() == 9


def test_flow_changes_count_a_flow_in_both_sets(spark):
    def od(rows):
        return spark.createDataFrame(rows, "pu_zone string, do_zone string, trip_count long")

    centres = [(z, (float(z), 0.0)) for z in "123"]
    centroids = spark.createDataFrame(centres, "zone_id string, centroid struct<x: double, y: double>")
    old, new = od([("1", "2", 8), ("2", "1", 2)]), od([("1", "2", 1), ("3", "1", 3)])
    tops = [flows.top_flows(o, centroids, 3, 10) for o in (old, new)]
    got = {(r.pu_zone, r.do_zone): r for r in flows.flow_changes(old, new, *tops).collect()}
    assert set(got) == {("1", "2"), ("3", "1")}
    assert got["1", "2"][2:7] == (8, 1, 0.8, 0.25, 0.25 - 0.8)
    assert got["3", "1"][2:7] == (0, 3, 0.0, 0.75, 0.75)
    assert got["3", "1"].line == [[3.0, 0.0], [1.0, 0.0]]
    none = flows.flow_changes(old.limit(0), new, tops[0].limit(0), tops[1]).collect()
    assert [(r.trips_old, r.share_old) for r in none] == [(0, 0.0)]
