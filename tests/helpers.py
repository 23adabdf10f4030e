"""Small builders of trip, zone and feed rows for the tests."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from tripdemand.sources.trips import TRIP_SCHEMA


def trips(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Loaded-trip rows: any TRIP_SCHEMA column may be given, the rest are NULL."""
    names = [f.name for f in TRIP_SCHEMA.fields]
    data = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(data, TRIP_SCHEMA)


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def square(cx: float, cy: float, h: float = 0.1, clockwise: bool = False) -> list:
    ring = [[cx - h, cy - h], [cx + h, cy - h], [cx + h, cy + h], [cx - h, cy + h], [cx - h, cy - h]]
    return [list(reversed(ring)) if clockwise else ring]


def feature(zone_id, geometry: dict | None, name: str = "z", borough: str = "b") -> str:
    props = {"zone": name, "borough": borough}
    if zone_id is not None:
        props["location_id"] = zone_id
    return json.dumps({"type": "Feature", "properties": props, "geometry": geometry})


def polygon(rings: list) -> dict:
    return {"type": "Polygon", "coordinates": rings}


def multipolygon(parts: list) -> dict:
    return {"type": "MultiPolygon", "coordinates": parts}


def zone_table(spark: SparkSession, features: list[str]) -> DataFrame:
    return spark.createDataFrame(list(enumerate(features)), "feature_no bigint, feature string")
