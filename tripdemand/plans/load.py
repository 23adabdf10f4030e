"""Loading jobs: trips with zone polygons attached, and the zone dimension.

``TripInputs`` bundles the three inputs every job reads: the trip files, the
zone map and the forecast allow-list.  Paths are arguments; nothing here
knows where the data lives.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripdemand.session import bounded_broadcast
from tripdemand.sources import trips as trip_source
from tripdemand.sources import zones as zone_source

# A zone map holds a few hundred features; more than this means the wrong input.
MAX_ZONES = 50_000


@dataclass
class TripInputs:
    """The inputs of the demand jobs, read lazily from the given paths."""

    spark: SparkSession
    trip_paths: Sequence[str]
    zone_path: str | None = None
    target_path: str | None = None
    _memo: dict = field(default_factory=dict, repr=False)

    def _once(self, key: str, make):
        if key not in self._memo:
            self._memo[key] = make()
        return self._memo[key]

    def raw_trips(self) -> DataFrame:
        """Conformed trip rows, not zero-filled."""
        return trip_source.read_raw_trips(self.spark, self.trip_paths)

    def trips(self) -> DataFrame:
        """Conformed, zero-filled trip rows with text zone ids."""
        return trip_source.read_trips(self.spark, self.trip_paths)

    def zones(self) -> DataFrame:
        """Every zone feature, parsed from a GeoJSON file or a table; checked small enough to broadcast."""
        if self.zone_path is None:
            raise ValueError("no zone map given")
        geojson = self.zone_path.lower().endswith(("json", "json.gz"))
        read = zone_source.read_geojson if geojson else zone_source.read_zone_table
        return self._once("zones", lambda: bounded_broadcast(read(self.spark, self.zone_path), MAX_ZONES))

    def allowed(self) -> DataFrame | None:
        """The forecast allow-list as distinct text ids, or None for no list."""
        if self.target_path is None:
            return None
        t = self.spark.read.parquet(self.target_path)
        return self._once("allowed", lambda: bounded_broadcast(zone_source.allowed_ids(self.spark, t), MAX_ZONES))

    def polygons(self) -> DataFrame:
        """One polygon per allow-listed zone (highest feature_no wins)."""
        return self._once(
            "polygons",
            lambda: bounded_broadcast(zone_source.zone_polygons(self.zones(), self.allowed()), MAX_ZONES),
        )

    def mapped_ids(self) -> DataFrame:
        """Ids that some feature can draw, allow-list ignored."""
        return self._once(
            "mapped", lambda: bounded_broadcast(zone_source.mapped_zone_ids(self.zones()), MAX_ZONES)
        )


def attach_polygons(trips: DataFrame, polygons: DataFrame) -> DataFrame:
    """Add pu_geometry and do_geometry by two left joins; the row count never changes.

    ``polygons`` has one row per zone id, so neither join can repeat a trip.
    Both joins broadcast the zone side, so trips are not shuffled.
    """
    pu = polygons.select(F.col("zone_id").alias("pu_zone"), F.col("geometry").alias("pu_geometry"))
    do = polygons.select(F.col("zone_id").alias("do_zone"), F.col("geometry").alias("do_geometry"))
    return trips.join(pu, "pu_zone", "left").join(do, "do_zone", "left").select(
        *trip_source.TRIP_COLUMNS, "pu_geometry", "do_geometry"
    )


def load_trips(inputs: TripInputs) -> DataFrame:
    """Every trip row with its pickup and drop-off zone polygons (NULL when unmapped)."""
    return attach_polygons(inputs.trips(), inputs.polygons())


def save_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: Sequence[str] = ()) -> None:
    """Write a DataFrame as a Parquet table."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
