"""Writers: forecast CSV files and GeoJSON map layers.

A layer is written as newline-delimited GeoJSON: one Feature per line, built
by ``to_json`` on the executors, so a layer of any size streams out without
passing through the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def write_csv(df: DataFrame, path: str, single_file: bool = True) -> None:
    """CSV with a header row.  A small result (a forecast per zone) goes to one file."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").option("header", True).csv(path)


def geojson_features(
    df: DataFrame, geometry: str, geometry_type: str | Column, properties: Sequence[str]
) -> DataFrame:
    """One GeoJSON Feature text per row (column ``value``).

    ``geometry_type`` is 'MultiPolygon', 'LineString' and so on, or a column
    holding it.  Rows with a NULL geometry get ``"geometry": null``.
    """
    gtype = F.lit(geometry_type) if isinstance(geometry_type, str) else geometry_type
    geom = F.when(
        F.col(geometry).isNotNull(),
        F.struct(gtype.alias("type"), F.col(geometry).alias("coordinates")),
    )
    feature = F.struct(
        F.lit("Feature").alias("type"),
        F.struct(*[F.col(p) for p in properties]).alias("properties"),
        geom.alias("geometry"),
    )
    return df.select(F.to_json(feature, {"ignoreNullFields": "false"}).alias("value"))


def write_geojson(features: DataFrame, path: str) -> None:
    """Write Feature texts as newline-delimited GeoJSON."""
    features.write.mode("overwrite").text(path)


def zone_layer_features(layer: DataFrame) -> DataFrame:
    """Zone layer rows (zone_id, geometry, value, intensity, ...) as MultiPolygon Features."""
    props = [c for c in layer.columns if c != "geometry"]
    return geojson_features(layer, "geometry", "MultiPolygon", props)


def flow_layer_features(layer: DataFrame) -> DataFrame:
    """Flow layer rows (line, trip_count, linewidth, intensity, ...) as LineString Features."""
    props = [c for c in layer.columns if c != "line"]
    return geojson_features(layer, "line", "LineString", props)
