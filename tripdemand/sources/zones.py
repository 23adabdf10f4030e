"""Zone map reader: GeoJSON features to typed rows with an id, names and a polygon.

The map arrives either as a table of Feature texts (``feature_no``, ``feature``)
or as a GeoJSON FeatureCollection file.  Each feature is parsed by Spark's JSON
reader against a declared schema.  The coordinates are first kept as raw text
and then parsed by geometry type, so a Polygon and a MultiPolygon both end up
as parts, rings, vertices, ``[longitude, latitude]``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripdemand.functions.geometry import centroid

GEOMETRY = "array<array<array<array<double>>>>"

FEATURE_SCHEMA = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField(
            "properties",
            T.StructType(
                [
                    # A JSON string or number; the string reader keeps a number's text.
                    T.StructField("location_id", T.StringType()),
                    T.StructField("zone", T.StringType()),
                    T.StructField("borough", T.StringType()),
                ]
            ),
        ),
        T.StructField(
            "geometry",
            T.StructType(
                [
                    T.StructField("type", T.StringType()),
                    T.StructField("coordinates", T.StringType()),
                ]
            ),
        ),
    ]
)


def _geometry(gtype: Column, coords: Column) -> Column:
    return (
        F.when(gtype == "Polygon", F.array(F.from_json(coords, "array<array<array<double>>>")))
        .when(gtype == "MultiPolygon", F.from_json(coords, GEOMETRY))
        .cast(GEOMETRY)
    )


def _zone_id(raw: Column) -> Column:
    # Decimal text: a JSON number such as 77 or 77.0 and the string "77" give '77'.
    t = F.trim(raw)
    return F.when(t.rlike(r"^-?[0-9]+(\.0*)?$"), F.regexp_replace(t, r"\.0*$", "")).otherwise(t)


def parse_zone_features(features: DataFrame) -> DataFrame:
    """Typed zones from a table of (feature_no, feature text), one row per feature.

    Columns: feature_no, zone_id, zone_name, borough, geometry_type, geometry.
    Repeated ids stay as separate rows; JSON escapes in names are decoded.
    """
    f = F.from_json(F.col("feature"), FEATURE_SCHEMA)
    parsed = features.select(F.col("feature_no").cast("long").alias("feature_no"), f.alias("f"))
    gtype = F.col("f.geometry.type")
    return parsed.select(
        "feature_no",
        _zone_id(F.col("f.properties.location_id")).alias("zone_id"),
        F.col("f.properties.zone").alias("zone_name"),
        F.col("f.properties.borough").alias("borough"),
        F.when(gtype.isin("Polygon", "MultiPolygon"), gtype).alias("geometry_type"),
        _geometry(gtype, F.col("f.geometry.coordinates")).alias("geometry"),
    )


def read_zone_table(spark: SparkSession, path: str) -> DataFrame:
    """Parse a Parquet table of GeoJSON Feature texts (feature_no, feature)."""
    return parse_zone_features(spark.read.parquet(path).select("feature_no", "feature"))


def read_geojson(spark: SparkSession, path: str) -> DataFrame:
    """Parse a GeoJSON FeatureCollection file, or a file of one Feature per line.

    A FeatureCollection is one JSON document and so is read by a single task;
    a zone map is small enough for that.  feature_no is the feature's position.
    """
    file = F.col("_metadata.file_path").alias("file")
    raw = spark.read.text(path, wholetext=True).select("value", file)
    doc = F.from_json(F.col("value"), "struct<type:string, features:array<string>>")
    coll = raw.select("file", doc.alias("d")).where(F.col("d.type") == "FeatureCollection")
    feats = coll.select(F.posexplode("d.features").alias("feature_no", "feature"))
    lines = (
        spark.read.text(path)
        .select("value", file)
        # A collection may also have one feature per line.
        .join(coll.select("file"), "file", "left_anti")
        .where(F.get_json_object("value", "$.type") == "Feature")
        .select(
            (F.monotonically_increasing_id()).alias("feature_no"), F.col("value").alias("feature")
        )
    )
    return parse_zone_features(feats.unionByName(lines))


def allowed_ids(spark: SparkSession, allowed: DataFrame | Iterable[str] | None) -> DataFrame | None:
    """The allow-list as a one-column DataFrame of distinct text ids (``zone_id``)."""
    if allowed is None:
        return None
    if isinstance(allowed, DataFrame):
        return allowed.select(F.col(allowed.columns[0]).cast("string").alias("zone_id")).distinct()
    ids = sorted({str(a) for a in allowed})
    return spark.createDataFrame([(i,) for i in ids], "zone_id string")


def filter_zones(df: DataFrame, allowed: DataFrame | None, col: str = "zone_id") -> DataFrame:
    """Keep rows whose id is on the allow-list (a left-semi join); all rows when None."""
    if allowed is None:
        return df
    return df.join(allowed.withColumnRenamed("zone_id", col), col, "left_semi")


def zone_polygons(zones: DataFrame, allowed: DataFrame | None) -> DataFrame:
    """One polygon per allow-listed zone id: the feature with the highest feature_no.

    That feature's geometry may be NULL, and then the zone has no polygon.
    Columns: zone_id, geometry.
    """
    z = filter_zones(zones.where(F.col("zone_id").isNotNull()), allowed)
    best = z.groupBy("zone_id").agg(F.max(F.struct("feature_no", "geometry")).alias("b"))
    return best.select("zone_id", F.col("b.geometry").alias("geometry"))


def mapped_zone_ids(zones: DataFrame) -> DataFrame:
    """Distinct zone ids that some feature can draw (non-NULL geometry); no allow-list."""
    return (
        zones.where(F.col("zone_id").isNotNull() & F.col("geometry").isNotNull())
        .select("zone_id")
        .distinct()
    )


def zone_centroids(zones: DataFrame) -> DataFrame:
    """Centroid per drawable zone id, from its highest-numbered drawable feature.

    Columns: zone_id, cx (longitude), cy (latitude); NULL for zero area.
    """
    z = zones.where(F.col("zone_id").isNotNull() & F.col("geometry").isNotNull())
    best = z.groupBy("zone_id").agg(F.max(F.struct("feature_no", "geometry")).alias("b"))
    c = centroid(F.col("b.geometry"))
    return best.select("zone_id", c["x"].alias("cx"), c["y"].alias("cy"))


def zone_id_conflicts(zones: DataFrame) -> DataFrame:
    """Zone ids carried by two or more features, with their feature numbers ascending."""
    return (
        zones.where(F.col("zone_id").isNotNull())
        .groupBy("zone_id")
        .agg(
            F.count("*").alias("n_features"),
            F.array_sort(F.collect_list("feature_no")).alias("feature_nos"),
        )
        .where(F.col("n_features") >= 2)
    )
