"""Zone map parsing, polygon lookup and centroids."""

from __future__ import annotations

import json

import pytest

from tests.helpers import feature, multipolygon, polygon, square, zone_table
from tripdemand.functions.geometry import centroid
from tripdemand.sources import zones as zs

SQUARE = [[[0.0, 0.0], [2.0, 0.0], [2.0, 2.0], [0.0, 2.0], [0.0, 0.0]]]
TRIANGLE = [[[0.0, 0.0], [3.0, 0.0], [0.0, 3.0], [0.0, 0.0]]]
HOLED = [
    [[0.0, 0.0], [4.0, 0.0], [4.0, 4.0], [0.0, 4.0], [0.0, 0.0]],
    [[1.0, 1.0], [1.0, 2.0], [2.0, 2.0], [2.0, 1.0], [1.0, 1.0]],
]
MULTI = [
    [[[0.0, 0.0], [1.0, 0.0], [1.0, 1.0], [0.0, 1.0], [0.0, 0.0]]],
    [[[2.0, 0.0], [2.0, 2.0], [4.0, 2.0], [4.0, 0.0], [2.0, 0.0]]],  # clockwise
]


@pytest.fixture(scope="module")
def zones(spark):
    feats = [
        feature("1", polygon(SQUARE), name="Caf\\u00e9 Row"),
        feature(2, polygon(TRIANGLE)),
        feature("3", polygon(HOLED)),
        feature(4, multipolygon(MULTI)),
        feature("5", None),
        feature(None, polygon(SQUARE)),
        feature("2", polygon([[[10.0, 10.0], [12.0, 10.0], [12.0, 12.0], [10.0, 12.0], [10.0, 10.0]]])),
    ]
    # The escaped name must stay escaped in the JSON text itself.
    feats[0] = feats[0].replace("\\\\u00e9", "\\u00e9")
    return zs.parse_zone_features(zone_table(spark, feats))


def test_parse_ids_names_and_types(zones):
    rows = {r.feature_no: r for r in zones.collect()}
    assert [rows[i].zone_id for i in range(7)] == ["1", "2", "3", "4", "5", None, "2"]
    assert rows[0].zone_name == "Café Row"
    assert rows[0].geometry_type == "Polygon" and rows[3].geometry_type == "MultiPolygon"
    assert rows[4].geometry is None and rows[4].geometry_type is None
    assert rows[0].geometry == [SQUARE]
    assert rows[3].geometry == MULTI


@pytest.mark.parametrize(
    "fid, expected",
    [("1", (1.0, 1.0)), ("3", (61 / 30, 61 / 30)), ("4", (2.5, 0.9)), ("2", (11.0, 11.0))],
)
def test_centroids(zones, fid, expected):
    got = {r.zone_id: (r.cx, r.cy) for r in zs.zone_centroids(zones).collect()}
    assert got[fid] == pytest.approx(expected, abs=1e-12)
    assert "5" not in got


def test_triangle_and_winding(spark):
    rows = [(TRIANGLE,), ([list(reversed(TRIANGLE[0]))],), ([[[0.0, 0.0], [1.0, 1.0], [2.0, 2.0], [0.0, 0.0]]],)]
    df = spark.createDataFrame([([r[0]],) for r in rows], "g array<array<array<array<double>>>>")
    got = [r.c for r in df.select(centroid("g").alias("c")).collect()]
    assert (got[0].x, got[0].y) == pytest.approx((1.0, 1.0))
    assert (got[1].x, got[1].y) == pytest.approx((1.0, 1.0))
    assert got[2] is None


def test_polygon_lookup_keeps_highest_feature(spark, zones):
    allowed = spark.createDataFrame([("2",), ("5",), ("9",)], "zone_id string")
    got = {r.zone_id: r.geometry for r in zs.zone_polygons(zones, allowed).collect()}
    assert set(got) == {"2", "5"}
    assert got["2"][0][0][0] == [10.0, 10.0]
    assert got["5"] is None


def test_conflicts_and_mapped_ids(zones):
    c = zs.zone_id_conflicts(zones).collect()
    assert [(r.zone_id, r.n_features, r.feature_nos) for r in c] == [("2", 2, [1, 6])]
    mapped = sorted(r.zone_id for r in zs.mapped_zone_ids(zones).collect())
    assert mapped == ["1", "2", "3", "4"]


def test_geojson_file_round_trip(spark, tmp_path):
    coll = {
        "type": "FeatureCollection",
        "features": [json.loads(feature("7", polygon(SQUARE))), json.loads(feature(8, multipolygon(MULTI)))],
    }
    p = tmp_path / "zones.geojson"
    p.write_text(json.dumps(coll, indent=2))
    got = {r.zone_id: r for r in zs.read_geojson(spark, str(p)).collect()}
    assert got["7"].geometry == [SQUARE] and got["8"].geometry == MULTI
    lines = tmp_path / "zones.ndjson"
    lines.write_text("\n".join(json.dumps(f) for f in coll["features"]))
    assert sorted(r.zone_id for r in zs.read_geojson(spark, str(lines)).collect()) == ["7", "8"]


def test_square_helper_centroid(spark):
    df = spark.createDataFrame([([square(3.0, 4.0, clockwise=True)],)], "g array<array<array<array<double>>>>")
    c = df.select(centroid("g").alias("c")).first().c
    assert (c.x, c.y) == pytest.approx((3.0, 4.0))
