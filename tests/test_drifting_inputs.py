"""Folders of files that differ in columns and types, and the layouts of a zone file."""

from __future__ import annotations

import json

from tests.conftest import row_bag
from tests.helpers import feature, polygon, square
from tripdemand.session import checkpoint_dir
from tripdemand.sources.trips import read_trips
from tripdemand.sources.zones import read_geojson


def test_a_folder_reads_like_its_files(spark, tmp_path):
    months = [
        "1 AS PULocationID, 2.5D AS fare_amount, 1D AS Airport_fee",
        "2 AS PULocationID, 3.5D AS tip_amount, 2D AS airport_fee",
        "3L AS PULocationID, 4D AS tip_amount",
    ]
    for last in (2, 3):  # without and with a change of type
        folder = tmp_path / str(last)
        for i, columns in enumerate(months[:last]):
            spark.sql(f"SELECT {columns}").coalesce(1).write.mode("append").parquet(str(folder))
        files = sorted(str(f) for f in folder.glob("*.parquet"))
        assert len(files) == last
        whole, parts = read_trips(spark, str(folder)), read_trips(spark, files)
        assert row_bag(whole.collect()) == row_bag(parts.collect())
        got = {r.pu_zone: (r.fare_amount, r.tip_amount, r.airport_fee) for r in whole.collect()}
        assert got == dict(list({"1": (2.5, 0, 1), "2": (0, 3.5, 2), "3": (0, 4, 0)}.items())[:last])


def test_every_geojson_layout_gives_each_feature_once(spark, tmp_path):
    features = [feature(i, polygon(square(i, 0))) for i in (1, 2, 3)]
    layouts = {
        "indented": json.dumps({"type": "FeatureCollection", "features": list(map(json.loads, features))}, indent=1),
        "by_line": '{"type": "FeatureCollection", "features": [\n' + ",\n".join(features) + "\n]}",
        "lines": "\n".join(features),
    }
    for name, text in layouts.items():
        (tmp_path / name).write_text(text)
        assert sorted(r.zone_id for r in read_geojson(spark, str(tmp_path / name)).collect()) == ["1", "2", "3"]


def test_checkpoint_folder_stays_the_same(spark):
    assert len({checkpoint_dir(spark) for _ in range(300)}) == 1
