"""Origin-destination counts, the busiest drawable flows, bundling and layers."""

from __future__ import annotations

import pytest

from tests.helpers import square, trips
from tripdemand.operators import flows

CENTRES = {"1": (0.0, 0.0), "2": (1.0, 0.0), "3": (1.00001, 0.0), "4": (0.0, 1.0), "5": (2.0, 2.0)}
FLOWS = {("1", "1"): 50, ("1", "9"): 40, ("1", "5"): 30, ("1", "2"): 10, ("2", "1"): 8, ("1", "3"): 6, ("3", "4"): 2, ("4", "1"): 1}


@pytest.fixture(scope="module")
def od(spark):
    rows = [{"pu_zone": a, "do_zone": b} for (a, b), n in FLOWS.items() for _ in range(n)]
    return flows.od_counts(trips(spark, rows))


@pytest.fixture(scope="module")
def polygons(spark):
    rows = [(z, [square(x, y, 0.001)]) for z, (x, y) in CENTRES.items()]
    return spark.createDataFrame(rows, "zone_id string, geometry array<array<array<array<double>>>>")


def test_od_counts_total(od):
    assert sum(r.trip_count for r in od.collect()) == sum(FLOWS.values())


def test_top_flows_drop_loops_unmapped_and_non_origins(od, polygons):
    cent = flows.pickup_centroids(od, polygons)
    top = {(r.pu_zone, r.do_zone): r.linewidth for r in flows.top_flows(od, cent, 2, 4).collect()}
    assert top == pytest.approx({("1", "2"): 5.0, ("2", "1"): 3.875, ("1", "3"): 2.75, ("3", "4"): 0.5})


def test_bundling(od, polygons):
    cent = flows.pickup_centroids(od, polygons)
    b = flows.bundle_flows(flows.top_flows(od, cent, 2, 4)).collect()
    got = {(r.pu_x, r.pu_y, r.do_x, r.do_y): (r.trip_count, r.linewidth) for r in b}
    want = {(0.0, 0.0, 1.0, 0.0): (16, 3.875), (1.0, 0.0, 0.0, 0.0): (8, 3.875), (1.0, 0.0, 0.0, 1.0): (2, 0.5)}
    assert set(got) == set(want)
    for k, (n, w) in want.items():
        assert got[k][0] == n and got[k][1] == pytest.approx(w)
    first = [r for r in b if r.trip_count == 16][0]
    # The bundle keeps the unrounded centroids of its busiest member, 1 -> 2.
    assert (first.do_centroid.x, first.do_centroid.y) == pytest.approx((1.0, 0.0), abs=1e-12)
    assert [c for pt in first.geometry for c in pt] == pytest.approx([0.0, 0.0, 1.0, 0.0], abs=1e-12)
    assert sum(r.trip_count for r in b) == 26


def test_single_flow_width_is_one(od, polygons):
    cent = flows.pickup_centroids(od, polygons)
    (r,) = flows.top_flows(od, cent, 2, 1).collect()
    assert (r.pu_zone, r.do_zone, r.linewidth) == ("1", "2", 1.0)


def test_top_n_none_keeps_all(od, polygons):
    cent = flows.pickup_centroids(od, polygons)
    assert flows.top_flows(od, cent, 1, None).count() == 5


def test_flow_layer_intensity(od, polygons):
    cent = flows.pickup_centroids(od, polygons)
    layer = flows.flow_layer(flows.bundle_flows(flows.top_flows(od, cent, 2, 4))).collect()
    got = {r.trip_count: r.intensity for r in layer}
    assert got == pytest.approx({16: 1.0, 8: 6 / 14, 2: 0.0})
    assert all(len(r.line) == 2 for r in layer)
