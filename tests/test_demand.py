"""Weekly profile, zone demand and unmapped-zone volumes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.helpers import trips, ts
from tripdemand.operators import demand


def test_weekly_mean_skips_hours_without_rides(spark):
    rows = [{"pickup_ts": ts("2024-01-01 08:10:00")}] * 2 + [{"pickup_ts": ts("2024-01-15 08:20:00")}] * 4
    rows += [{"pickup_ts": ts("2024-01-08 09:00:00")}]  # the middle Monday has no 08:00 ride
    prof = demand.weekly_profile(demand.hourly_demand(trips(spark, rows)))
    got = {(r.Day, r.Hour): r.Demand for r in prof.collect()}
    assert got == {(0, 8): 3.0, (0, 9): 1.0}


def test_weekly_matrix_names_days_by_value(spark):
    rows = [{"pickup_ts": ts("2024-01-03 05:00:00")}, {"pickup_ts": ts("2024-01-07 23:00:00")}]
    m = demand.weekly_matrix(demand.weekly_profile(demand.hourly_demand(trips(spark, rows))))
    assert m.columns == ["day_name"] + [str(h) for h in range(24)]
    got = {r.day_name: r for r in m.collect()}
    assert set(got) == {"Wednesday", "Sunday"}
    assert got["Wednesday"]["5"] == 1.0 and got["Wednesday"]["6"] is None
    assert got["Sunday"]["23"] == 1.0


def test_dropoff_average_divides_by_pickup_dates(spark):
    t = trips(
        spark,
        [
            {"pickup_ts": ts("2024-01-01 10:00:00"), "dropoff_ts": ts("2024-01-01 10:30:00"), "pu_zone": "1", "do_zone": "2"},
            {"pickup_ts": ts("2024-01-01 23:50:00"), "dropoff_ts": ts("2024-01-02 00:20:00"), "pu_zone": "1", "do_zone": "2"},
        ],
    )
    polygons = t.sparkSession.createDataFrame([], "zone_id string, geometry array<array<array<array<double>>>>")
    got = demand.zone_demand(t, polygons, "dropoff").collect()
    assert [(r.zone_id, r.dropoff_count, r.geometry) for r in got] == [("2", 2.0, None)]
    total = demand.zone_demand(t, polygons, "dropoff", metric="total").first()
    assert total.dropoff_count == 2


def test_zone_demand_rejects_unknown_metric(spark):
    t = trips(spark, [{"pickup_ts": ts("2024-01-01 10:00:00"), "pu_zone": "1"}])
    with pytest.raises(ValueError):
        demand.zone_demand(t, t.select(F.lit("1").alias("zone_id")), "pickup", metric="median")


def test_unknown_zone_trips_counts_both_ends(spark):
    t = trips(
        spark,
        [
            {"pu_zone": "1", "do_zone": "264"},
            {"pu_zone": "264", "do_zone": "265"},
            {"pu_zone": "2", "do_zone": "1"},
        ],
    )
    mapped = spark.createDataFrame([("1",), ("2",)], "zone_id string")
    got = {r.zone_id: (r.pickups, r.dropoffs) for r in demand.unknown_zone_trips(t, mapped).collect()}
    assert got == {"264": (1, 1), "265": (0, 1)}


def test_zone_layer_intensity_range(spark):
    geom = [[[[0.0, 0.0], [1.0, 0.0], [0.0, 1.0], [0.0, 0.0]]]]
    d = spark.createDataFrame(
        [("1", geom, 2.0), ("2", geom, 4.0), ("3", None, 9.0)],
        "zone_id string, geometry array<array<array<array<double>>>>, pickup_count double",
    )
    got = {r.zone_id: r.intensity for r in demand.zone_demand_layer(d, "pickup_count").collect()}
    assert got == {"1": 0.0, "2": 1.0}
    flat = demand.zone_demand_layer(d.where("zone_id = '1'"), "pickup_count").first()
    assert flat.intensity == 0.0
