"""Trips from plain files, curation, comparison with usual demand, and models held against known days."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from tests.helpers import feature, polygon, square, trips, ts
from tripdemand import cli
from tripdemand.operators import demand, features, model, quality
from tripdemand.plans import jobs

QUICK = model.BoostParams(max_rounds=3, max_depth=3, patience=2, min_instances=1)


def test_load_from_trip_files_and_geojson(spark, small_dir, tmp_path):
    raw = "VendorID int, tpep_pickup_datetime timestamp_ntz, PULocationID {}, DOLocationID {}"
    day = ts("2024-03-01T08:00:00")
    for name, ids in (("a.parquet", "int"), ("b.parquet", "bigint")):
        folder = str(tmp_path / "trips" / name)
        spark.createDataFrame([(1, day, 5, 6)], raw.format(ids, ids)).coalesce(1).write.parquet(folder)
    zones = tmp_path / "zones.geojson"
    shape = json.loads(feature("5", polygon(square(0, 0))))
    zones.write_text(json.dumps({"type": "FeatureCollection", "features": [shape]}))
    files = [str(tmp_path / "trips" / n) for n in ("a.parquet", "b.parquet")]
    written = cli.run_load(spark, small_dir, str(tmp_path / "out"), files, str(zones))
    rows = spark.read.parquet(written["trips"]).collect()
    assert [r.pu_zone for r in rows] == ["5", "5"]
    assert all(r.source_file.endswith(".parquet") for r in rows)


def test_curation_accounts_for_every_row(spark, tmp_path):
    good = {"pickup_ts": ts("2024-03-01T08:00:00"), "dropoff_ts": ts("2024-03-01T08:10:00"), "pu_zone": "1", "do_zone": "1"}
    rows = [good, good, good | {"tip_amount": 0.0}, good | {"pu_zone": "9"}, good | {"total_amount": -1.0}]
    mapped = spark.createDataFrame([("1",)], "zone_id string")
    for _ in range(2):  # a rerun replaces the tables
        done = quality.curate(trips(spark, rows), mapped, str(tmp_path / "t"))
        report = quality.curation_report(done).first()
        assert tuple(report) == (5, 1, 2, 2)
    nothing = quality.curate(trips(spark, []), mapped, str(tmp_path / "none"))
    assert tuple(quality.curation_report(nothing).first()) == (0, 0, 0, 0)


def test_trips_against_usual(spark):
    mondays = [(dt.date(2024, 3, 4), 2), (dt.date(2024, 3, 11), 4)]
    past = spark.createDataFrame([("1", d, 8, n) for d, n in mondays], "zone_id string, date date, hour int, rides bigint")
    live = [("1", ts("2024-12-02T08:00:00"), 6), ("1", ts("2024-12-03T08:00:00"), 6)]
    hours = spark.createDataFrame(live, "zone_id string, window_start timestamp_ntz, trips bigint")
    got = {r.window_start.day: (r.usual, r.ratio) for r in demand.against_usual(hours, past).collect()}
    assert got == {2: (3.0, 2.0), 3: (None, None)}


def test_leak_free_features_ignore_their_own_and_later_counts(spark):
    def table(last: int):
        days = [dt.date(2024, 6, 10) + dt.timedelta(days=i) for i in range(12)]
        rows = [("1", d, i + 1) for i, d in enumerate(days[:-1])] + [("1", days[-1], last), ("2", days[-1], last)]
        daily = spark.createDataFrame(rows, "zone_id string, day date, trip_count bigint")
        made = features.demand_features(daily, include_current=False, fill_before="2024-06-15", fill_new=F.lit(3.0))
        return {tuple(r) for r in made.drop("trip_count").collect()}

    assert table(1) == table(1000)


def test_backtest_and_evaluation(spark, small_dir, tmp_path):
    written = cli.run_backtest(spark, small_dir, str(tmp_path), QUICK)
    rows = spark.read.parquet(written["days"]).collect()
    errors = spark.read.csv(written["errors"], header=True, inferSchema=True).where("zone_id is null").first()
    mae = sum(abs(r.prediction - r.actual) for r in rows) / len(rows)
    assert abs(errors.prediction_mae - mae) < 1e-6
    zones = {r.zone_id for r in rows}
    assert zones and len(rows) == 85 * len(zones) == len({(r.zone_id, r.day) for r in rows})
    assert {r.horizon for r in rows} == set(range(1, 86))
    assert sum(r.actual for r in rows) > 0
    sides = {r.side: r for r in jobs.evaluate_without_leakage(spark, small_dir, QUICK).collect()}
    assert set(sides) == {"pickup", "dropoff"} and all(r.rmse >= r.mae >= 0 for r in sides.values())


def test_forecast_file_and_hotspots_agree(spark, small_dir):
    written = jobs.forecast_csv_pickup(spark, small_dir, QUICK).collect()
    assert {(r.header, r.files) for r in written} == {("PULocationID,pred_trip_count", 1)}
    spots = [r for r in jobs.demand_hotspots_2025(spark, small_dir, QUICK).collect() if r.side == "pickup"]
    assert {r.PULocationID: r.pred_trip_count for r in written} == {r.zone_id: r.forecast_2025 for r in spots}
    assert sorted(r.rank_2025 for r in spots) == list(range(1, len(spots) + 1))
    best = min(spots, key=lambda r: r.rank_2025)
    assert best.forecast_2025 == max(r.forecast_2025 for r in spots)
