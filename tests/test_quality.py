"""Schema drift on read, quality report, quarantine, dedup and late rows."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.helpers import trips, ts
from tripdemand.operators import quality
from tripdemand.sources import trips as trip_source


@pytest.fixture(scope="module")
def drift_files(tmp_path_factory):
    d = tmp_path_factory.mktemp("drift")
    t0 = pa.array([ts("2024-03-01 10:00:00")], pa.timestamp("us"))
    a = pa.table(
        {
            "VendorID": pa.array([1], pa.int32()),
            "tpep_pickup_datetime": t0,
            "tpep_dropoff_datetime": t0,
            "passenger_count": pa.array([None], pa.int64()),
            "PULocationID": pa.array([161], pa.int32()),
            "DOLocationID": pa.array([7], pa.int32()),
            "Airport_fee": pa.array([1.25]),
            "source_file": ["trips_2024-03.parquet"],
        }
    )
    b = pa.table(
        {
            "VendorID": pa.array([2], pa.int64()),
            "tpep_pickup_datetime": t0,
            "tpep_dropoff_datetime": t0,
            "passenger_count": pa.array([2.0]),
            "PULocationID": pa.array([9], pa.int64()),
            "DOLocationID": pa.array([12], pa.int64()),
            "airport_fee": pa.array([None], pa.float64()),
            "ehail_fee": pa.array([3.0]),
            "source_file": ["trips_2024-04.parquet"],
        }
    )
    pq.write_table(a, d / "a.parquet")
    pq.write_table(b, d / "b.parquet")
    return [str(d / "a.parquet"), str(d / "b.parquet")]


def test_schema_drift_reads_as_one_table(spark, drift_files):
    raw = trip_source.read_raw_trips(spark, drift_files)
    assert raw.schema == trip_source.TRIP_SCHEMA
    rows = {r.source_file: r for r in raw.collect()}
    a, b = rows["trips_2024-03.parquet"], rows["trips_2024-04.parquet"]
    assert (a.vendor_id, a.pu_zone, a.airport_fee, a.ehail_fee, a.passenger_count) == (1, "161", 1.25, None, None)
    assert (b.vendor_id, b.pu_zone, b.airport_fee, b.ehail_fee) == (2, "9", None, 3.0)
    filled = {r.source_file: r for r in trip_source.read_trips(spark, drift_files).collect()}
    assert filled["trips_2024-03.parquet"].ehail_fee == 0.0
    assert filled["trips_2024-03.parquet"].congestion_surcharge == 0.0
    assert filled["trips_2024-03.parquet"].passenger_count == 0.0
    assert filled["trips_2024-04.parquet"].airport_fee == 0.0


def _rows():
    base = {
        "pickup_ts": ts("2024-02-10 10:00:00"),
        "dropoff_ts": ts("2024-02-10 10:20:00"),
        "pu_zone": "1",
        "do_zone": "2",
        "trip_distance": 1.5,
        "total_amount": 10.0,
        "passenger_count": 1.0,
        "source_file": "trips_2024-02.parquet",
    }
    late = dict(base, pickup_ts=ts("2024-01-31 23:00:00"), dropoff_ts=ts("2024-01-31 22:00:00"))
    stray_before = dict(base, pickup_ts=ts("2023-12-31 23:00:00"), dropoff_ts=ts("2023-12-31 22:00:00"))
    refund = dict(base, total_amount=-10.0, trip_distance=0.0, passenger_count=None)
    unmapped = dict(base, do_zone="264")
    stray = dict(base, pickup_ts=ts("2009-01-01 00:00:00"), dropoff_ts=ts("2009-01-01 00:10:00"))
    return [base, base, base, late, refund, unmapped, stray, stray_before]


def test_quality_report(spark):
    mapped = spark.createDataFrame([("1",), ("2",)], "zone_id string")
    (r,) = quality.trip_quality_report(trips(spark, _rows()), mapped).collect()
    assert r.asDict() == {
        "source_file": "trips_2024-02.parquet",
        "rows": 8,
        "extra_copies": 2,
        "outside_month": 3,
        "dropoff_before_pickup": 2,
        "zero_distance": 1,
        "negative_total": 1,
        "unmapped_zone": 1,
        "missing_passengers": 1,
    }


def test_quarantine_reasons_in_rule_order(spark):
    mapped = spark.createDataFrame([("1",), ("2",)], "zone_id string")
    tagged = quality.quarantine_reasons(trips(spark, _rows()), mapped)
    bad = sorted(tuple(r.reasons) for r in quality.quarantined(tagged).collect())
    # The late row (31 January) is inside the period; only its times are inverted.
    assert bad == [
        ("dropoff_before_pickup",),
        ("negative_total",),
        ("outside_period",),
        ("outside_period", "dropoff_before_pickup"),
        ("unmapped_zone",),
    ]
    assert quality.clean(tagged).count() + len(bad) == 8


def test_quarantine_split_written_once(spark, tmp_path):
    mapped = spark.createDataFrame([("1",), ("2",)], "zone_id string")
    tagged = quality.quarantine_reasons(trips(spark, _rows()), mapped)
    clean_path, bad_path = quality.write_quarantine_split(tagged, str(tmp_path / "q"))
    assert spark.read.parquet(clean_path).count() == 3
    assert spark.read.parquet(bad_path).count() == 5


def test_dedupe_keeps_copy_counts(spark):
    d = quality.dedupe(trips(spark, _rows())).collect()
    assert sum(r.copies for r in d) == 8 and max(r.copies for r in d) == 3 and len(d) == 6


def test_late_and_stray(spark):
    got = {(r.source_file, r.pickup_month): r.rows for r in quality.late_and_stray(trips(spark, _rows())).collect()}
    assert got == {
        ("trips_2024-02.parquet", "2024-01"): 1,
        ("trips_2024-02.parquet", "2009-01"): 1,
        ("trips_2024-02.parquet", "2023-12"): 1,
    }


def test_copies_are_found_by_as_many_tasks_as_the_rows_need(spark, monkeypatch):
    monkeypatch.setattr(quality, "ROWS_PER_TASK", 10)
    rows = [{"pickup_ts": ts(f"2024-01-{d:02} 10:00:00"), "tip_amount": tip} for d in range(1, 21) for tip in (0.0, -0.0, 2.0)]
    found = quality.dedupe(trips(spark, rows))
    assert found.rdd.getNumPartitions() == 7
    assert sorted(r.copies for r in found.collect()) == [1] * 20 + [2] * 20
