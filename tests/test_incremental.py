"""Incremental loads: late files, a stop before the ledger, and corrected files."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from tests.helpers import trips, ts
from tripdemand.operators import features
from tripdemand.plans import incremental


def _file(spark, name, days):
    return trips(spark, [{"source_file": name, "pu_zone": "1", "pickup_ts": ts(f"{d} 10:00:00")} for d in days])


def _rows(spark, table):
    return Counter(r.source_file for r in incremental.read_loaded(spark, table).select("source_file").collect())


def test_each_file_is_loaded_once_also_after_a_stop_before_the_ledger(spark, tmp_path):
    table = str(tmp_path / "trips")
    jan, feb = _file(spark, "jan", ["2024-01-05"] * 3), _file(spark, "feb", ["2024-02-05"] * 2)
    # The data of January was written, but the job stopped before the ledger.
    incremental._dynamic_overwrite(jan, f"{table}/data")
    assert incremental.append_new_files(jan, table) == ["jan"]
    assert incremental.append_new_files(jan.union(feb), table) == ["feb"]
    assert incremental.append_new_files(jan.union(feb), table) == []
    assert _rows(spark, table) == {"jan": 3, "feb": 2}


def test_several_tasks_write_one_large_file(spark, tmp_path):
    days = [f"2024-01-{d:02}" for d in range(1, 29)]
    assert incremental.append_new_files(_file(spark, "jan", days).repartition(4), str(tmp_path)) == ["jan"]
    assert len(list(tmp_path.glob("data/source_file=jan/*.parquet"))) == 4
    assert _rows(spark, str(tmp_path)) == {"jan": 28}


def test_a_corrected_file_replaces_its_counts_even_with_nothing_left(spark, tmp_path):
    table = str(tmp_path / "daily")

    def counts():
        return {str(r.day): r.trip_count for r in incremental.current_daily_counts(spark, table).collect()}

    jan, feb = _file(spark, "jan", ["2024-01-05", "2024-02-05"]), _file(spark, "feb", ["2024-02-05"])
    incremental.merge_daily_counts(jan.union(feb), table)
    assert counts() == {"2024-01-05": 1, "2024-02-05": 2}
    incremental.merge_daily_counts(_file(spark, "jan", ["2019-01-05"]), table)
    assert counts() == {"2024-02-05": 1}
    incremental.merge_daily_counts(jan.limit(0), table, files=["feb"])
    assert counts() == {}


def _features(df):
    return sorted((r.zone_id, str(r.day), *(round(float(v), 9) for v in r[2:])) for r in df.collect())


def test_merged_features_equal_a_full_build_after_every_delivery(spark, tmp_path):
    table = str(tmp_path / "features")

    def delivery(name, days):
        rows = [{"source_file": name, "pu_zone": z, "pickup_ts": ts(f"2024-{d} 10:00:00")} for z, d in days]
        return trips(spark, rows)

    jan = [("1", f"01-{d:02}") for d in range(1, 31)] + [("2", "01-03")]
    feb = [("1", "01-20")] + [("1", f"02-{d:02}") for d in range(1, 20, 2)] + [("3", "02-02")] * 2
    corrected = [row for row in jan if row[1] != "01-12"] + [("2", "01-03")]
    arrived = {}
    for name, days in [("feb", feb), ("jan", jan), ("jan", corrected), ("jan", corrected), ("feb", [])]:
        arrived[name] = days
        incremental.merge_features(delivery(name, days), table, [name])
        every = delivery("all", [row for rows in arrived.values() for row in rows])
        want = features.demand_features(features.daily_demand(every, "pickup"))
        assert _features(incremental.current_features(spark, table)) == _features(want)


def test_only_rows_near_a_changed_day_are_computed_again(spark):
    days = [("1", dt.date(2024, 3, d), 1) for d in range(1, 31)] + [("2", dt.date(2024, 3, 1), 1)]
    schema = "zone_id string, day date, trip_count long"
    stored = spark.createDataFrame(days, schema)
    daily = spark.createDataFrame(days[:19] + [("1", dt.date(2024, 3, 20), 5)] + days[20:], schema)
    stale = incremental._reached(daily, stored).where("stale").collect()
    assert sorted((r.zone_id, r.day.day) for r in stale) == [("1", d) for d in [*range(1, 8), *range(20, 28)]]


def test_a_stop_between_counts_and_features_is_made_good(spark, tmp_path):
    table = str(tmp_path / "features")
    jan = _file(spark, "jan", ["2024-01-05", "2024-01-06"])
    incremental.merge_daily_counts(jan, f"{table}/counts")  # and then the job stopped
    incremental.merge_features(jan, table)
    assert incremental.current_features(spark, table).count() == 2
