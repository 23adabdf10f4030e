"""Daily series, lag and rolling features, splits and the model's feature layout."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.helpers import trips, ts
from tripdemand.operators import features


def _daily(spark, zone, counts: dict[int, int]):
    rows = [(zone, dt.date(2024, 1, d), n) for d, n in counts.items()]
    return spark.createDataFrame(rows, "zone_id string, day date, trip_count bigint")


GAP = {1: 10, 2: 20, 3: 30, 5: 40, 6: 50, 7: 60, 8: 70, 9: 80}


def test_gap_series_counts_rows_not_days(spark):
    f = features.demand_features(_daily(spark, "7", GAP)).orderBy("day").collect()
    assert [r.dayofweek for r in f] == [0, 1, 2, 4, 5, 6, 0, 1]
    assert [r.trip_count_lag1 for r in f] == [45, 10, 20, 30, 40, 50, 60, 70]
    assert [r.trip_count_lag7 for r in f] == [45] * 7 + [10]
    assert [r.rolling_avg for r in f] == [45] * 6 + [40, 50]
    assert [r.is_weekend for r in f] == [0, 0, 0, 0, 1, 1, 0, 0]


def test_no_leak_features_use_only_earlier_rows(spark):
    counts = {d: d for d in range(1, 11)}
    f = features.demand_features(
        _daily(spark, "1", counts), include_current=False, fill_before="2024-01-04"
    ).orderBy("day").collect()
    # The fill value is the mean of days 1-3.
    assert [r.rolling_avg for r in f] == [2.0] * 7 + [4.0, 5.0, 6.0]
    assert f[0].trip_count_lag1 == 2.0


def test_no_leak_fill_falls_back_to_all_rows(spark):
    f = features.demand_features(
        _daily(spark, "1", {20: 4, 21: 6}), include_current=False, fill_before="2024-01-04"
    ).collect()
    assert {r.trip_count_lag7 for r in f} == {5.0}


def test_period_upper_bound_is_whole_second(spark):
    t = trips(
        spark,
        [
            {"pickup_ts": ts("2024-11-30 23:59:59"), "pu_zone": "1"},
            {"pickup_ts": ts("2024-11-30 23:59:59.500000"), "pu_zone": "1"},
            {"pickup_ts": ts("2024-01-01 00:00:00"), "pu_zone": "1"},
            {"pickup_ts": ts("2023-12-31 23:59:59"), "pu_zone": "1"},
        ],
    )
    kept = [r.pickup_ts for r in features.filter_period(t, "pickup").collect()]
    assert sorted(kept) == [ts("2024-01-01 00:00:00"), ts("2024-11-30 23:59:59")]


def test_chronological_split(spark):
    days = ["2024-06-14", "2024-06-15", "2024-09-06", "2024-09-07", "2024-11-30", "2024-12-01"]
    df = spark.createDataFrame([(dt.date.fromisoformat(d),) for d in days], "day date")
    got = [r.split for r in df.withColumn("split", features.split_column("day")).orderBy("day").collect()]
    assert got == ["train", "val", "val", "test", "test", None]


def test_split_sizes_always_three_rows(spark):
    d = _daily(spark, "1", {1: 1, 2: 2})
    sizes = {r.split: r.rows for r in features.split_sizes(features.with_split(d)).collect()}
    assert sizes == {"train": 2, "val": 0, "test": 0}


def test_vocabulary_in_text_order(spark):
    d = spark.createDataFrame([("99",), ("100",), ("5",), ("99",)], "zone_id string")
    v = features.zone_vocabulary(d).orderBy("slot").collect()
    assert [r.feature_name for r in v] == ["loc_100", "loc_5", "loc_99"]
    assert [r.slot for r in v] == [0, 1, 2]


def test_feature_table_layout(spark):
    d = _daily(spark, "5", {1: 3}).unionByName(_daily(spark, "10", {1: 4}))
    tagged = features.with_split(features.demand_features(d))
    vocab = features.zone_vocabulary(tagged)
    t = features.model_feature_table(tagged, vocab, 2).where(F.col("zone_id") == "5").first()
    # dayofweek, is_weekend, loc_10, loc_5, month, rolling_avg, lag1, lag7
    assert t.features == [0.0, 0.0, 0.0, 1.0, 1.0, 3.0, 3.0, 3.0]
    assert t.label == 3.0 and t.split == "train"
    assert features.feature_names(["loc_10", "loc_5"]) == [
        "dayofweek", "is_weekend", "loc_10", "loc_5", "month", "rolling_avg", "trip_count_lag1", "trip_count_lag7",
    ]


def test_daily_dropoff_uses_dropoff_time(spark):
    t = trips(
        spark,
        [
            {"pickup_ts": ts("2024-01-01 23:50:00"), "dropoff_ts": ts("2024-01-02 00:10:00"), "do_zone": "3"},
            {"pickup_ts": ts("2023-12-31 23:50:00"), "dropoff_ts": ts("2024-01-01 00:10:00"), "do_zone": "3"},
        ],
    )
    d = features.daily_demand(features.filter_period(t, "dropoff"), "dropoff").orderBy("day").collect()
    assert [(r.zone_id, str(r.day), r.trip_count) for r in d] == [("3", "2024-01-01", 1), ("3", "2024-01-02", 1)]
