"""Approximate summaries against exact brute-force answers."""

from __future__ import annotations

import bisect
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tests.helpers import trips, ts
from tripdemand.operators import sketches
from tripdemand.plans import jobs
from tripdemand.sources import feed


def _check_heavy(got: dict, exact: Counter, n: int, phi: float, eps: float) -> None:
    for pair, c in exact.items():
        if c >= phi * n:
            assert pair in got, f"heavy pair {pair} ({c} of {n}) missing"
    for pair, est in got.items():
        true = exact.get(pair, 0)
        assert true >= (phi - eps) * n, f"{pair} reported with true count {true}"
        assert true - eps * n <= est <= true


def test_heavy_flows_with_a_hot_pair_over_many_partitions(spark):
    # Made-up trips: one pair holds a third of the rows, a few are warm, many are rare.
    rows = []
    for i in range(3000):
        if i % 3 == 0:
            pu, do = "1", "2"
        elif i % 10 == 1:
            pu, do = "3", str(4 + i % 4)
        else:
            pu, do = str(100 + i % 500), str(200 + i % 37)
        rows.append({"pu_zone": pu, "do_zone": do, "pickup_ts": ts("2024-03-01 10:00:00")})
    df = trips(spark, rows).repartition(7)
    phi, eps = 0.02, 0.005
    got = {(r.pu_zone, r.do_zone): r.est_count for r in sketches.heavy_flows(df, phi, eps).collect()}
    exact = Counter((r["pu_zone"], r["do_zone"]) for r in rows)
    _check_heavy(got, exact, len(rows), phi, eps)
    assert 1000 - eps * len(rows) <= got[("1", "2")] <= 1000


def test_heavy_flows_keeps_null_zones_apart(spark):
    rows = [{"pu_zone": None, "do_zone": "2"}] * 40 + [{"pu_zone": "None", "do_zone": "2"}] * 30
    rows += [{"pu_zone": str(i), "do_zone": str(i + 1)} for i in range(30)]
    df = trips(spark, rows).repartition(3)
    got = {(r.pu_zone, r.do_zone): r.est_count for r in sketches.heavy_flows(df, 0.2, 0.01).collect()}
    exact = Counter((r["pu_zone"], r["do_zone"]) for r in rows)
    _check_heavy(got, exact, len(rows), 0.2, 0.01)
    assert set(got) == {(None, "2"), ("None", "2")}


def test_heavy_flows_rejects_bad_bounds(spark):
    df = trips(spark, [{"pu_zone": "1", "do_zone": "2"}])
    with pytest.raises(ValueError):
        sketches.heavy_flows(df, phi=0.01, eps=0.01)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_top_flows_meets_its_bounds(spark, folder):
    data_dir = str(data_root() / folder)
    got = {(r.pu_zone, r.do_zone): r.est_count for r in jobs.approx_top_flows(spark, data_dir).collect()}
    t = jobs.inputs(spark, data_dir).trips()
    exact = Counter({(r.pu_zone, r.do_zone): r.n for r in t.groupBy("pu_zone", "do_zone").agg(F.count("*").alias("n")).collect()})
    _check_heavy(got, exact, sum(exact.values()), 0.001, 0.0001)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_duration_quantiles_are_within_rank_error(spark, folder):
    data_dir = str(data_root() / folder)
    t = jobs.inputs(spark, data_dir).trips()
    durations = defaultdict(list)
    for r in sketches.duration_seconds(t).select("pu_zone", "duration").collect():
        durations[r.pu_zone].append(r.duration)
    got = jobs.trip_duration_quantiles(spark, data_dir).collect()
    assert {r.zone_id for r in got} == set(durations)
    for r in got:
        d = sorted(x for x in durations[r.zone_id] if x is not None)
        n = len(durations[r.zone_id])
        assert r.trips == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            if not d:
                assert v is None
                continue
            lo, hi = bisect.bisect_left(d, v), bisect.bisect_right(d, v)
            assert lo < hi, f"{v} is not one of zone {r.zone_id}'s durations"
            target = q * n
            slack = 0.01 * n + 1
            assert lo + 1 - slack <= target <= hi + slack


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_trips_per_day_within_five_percent(spark, folder):
    data_dir = str(data_root() / folder)
    valid = feed.valid_messages(feed.parse_feed(feed.read_feed(spark, f"{data_dir}/trip_feed.parquet")))
    exact = {
        r.day: r.n
        for r in valid.groupBy(F.to_date("pickup_ts").alias("day")).agg(F.count_distinct("trip_uid").alias("n")).collect()
    }
    got = {r.day: r.est_trips for r in jobs.approx_distinct_trips_feed(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert math.isclose(got[day], n, rel_tol=0.05), (day, got[day], n)
