"""Streaming feed jobs: many micro-batches, restarts and a replayed batch."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tripdemand.sources import feed
from tripdemand.streaming import feed_jobs

T0 = dt.datetime(2024, 12, 1, 8, 0, 0)


def _msg(uid, zone, minute, fare=10.0, do_zone=5):
    # Made-up trip messages for the test.
    p = T0 + dt.timedelta(minutes=minute)
    return json.dumps(
        {
            "trip_uid": uid,
            "pickup_datetime": p.strftime("%Y-%m-%d %H:%M:%S"),
            "dropoff_datetime": (p + dt.timedelta(minutes=10)).strftime("%Y-%m-%dT%H:%M:%S"),
            "pu_location_id": zone,
            "do_location_id": str(do_zone),
            "fare_amount": fare,
            "total_amount": None if fare is None else fare + 2,
        }
    )


def _files():
    """Three delivery files; t1 is redelivered in a later file, t4 arrives a day late."""
    return [
        [(0, _msg("t1", 1, 0)), (1, _msg("t2", 1, 5, fare=None)), (2, "PING")],
        [(3, _msg("t1", 1, 0)), (4, _msg("t3", 2, 70)), (5, _msg("t3", 2, 70))],
        [(6, _msg("t4", 2, 0, do_zone=2)), (7, '{"trip_uid": "x"')],
    ]


def _write(folder, files, upto):
    os.makedirs(folder, exist_ok=True)
    for i, rows in enumerate(files[:upto]):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        if os.path.exists(path):
            continue
        arrival = [T0 + dt.timedelta(minutes=20 + 60 * i + j, days=2 if i == 2 else 0) for j in range(len(rows))]
        t = pa.table(
            {
                "feed_offset": pa.array([o for o, _ in rows], pa.int64()),
                "feed_partition": pa.array([0] * len(rows), pa.int32()),
                "received_at": pa.array(arrival, pa.timestamp("us")),
                "payload": [p for _, p in rows],
            }
        )
        pq.write_table(t, path)
        # Delivery order: the file source picks files up by modification time.
        stamp = T0.timestamp() + 60 * i
        os.utime(path, (stamp, stamp))


@pytest.fixture()
def work(tmp_path):
    src, out = str(tmp_path / "feed"), str(tmp_path / "out")
    return src, out, f"{out}/_checkpoints"


def test_ingest_splits_valid_and_rejected(spark, work):
    src, out, ck = work
    _write(src, _files(), 3)
    trips, bad = feed_jobs.ingest_feed(spark, src, out, ck, max_files_per_trigger=1)
    assert spark.read.parquet(trips).count() == 6
    reasons = Counter(r.reason for r in spark.read.parquet(bad).collect())
    assert reasons == {"not_json": 2}


def test_restart_picks_up_new_files_without_double_counting(spark, work):
    src, out, ck = work
    files = _files()
    keys = {"zone_id": F.col("pu_zone"), "day": F.to_date("pickup_ts")}
    _write(src, files, 2)
    feed_jobs.trip_totals(spark, src, out, ck, keys, "daily", max_files_per_trigger=1)
    _write(src, files, 3)
    got = feed_jobs.trip_totals(spark, src, out, ck, keys, "daily", max_files_per_trigger=1)
    assert {(r.zone_id, str(r.day)): r.trips for r in got.collect()} == {("1", "2024-12-01"): 2, ("2", "2024-12-01"): 2}
    again = feed_jobs.trip_totals(spark, src, out, ck, keys, "daily", max_files_per_trigger=1)
    assert sorted(again.collect()) == sorted(got.collect())


def test_dedup_state_spans_batches(spark, work):
    src, out, ck = work
    _write(src, _files(), 3)
    got = {r.trip_uid: (r.first_offset, r.copies) for r in feed_jobs.dedup_feed(spark, src, out, ck, 1).collect()}
    assert got == {"t1": (0, 2), "t2": (1, 1), "t3": (4, 2), "t4": (6, 1)}


def test_zone_totals_survive_a_replayed_batch(spark, work):
    src, out, ck = work
    _write(src, _files(), 3)
    first = {r.zone_id: r for r in feed_jobs.trip_totals(spark, src, out, ck, {"zone_id": F.col("pu_zone")}, "totals", 1).collect()}
    assert (first["1"].trips, first["1"].fare_total) == (2, 10.0)
    assert first["1"].last_received == T0 + dt.timedelta(minutes=21)
    assert first["2"].trips == 2
    # Forget that the last batch committed: the restart runs it again.
    commits = os.path.join(ck, "totals", "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    again = {r.zone_id: r for r in feed_jobs.trip_totals(spark, src, out, ck, {"zone_id": F.col("pu_zone")}, "totals", 1).collect()}
    assert {z: (r.trips, r.fare_total, r.last_received) for z, r in again.items()} == {
        z: (r.trips, r.fare_total, r.last_received) for z, r in first.items()
    }


def test_an_earlier_message_in_a_later_batch_replaces_the_counted_one(spark, work):
    src, out, ck = work
    # The file that is read first holds messages received later: t1 is counted in
    # zone 9, until its first message says zone 1.
    files = [[(9, _msg("t1", 9, 5, fare=50.0)), (8, _msg("t2", 9, 6, fare=7.0))], [(1, _msg("t1", 1, 0)), (2, _msg("t3", 1, 0))]]
    keys = {"zone_id": F.col("pu_zone")}
    _write(src, files, 1)
    late = os.path.join(src, "part-000.parquet")
    t = pq.read_table(late)
    moved = pa.array([T0 + dt.timedelta(days=1), T0 + dt.timedelta(hours=9)], pa.timestamp("us"))
    pq.write_table(t.set_column(2, "received_at", moved), late)
    os.utime(late, (T0.timestamp(), T0.timestamp()))
    before = feed_jobs.trip_totals(spark, src, out, ck, keys, "totals", 1).collect()
    assert [(r.zone_id, r.trips, r.fare_total) for r in before] == [("9", 2, 57.0)]
    _write(src, files, 2)
    after = {r.zone_id: r for r in feed_jobs.trip_totals(spark, src, out, ck, keys, "totals", 1).collect()}
    assert {z: (r.trips, r.fare_total) for z, r in after.items()} == {"9": (1, 7.0), "1": (2, 20.0)}
    assert after["9"].last_received == T0 + dt.timedelta(hours=9)


def test_late_messages(spark, work):
    src, out, ck = work
    _write(src, _files(), 3)
    late = feed_jobs.late_messages(spark, src, out, ck, max_files_per_trigger=1).collect()
    # t1's redelivery (offset 3) lands 70 minutes after drop-off; t4 (offset 6) two days late.
    got = {r.feed_offset: r.lateness_s for r in late}
    assert got == {3: 4200.0, 6: 2 * 86400 + 130 * 60.0}


def test_stream_counts_equal_batch_counts(spark, mid_dir):
    path = os.path.join(mid_dir, "trip_feed.parquet")
    valid = feed.valid_messages(feed.parse_feed(feed.read_feed(spark, path)))
    firsts = feed.first_deliveries(valid)
    want = {(r.pu_zone, r.do_zone): r.n for r in firsts.groupBy("pu_zone", "do_zone").agg(F.count("*").alias("n")).collect()}
    import tempfile

    out = tempfile.mkdtemp(prefix="tripdemand-od-")
    keys = {"pu_zone": F.col("pu_zone"), "do_zone": F.col("do_zone")}
    got = feed_jobs.trip_totals(spark, path, out, f"{out}/_ck", keys, "od")
    assert {(r.pu_zone, r.do_zone): r.trips for r in got.collect()} == want
