"""Feed payload validation, reject reasons and first deliveries."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from tripdemand.sources import feed

GOOD = {
    "trip_uid": "t1",
    "vendor_id": 2,
    "pickup_datetime": "2024-12-01 00:10:26",
    "dropoff_datetime": "2024-12-01T00:25:39",
    "pu_location_id": 61,
    "do_location_id": "0114",
    "passenger_count": None,
    "trip_distance": 2.9,
    "fare_amount": 19.4,
    "total_amount": 26.7,
    "payment_type": 1,
    "note": "free text",
}


def _with(**kw):
    d = dict(GOOD)
    for k, v in kw.items():
        if v is KeyError:
            d.pop(k)
        else:
            d[k] = v
    return json.dumps(d)


# Made-up messages covering each reject reason.
CASES = [
    (json.dumps(GOOD), None),
    ("", "not_json"),
    ("PING", "not_json"),
    (json.dumps(GOOD)[:40], "not_json"),
    ("[1, 2]", "not_json"),
    (_with(trip_uid=KeyError), "missing_field"),
    (_with(trip_uid=""), "missing_field"),
    (_with(pu_location_id=None), "missing_field"),
    (_with(pu_location_id=KeyError, pickup_datetime="bad"), "missing_field"),
    (_with(pickup_datetime="not-a-time"), "bad_time"),
    (_with(dropoff_datetime="2024-12-01 00:25"), "bad_time"),
    (_with(pickup_datetime="2024-13-45 00:00:00"), "bad_time"),
    (_with(do_location_id=114.5), "bad_zone"),
    (_with(do_location_id="11a"), "bad_zone"),
    (json.dumps(GOOD) + " trailing", "not_json"),
    (json.dumps(GOOD) + "{}", "not_json"),
    (json.dumps(GOOD) + "," + json.dumps(GOOD), "not_json"),
    (json.dumps(GOOD) + "] trailing", "not_json"),
    (_with(do_location_id="161\n"), "bad_zone"),
    (_with(pickup_datetime="2024-12-01 00:10:26\n"), "bad_time"),
    (_with(do_location_id=161.0), "bad_zone"),
    (json.dumps(GOOD)[:-1] + ', "note": "again"}', None),
    (_with(pu_location_id="00" + "7" * 45, do_location_id=int("8" * 45)), None),
    (_with(pu_location_id="000", do_location_id=int("9" * 25)), None),
]


@pytest.fixture(scope="module")
def parsed(spark):
    t = dt.datetime(2024, 12, 1, 1, 0, 0)
    rows = [(i, 0, t, p) for i, (p, _) in enumerate(CASES)]
    return feed.parse_feed(spark.createDataFrame(rows, feed.FEED_SCHEMA)).orderBy("feed_offset").collect()


def test_reasons(parsed):
    assert [r.reason for r in parsed] == [want for _, want in CASES]


def test_valid_row_fields(parsed):
    r = parsed[0]
    assert (r.trip_uid, r.pu_zone, r.do_zone) == ("t1", "61", "114")
    assert r.pickup_ts == dt.datetime(2024, 12, 1, 0, 10, 26)
    assert r.dropoff_ts == dt.datetime(2024, 12, 1, 0, 25, 39)
    assert (r.passenger_count, r.payment_type, r.fare_amount) == (None, 1, 19.4)


def test_long_zone_ids_keep_every_digit(parsed):
    assert [(r.pu_zone, r.do_zone) for r in parsed[-2:]] == [("7" * 45, "8" * 45), ("0", "9" * 25)]


def test_first_delivery_wins(spark):
    base = dt.datetime(2024, 12, 1, 1, 0, 0)
    p = json.dumps(GOOD)
    rows = [(5, 0, base + dt.timedelta(minutes=5), p), (3, 0, base, p), (4, 1, base, p)]
    valid = feed.valid_messages(feed.parse_feed(spark.createDataFrame(rows, feed.FEED_SCHEMA)))
    (r,) = feed.first_deliveries(valid).collect()
    assert (r.feed_offset, r.copies) == (3, 3)


def test_each_message_is_parsed_once(spark, small_dir):
    messages = feed.read_feed(spark, f"{small_dir}/trip_feed.parquet")
    trips = feed.first_deliveries(feed.valid_messages(feed.parse_feed(messages))).where("pu_zone = '7'")
    plan = trips._jdf.queryExecution().optimizedPlan().toString()
    assert plan.lower().count("parsejson(") == 1
