"""Trip message feed: payload parsing, validation and reject reasons.

Each message carries one JSON object.  Payloads are parsed into Spark's
VARIANT type, which keeps each field's JSON type, so a zone id sent as the
number 161 and as the string "161" are both accepted while 161.5 is not.
The parser works the same on a batch DataFrame and on a stream.

Reject reasons, first match wins: ``not_json`` (empty, not JSON, cut off, not
an object, or followed by anything else), ``missing_field`` (a required field absent, null, or an
empty trip_uid), ``bad_time`` (a time not of the form
``YYYY-MM-DD HH:MM:SS`` with 'T' or a space in the middle), ``bad_zone``
(a zone id that is neither a JSON integer nor a string of digits).  Where a
message repeats a key, its last value counts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FEED_SCHEMA = T.StructType(
    [
        T.StructField("feed_offset", T.LongType()),
        T.StructField("feed_partition", T.IntegerType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("payload", T.StringType()),
    ]
)

REQUIRED = ("trip_uid", "pickup_datetime", "dropoff_datetime", "pu_location_id", "do_location_id")
TIME_FORM = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}\z"
REPEATED_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"

# Input of one micro-batch unless a number of files is given.
BATCH_BYTES = 16 << 30

VALID_COLUMNS = [
    "feed_offset",
    "received_at",
    "trip_uid",
    "pickup_ts",
    "dropoff_ts",
    "pu_zone",
    "do_zone",
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "total_amount",
    "payment_type",
]


def _field(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", "variant")


def _present(v: Column, name: str) -> Column:
    f = _field(v, name)
    return f.isNotNull() & ~F.is_variant_null(f)


def _time(v: Column, name: str) -> tuple[Column, Column]:
    f = _field(v, name)
    is_str = F.schema_of_variant(f) == "STRING"
    s = F.try_variant_get(v, f"$.{name}", "string")
    ts = F.when(is_str & s.rlike(TIME_FORM), s.try_cast("timestamp_ntz"))
    return ts, ts.isNotNull()


def _zone(v: Column, name: str) -> tuple[Column, Column]:
    """The zone id as decimal text without leading zeros, however long it is."""
    f = _field(v, name)
    kind = F.schema_of_variant(f)
    digits = F.when(kind == "STRING", F.try_variant_get(v, f"$.{name}", "string"))
    # A variant keeps no more than 38 digits of a number; the payload has them all.
    number = F.when(kind == "BIGINT", F.try_variant_get(v, f"$.{name}", "bigint").cast("string")).when(
        kind.startswith("DECIMAL") | (kind == "DOUBLE"), F.get_json_object("payload", f"$.{name}")
    )
    text = F.when(digits.rlike(r"^[0-9]+\z"), digits).when(number.rlike(r"^-?[0-9]+\z"), number)
    return F.regexp_replace(text, "^0+(?=[0-9])", ""), text.isNotNull()


def _parsed(messages: DataFrame) -> DataFrame:
    """Add ``_v``, the payload as a variant; NULL unless it is exactly one JSON value.

    The parser stops after the first value.  So the payload is read as the first
    of two list items, the second being its own hash: text after the value, or a
    second value, moves or hides the hash.
    """
    check = F.xxhash64("payload")
    pair = F.try_parse_json(F.concat(F.lit("["), "payload", F.lit(","), check.cast("string"), F.lit("]")))
    whole = F.try_variant_get(F.col("_pair"), "$[1]", "bigint") == check
    value = F.when(whole, F.try_variant_get(F.col("_pair"), "$[0]", "variant"))
    return _once(_once(messages, pair, "_pair"), value, "_v")


def _once(df: DataFrame, value: Column, name: str) -> DataFrame:
    """``df`` with a column whose expression the optimizer can't repeat in later filters and projections."""
    return df.select("*", F.explode(F.array(value)).alias(name))


def parse_feed(messages: DataFrame) -> DataFrame:
    """Parse feed messages; keeps every message with ``reason`` NULL when valid.

    Output columns: the valid-trip columns (NULL for rejects), ``reason`` and
    the original ``payload``.  Sets the session to accept repeated JSON keys.
    """
    messages.sparkSession.conf.set(REPEATED_KEYS_CONF, "true")
    m = _parsed(messages)
    v = F.col("_v")
    is_obj = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    uid = F.try_variant_get(v, "$.trip_uid", "string")
    uid_ok = (F.schema_of_variant(_field(v, "trip_uid")) == "STRING") & (F.length(uid) > 0)
    required = uid_ok
    for name in REQUIRED[1:]:
        required = required & _present(v, name)
    pu_ts, pu_ts_ok = _time(v, "pickup_datetime")
    do_ts, do_ts_ok = _time(v, "dropoff_datetime")
    pu, pu_ok = _zone(v, "pu_location_id")
    do, do_ok = _zone(v, "do_location_id")
    reason = (
        F.when(~is_obj, "not_json")
        .when(~F.coalesce(required, F.lit(False)), "missing_field")
        .when(~(pu_ts_ok & do_ts_ok), "bad_time")
        .when(~(pu_ok & do_ok), "bad_zone")
    )
    fields = [
        uid.alias("trip_uid"),
        pu_ts.alias("pickup_ts"),
        do_ts.alias("dropoff_ts"),
        pu.alias("pu_zone"),
        do.alias("do_zone"),
        F.try_variant_get(v, "$.passenger_count", "bigint").alias("passenger_count"),
        F.try_variant_get(v, "$.trip_distance", "double").alias("trip_distance"),
        F.try_variant_get(v, "$.fare_amount", "double").alias("fare_amount"),
        F.try_variant_get(v, "$.total_amount", "double").alias("total_amount"),
        F.try_variant_get(v, "$.payment_type", "bigint").alias("payment_type"),
        reason.alias("reason"),
    ]
    return _once(m, F.struct(*fields), "_trip").select("feed_offset", "received_at", "_trip.*", "payload")


def valid_messages(parsed: DataFrame) -> DataFrame:
    """Accepted messages as typed trip rows; redeliveries stay."""
    return parsed.where(F.col("reason").isNull()).select(*VALID_COLUMNS)


def rejected_messages(parsed: DataFrame) -> DataFrame:
    """Rejected messages with their first failing reason and the payload unchanged."""
    return parsed.where(F.col("reason").isNotNull()).select("feed_offset", "received_at", "reason", "payload")


def first_deliveries(valid: DataFrame) -> DataFrame:
    """One row per trip_uid: its earliest message by (received_at, feed_offset).

    Columns: the valid-trip columns of that message plus ``copies``, the
    number of valid messages carrying the trip_uid.
    """
    order = F.struct("received_at", "feed_offset")
    g = valid.groupBy("trip_uid").agg(
        F.min_by(F.struct(*VALID_COLUMNS), order).alias("_first"), F.count("*").alias("copies")
    )
    return g.select("_first.*", "copies")


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """The feed as a batch DataFrame under the declared message schema."""
    return spark.read.schema(FEED_SCHEMA).parquet(path)


def read_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed as a stream of message files (a folder, a glob or one file).

    A micro-batch takes ``max_files_per_trigger`` files, or else about 16 GB.
    """
    r = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", int(max_files_per_trigger))
    else:
        r = r.option("maxBytesPerTrigger", BATCH_BYTES)
    if os.path.isfile(path):
        # The file source watches folders; a one-file glob watches just this file.
        folder, name = os.path.split(path)
        r = r.option("basePath", folder or ".")
        path = os.path.join(folder, f"[{name[0]}]{name[1:]}")
    return r.parquet(path)
