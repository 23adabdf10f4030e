"""Streaming jobs over the trip feed: ingest, dedup, live counts, merged totals.

Every job reads the feed with ``readStream`` under the declared message
schema and keeps its progress in a checkpoint folder, so a stopped job
restarts where it left off.  Sinks are written per micro-batch into folders
named by batch id and overwritten on replay, which makes a batch that is
re-run after a failure land exactly once.

Live totals count each trip once, with the fields of its first message, also
when that message arrives after a later one.  The state store keeps one small
row per trip for good, since a redelivery may come at any time; the jobs use
the RocksDB provider, which keeps state on local disk and saves it to the
checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tripdemand.sources import feed as feed_source


STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _run(df: DataFrame, writer: DataStreamWriter, name: str, checkpoint: str) -> None:
    """Process everything that waits in the source, then stop."""
    df.sparkSession.conf.set(STATE_STORE_CONF, ROCKSDB)
    writer.option("checkpointLocation", f"{checkpoint}/{name}").trigger(availableNow=True).start().awaitTermination()


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def _read(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        if schema is None:
            raise
        return spark.createDataFrame([], schema)


def latest_per_key(updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The newest row per key from update-mode batch outputs (column batch_id)."""
    rest = [c for c in updates.columns if c not in (*keys, "batch_id")]
    newest = updates.groupBy(*keys).agg(F.max_by(F.struct(*rest), "batch_id").alias("_newest"))
    return newest.select(*keys, "_newest.*")


def ingest_feed(
    spark: SparkSession, source: str, out: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> tuple[str, str]:
    """Parse the feed as a stream into a trips table and a quarantine table.

    Returns the two table folders: ``<out>/trips`` (valid messages, one row
    each, redeliveries kept) and ``<out>/quarantine`` (rejects with reason).
    """
    parsed = feed_source.parse_feed(feed_source.read_feed_stream(spark, source, max_files_per_trigger))
    trips_path, bad_path = f"{out}/trips", f"{out}/quarantine"

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        _write_batch(feed_source.valid_messages(batch), trips_path, batch_id)
        _write_batch(feed_source.rejected_messages(batch), bad_path, batch_id)
        batch.unpersist()

    _run(parsed, parsed.writeStream.foreachBatch(sink), "ingest", checkpoint)
    return trips_path, bad_path


def dedup_feed(
    spark: SparkSession, source: str, out: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """One row per trip_uid with its first delivery and its number of copies.

    A streaming aggregation on trip_uid keeps the earliest message by
    (received_at, feed_offset) and the count in the state store across
    micro-batches and restarts; each batch's changed rows are written out,
    and the newest row per trip is the result.
    """
    valid = feed_source.valid_messages(
        feed_source.parse_feed(feed_source.read_feed_stream(spark, source, max_files_per_trigger))
    )
    agg = valid.groupBy("trip_uid").agg(
        F.min(F.struct("received_at", "feed_offset")).alias("_first"), F.count("*").alias("copies")
    )
    path = f"{out}/dedup_updates"
    writer = agg.writeStream.outputMode("update").foreachBatch(lambda b, i: _write_batch(b, path, i))
    _run(agg, writer, "dedup", checkpoint)
    final = latest_per_key(_read(spark, path), ["trip_uid"])
    return final.select("trip_uid", F.col("_first.feed_offset").alias("first_offset"), "copies")


def _totals(trips: DataFrame, keys: Sequence[str]) -> DataFrame:
    return trips.groupBy(*keys).agg(
        F.sum("trips").alias("trips"), F.sum("fare_total").alias("fare_total"), F.max("last_received").alias("last_received")
    )


def trip_totals(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str,
    keys: dict[str, Column],
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Distinct trips of the feed per key, merged into a table once per micro-batch.

    ``keys`` maps key names to expressions over the parsed trip (pickup zone,
    day, hour ...).  Columns: the keys; trips; fare_total, without NULL fares;
    last_received, the latest arrival of a counted message.

    A streaming aggregation keeps each trip's first message by (received_at,
    feed_offset) and the micro-batches that carried the trip.  A batch's new
    first messages go to the log ``<out>/<name>_trips``.  New trips are added to
    the totals of the batch before.  If a trip's first message replaces one
    counted already, the totals are built again from the log instead, since the
    old message's share has to go.

    Totals of even and odd batches lie in two folders: a batch reads one and
    writes the other, so one that runs again after a restart gives the same.
    """
    parsed = feed_source.parse_feed(feed_source.read_feed_stream(spark, source, max_files_per_trigger))
    # The batch's timestamp is in the offset log, so a replayed batch has the same.
    message = feed_source.valid_messages(parsed).select(
        "trip_uid",
        "received_at",
        "feed_offset",
        F.current_timestamp().alias("batch_time"),
        F.struct(
            *[c.alias(k) for k, c in keys.items()],
            F.lit(1).cast("long").alias("trips"),
            F.col("fare_amount").alias("fare_total"),
            F.col("received_at").alias("last_received"),
            F.current_timestamp().alias("first_time"),
        ).alias("trip"),
    )
    per_trip = message.groupBy("trip_uid").agg(
        F.min_by("trip", F.struct("received_at", "feed_offset")).alias("trip"),
        F.min("batch_time").alias("seen"),
        F.max("batch_time").alias("now"),
    )
    firsts = per_trip.where("trip.first_time = now").select("trip_uid", "trip.*", (F.col("seen") < F.col("now")).alias("moved"))
    log, table = f"{out}/{name}_trips", f"{out}/{name}_totals"

    def merge(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        _write_batch(batch.drop("first_time"), log, batch_id)
        new = s.read.schema(batch.drop("first_time").schema).parquet(f"{log}/batch_id={batch_id}")
        if new.where("moved").isEmpty():
            totals = _totals(new, list(keys))
            if batch_id:
                before = s.read.schema(totals.schema).parquet(f"{table}/{(batch_id - 1) % 2}")
                totals = _totals(before.unionByName(totals), list(keys))
        else:
            logged = s.read.parquet(log).where(F.col("batch_id") <= batch_id)
            totals = _totals(latest_per_key(logged, ["trip_uid"]), list(keys))
        totals.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(f"{table}/{batch_id % 2}")

    _run(firsts, firsts.writeStream.outputMode("update").foreachBatch(merge), name, checkpoint)
    types = firsts.select(*keys, "trips", "fare_total", "last_received").schema.add("batch_id", "integer")
    try:
        both = spark.read.schema(types).option("recursiveFileLookup", True).parquet(table)
    except AnalysisException:  # no batch yet
        both = spark.createDataFrame([], types)
    newest = both.where(F.col("batch_id") == both.agg(F.max("batch_id")).scalar()).drop("batch_id")
    return newest.withColumn("fare_total", F.coalesce("fare_total", F.lit(0.0)))


def late_messages(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str,
    threshold_s: float = 3600.0,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Valid deliveries that arrived more than ``threshold_s`` after drop-off.

    A stateless filter written with the exactly-once Parquet file sink.
    """
    valid = feed_source.valid_messages(
        feed_source.parse_feed(feed_source.read_feed_stream(spark, source, max_files_per_trigger))
    )
    lateness = F.timestamp_diff("MICROSECOND", F.col("dropoff_ts"), F.col("received_at")).cast("double") / 1e6
    late = valid.select(
        "feed_offset", "trip_uid", "pu_zone", "dropoff_ts", "received_at", lateness.alias("lateness_s")
    ).where(F.col("lateness_s") > threshold_s)
    path = f"{out}/late"
    _run(late, late.writeStream.format("parquet").option("path", path), "late", checkpoint)
    return _read(spark, path, "feed_offset long, trip_uid string, pu_zone string, dropoff_ts timestamp_ntz, "
                 "received_at timestamp_ntz, lateness_s double")
