"""Incremental loading: append delivered trip files once, merge per-file daily counts.

A delivered file is the unit of work.  Both jobs write with dynamic
partition overwrite on a ``source_file`` partition, so writing a file's rows
replaces exactly that file's partition: a file is loaded whole or not at all,
and a rerun after a crash rewrites the same partition instead of adding rows.
A ledger of loaded file names, written after the data, decides which files
are new.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripdemand.operators import features as feat
from tripdemand.session import bounded_broadcast, materialize


def _dynamic_overwrite(df: DataFrame, path: str) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("source_file")
        .parquet(path)
    )


def loaded_files(spark: SparkSession, table: str) -> DataFrame:
    """(source_file, loaded_at) of each file in the table's ledger."""
    schema = "source_file string, loaded_at timestamp"
    try:
        return spark.read.schema(schema).parquet(f"{table}/_ledger")
    except AnalysisException:
        return spark.createDataFrame([], schema)


def append_new_files(deliveries: DataFrame, table: str) -> list[str]:
    """Append the rows of every delivered file not loaded yet; returns their names.

    ``deliveries`` holds trip rows with ``source_file`` naming the file they
    came in.  New files are written in one job into their own partitions of
    ``<table>/data``; the ledger ``<table>/_ledger`` is appended afterwards.
    The short ledger goes to the trips, so that a task sorts and writes the part
    it read and never a whole file.
    """
    spark = deliveries.sparkSession
    loaded = bounded_broadcast(loaded_files(spark, table))
    new = deliveries.join(loaded, "source_file", "left_anti")
    names = sorted(r[0] for r in new.select("source_file").distinct().collect())
    if names:
        _dynamic_overwrite(new, f"{table}/data")
        ledger = spark.createDataFrame([(n,) for n in names], "source_file string")
        ledger.withColumn("loaded_at", F.current_timestamp()).write.mode("append").parquet(f"{table}/_ledger")
    return names


def read_loaded(spark: SparkSession, table: str) -> DataFrame:
    """The trips table written by ``append_new_files``."""
    return spark.read.parquet(f"{table}/data")


def merge_daily_counts(trips: DataFrame, table: str, files: list[str] | None = None) -> None:
    """Merge per-file daily pickup counts into ``table``, replacing each file's share.

    Counts are kept per (source_file, zone_id, day), so re-merging a
    corrected file overwrites its own partition and never doubles counts.
    Trips outside the modelling period count as 0 in a row without zone and
    day, and so does each of ``files`` (default: those that ``trips`` has), so a
    file whose corrected version has nothing to count loses its old counts.
    """
    inside = F.coalesce(feat.in_period("pickup"), F.lit(False))
    counted = trips.select(
        "source_file",
        F.when(inside, F.col("pu_zone")).alias("zone_id"),
        F.when(inside, F.to_date("pickup_ts")).alias("day"),
        inside.cast("long").alias("trip"),
    )
    if files is not None:
        named = trips.sparkSession.createDataFrame([(f, None, None, 0) for f in files], counted.schema)
        counted = counted.where(F.col("source_file").isin(files)).union(named)
    per_file = counted.groupBy("source_file", "zone_id", "day").agg(F.sum("trip").alias("trip_count"))
    # A file's counts are few, and one task writes them as one file.
    _dynamic_overwrite(per_file.repartition("source_file"), table)


def current_daily_counts(spark: SparkSession, table: str) -> DataFrame:
    """(zone_id, day, trip_count) summed over the files merged into ``table``."""
    return (
        spark.read.parquet(table)
        .where("trip_count > 0")
        .groupBy("zone_id", "day")
        .agg(F.sum("trip_count").cast("long").alias("trip_count"))
    )


FEATURES = (
    "zone_id string, day date, trip_count long, dayofweek int, month int, is_weekend int, "
    "trip_count_lag1 double, trip_count_lag7 double, rolling_avg double"
)
REACH = 7  # rows that a day's count reaches ahead through lags and means


def _feature_version(spark: SparkSession, table: str) -> int:
    """Number of finished versions of the feature table."""
    try:
        done = spark.read.schema("version int").parquet(f"{table}/versions")
    except AnalysisException:
        return 0
    return done.agg(F.max("version")).first()[0] or 0


def current_features(spark: SparkSession, table: str) -> DataFrame:
    """The model features kept by ``merge_features``, one row per zone and day."""
    version = _feature_version(spark, table)
    if not version:
        return spark.createDataFrame([], FEATURES)
    return spark.read.schema(FEATURES).parquet(f"{table}/features-{version % 2}")


def _reached(daily: DataFrame, stored: DataFrame) -> DataFrame:
    """Daily counts with the zone's mean, and whether the stored features of a row still hold.

    A changed day reaches the next rows of its zone.  It also changes the zone's
    mean, which fills the gaps of the zone's first rows.
    """
    was = stored.select("zone_id", "day", F.col("trip_count").alias("was"))
    changed = daily.join(was, ["zone_id", "day"], "full").where(~F.col("trip_count").eqNullSafe(F.col("was")))
    changes = changed.groupBy("zone_id").agg(F.collect_list("day").alias("changes"))
    zone = Window.partitionBy("zone_id")
    back = F.lag("day", REACH).over(zone.orderBy("day"))
    marked = daily.join(changes, "zone_id", "left").select(
        "*", back.alias("back"), F.avg("trip_count").over(zone).alias("zone_mean")
    )
    within = F.exists("changes", lambda day: day.between(F.col("back"), F.col("day")))
    stale = F.col("changes").isNotNull() & (F.col("back").isNull() | within)
    ahead = zone.orderBy("day").rowsBetween(0, REACH)
    return marked.select("zone_id", "day", "trip_count", "zone_mean", stale.alias("stale")).withColumn(
        "needed", F.max("stale").over(ahead)
    )


def merge_features(trips: DataFrame, table: str, files: list[str] | None = None) -> None:
    """Bring the feature table up to date with delivered files, replacing their earlier trips.

    Only the delivered trips are read.  Their daily counts replace the files'
    share, and the days whose total then differs from the stored table tell
    which features to compute again; the others are taken over.

    Versions alternate between two folders, and one counts once it is finished.
    A run that stops early leaves the version before in place, and the next run
    finds the same differences again.
    """
    spark = trips.sparkSession
    merge_daily_counts(trips, f"{table}/counts", files)
    version, stored = _feature_version(spark, table), current_features(spark, table)
    rows = materialize(_reached(current_daily_counts(spark, f"{table}/counts"), stored), "reached")
    needed = rows.where("needed").drop("stale", "needed")
    # All rows lie after this day, so every gap takes the mean over the whole zone.
    fresh = feat.demand_features(needed, fill_before="0001-01-01", fill_new=F.col("zone_mean"))
    keys = ["zone_id", "day"]
    new = fresh.join(rows.where("stale").select(keys), keys, "left_semi")
    kept = stored.join(rows.where("not stale").select(keys), keys, "left_semi")
    new.unionByName(kept).write.mode("overwrite").parquet(f"{table}/features-{(version + 1) % 2}")
    spark.createDataFrame([(version + 1,)], "version int").write.mode("append").parquet(f"{table}/versions")
