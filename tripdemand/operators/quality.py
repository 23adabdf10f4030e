"""Load-time data quality: validation reports, quarantine, exact dedup, late rows.

Exact-copy detection needs every row to meet its twins, so it costs one
shuffle on the full row.  Everything else in the report rides on that same
aggregate: rule flags are functions of the row, so they are counted per
distinct row and weighted by its number of copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripdemand.functions.calendar import ntz
from tripdemand.operators.features import PERIOD_END, PERIOD_START
from tripdemand.sources.trips import TRIP_COLUMNS, fill_trips

# Rows that one task compares for exact copies, about 100 MB of them.
ROWS_PER_TASK = 1 << 18

QUARANTINE_RULES = ("outside_period", "dropoff_before_pickup", "unmapped_zone", "negative_total")


def file_month(source_file: str | Column = "source_file") -> Column:
    """'YYYY-MM' from a file name like 'trips_2024-03.parquet'; NULL when it has none."""
    c = F.col(source_file) if isinstance(source_file, str) else source_file
    m = F.regexp_extract(c, r"(\d{4}-\d{2})", 1)
    return F.when(m != "", m)


def pickup_month(ts: str | Column = "pickup_ts") -> Column:
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(c, "yyyy-MM")


def _mark_mapped(df: DataFrame, mapped_ids: DataFrame) -> DataFrame:
    ids = mapped_ids.select("zone_id").withColumn("_ok", F.lit(True))
    pu = ids.select(F.col("zone_id").alias("pu_zone"), F.col("_ok").alias("_pu_ok"))
    do = ids.select(F.col("zone_id").alias("do_zone"), F.col("_ok").alias("_do_ok"))
    out = df.join(pu, "pu_zone", "left").join(do, "do_zone", "left")
    return out.withColumn("unmapped", F.col("_pu_ok").isNull() | F.col("_do_ok").isNull()).drop(
        "_pu_ok", "_do_ok"
    )


def trip_quality_report(raw: DataFrame, mapped_ids: DataFrame) -> DataFrame:
    """Per source file: rows, extra exact copies and rows breaking each rule.

    ``raw`` is conformed but not zero-filled, so missing passenger counts are
    still NULL.  Rows are grouped once on all their columns (NULL equals NULL);
    each distinct row then carries its copy count into the per-file sums.
    """
    d = _mark_mapped(dedupe(raw).withColumnRenamed("copies", "_n"), mapped_ids)
    n = F.col("_n")

    def weighted(cond: Column) -> Column:
        return F.sum(F.when(cond, n).otherwise(0)).cast("long")

    outside = F.coalesce(pickup_month() != file_month(), F.lit(True))
    return d.groupBy("source_file").agg(
        F.sum(n).cast("long").alias("rows"),
        F.sum(n - 1).cast("long").alias("extra_copies"),
        weighted(outside).alias("outside_month"),
        weighted(F.col("dropoff_ts") < F.col("pickup_ts")).alias("dropoff_before_pickup"),
        weighted(F.col("trip_distance") <= 0).alias("zero_distance"),
        weighted(F.col("total_amount") < 0).alias("negative_total"),
        weighted(F.col("unmapped")).alias("unmapped_zone"),
        weighted(F.col("passenger_count").isNull()).alias("missing_passengers"),
    )


def quarantine_reasons(
    trips: DataFrame, mapped_ids: DataFrame, start: str = PERIOD_START, end: str = PERIOD_END
) -> DataFrame:
    """Trips with ``reasons``: every failed rule in rule order (empty when clean).

    Rules: outside_period, dropoff_before_pickup, unmapped_zone, negative_total.
    """
    t = _mark_mapped(trips, mapped_ids)
    inside = (F.col("pickup_ts") >= ntz(start)) & (F.col("pickup_ts") <= ntz(end))
    checks = [
        F.when(~F.coalesce(inside, F.lit(False)), F.lit("outside_period")),
        F.when(F.col("dropoff_ts") < F.col("pickup_ts"), F.lit("dropoff_before_pickup")),
        F.when(F.col("unmapped"), F.lit("unmapped_zone")),
        F.when(F.col("total_amount") < 0, F.lit("negative_total")),
    ]
    reasons = F.filter(F.array(*checks), lambda r: r.isNotNull())
    return t.withColumn("reasons", reasons).drop("unmapped")


def quarantined(tagged: DataFrame) -> DataFrame:
    """Rows that failed at least one rule."""
    return tagged.where(F.size("reasons") > 0)


def clean(tagged: DataFrame) -> DataFrame:
    """Rows that passed every rule, without the reasons column."""
    return tagged.where(F.size("reasons") == 0).drop("reasons")


def write_quarantine_split(tagged: DataFrame, path: str) -> tuple[str, str]:
    """Write clean and quarantined rows in one pass, as two tables under ``path``.

    The rows are written once, partitioned by status, so the input is scanned
    a single time; ``<path>/status=clean`` holds the clean trips and
    ``<path>/status=quarantined`` the failed rows with their reasons.
    """
    status = F.when(F.size("reasons") > 0, "quarantined").otherwise("clean")
    tagged.withColumn("status", status).write.mode("overwrite").partitionBy("status").parquet(path)
    return f"{path}/status=clean", f"{path}/status=quarantined"


def read_quarantine_split(spark: SparkSession, path: str, trips: DataFrame) -> DataFrame:
    """Both tables under ``path`` with their ``status``; ``trips`` gives the columns, as either may be empty."""
    columns = T.StructType(trips.schema.fields + [T.StructField("reasons", T.ArrayType(T.StringType()))])
    return spark.read.schema(columns.add("status", "string")).parquet(path)


def dedupe(raw: DataFrame) -> DataFrame:
    """One row per distinct trip record with ``copies``, the rows it stands for.

    Counts the rows first and deals them to as many tasks as they need, whatever
    the session's number of shuffle partitions.
    """
    cols = [c for c in TRIP_COLUMNS if c in raw.columns]
    # Grouping rounds -0.0 to 0.0, so rows dealt by a fraction would be dealt out again.
    whole = [c for c in cols if raw.schema[c].dataType != T.DoubleType()]
    tasks = raw.count() // ROWS_PER_TASK + 1
    return raw.repartition(tasks, *whole).groupBy(*cols).agg(F.count("*").alias("copies"))


def curate(raw: DataFrame, mapped_ids: DataFrame, path: str) -> DataFrame:
    """Write trips without exact copies, good and bad ones apart, and read both back with their ``status``.

    Copies are found before missing values are filled.  ``copies`` counts the
    input rows each trip stands for.  A rerun replaces both tables.
    """
    trips = fill_trips(dedupe(raw))
    write_quarantine_split(quarantine_reasons(trips, mapped_ids), path)
    return read_quarantine_split(raw.sparkSession, path, trips)


def curation_report(curated: DataFrame) -> DataFrame:
    """One row for the result of ``curate``: input rows, removed copies, quarantined and curated trips."""
    return curated.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).alias("input_rows"),
        F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias("removed_copies"),
        F.count_if(F.col("status") == "quarantined").alias("quarantined"),
        F.count_if(F.col("status") == "clean").alias("curated"),
    )


def late_and_stray(raw: DataFrame) -> DataFrame:
    """Rows per (source_file, pickup_month) where the pickup month is not the file's month."""
    t = raw.select("source_file", pickup_month().alias("pickup_month"), file_month().alias("_fm"))
    off = t.where(~F.coalesce(F.col("pickup_month") == F.col("_fm"), F.lit(False)))
    return off.groupBy("source_file", "pickup_month").agg(F.count("*").alias("rows"))
