"""Trip record reader: monthly Parquet files with drifting schemas, as one table.

Monthly exports change over time: ids move from int to bigint, counts from
integer to double, the airport fee changes case, surcharges come and go.  The
reader declares one wide schema (``TRIP_SCHEMA``) and conforms every source to
it by column name, ignoring case, before a single ``unionByName``.  Sources
that share a physical schema are read in one scan, so a long list of months
becomes a handful of scans rather than one per file.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Raw column name (lower case) -> output column name, for the renamed columns.
RENAMES = {
    "vendorid": "vendor_id",
    "tpep_pickup_datetime": "pickup_ts",
    "tpep_dropoff_datetime": "dropoff_ts",
    "ratecodeid": "ratecode_id",
    "pulocationid": "pu_zone",
    "dolocationid": "do_zone",
}

# The declared wide schema of a loaded trip, before geometry is attached.
# Zone ids are text; every number is widened to the widest type any export uses.
TRIP_SCHEMA = T.StructType(
    [
        T.StructField("vendor_id", T.LongType()),
        T.StructField("pickup_ts", T.TimestampNTZType()),
        T.StructField("dropoff_ts", T.TimestampNTZType()),
        T.StructField("passenger_count", T.DoubleType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("ratecode_id", T.DoubleType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("pu_zone", T.StringType()),
        T.StructField("do_zone", T.StringType()),
        T.StructField("payment_type", T.LongType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("extra", T.DoubleType()),
        T.StructField("mta_tax", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("improvement_surcharge", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
        T.StructField("airport_fee", T.DoubleType()),
        T.StructField("ehail_fee", T.DoubleType()),
        T.StructField("source_file", T.StringType()),
    ]
)

TRIP_COLUMNS = [f.name for f in TRIP_SCHEMA.fields]
ZONE_COLUMNS = ("pu_zone", "do_zone")
NUMERIC_COLUMNS = [
    f.name
    for f in TRIP_SCHEMA.fields
    if isinstance(f.dataType, (T.LongType, T.DoubleType, T.IntegerType))
]


def output_name(raw: str) -> str:
    """Output column name of a raw trip column: the known renames, else lower case."""
    low = raw.lower()
    return RENAMES.get(low, low)


def _conform_column(df: DataFrame, raw: str | None, field: T.StructField) -> Column:
    if raw is None:
        return F.lit(None).cast(field.dataType).alias(field.name)
    c = F.col(f"`{raw}`")
    if field.name in ZONE_COLUMNS:
        # Ids may arrive as int, bigint or double; the key is the decimal text.
        src = df.schema[raw].dataType
        if isinstance(src, T.StringType):
            return F.trim(c).alias(field.name)
        return c.cast("long").cast("string").alias(field.name)
    return c.cast(field.dataType).alias(field.name)


def conform(df: DataFrame) -> DataFrame:
    """Project one raw trip source onto ``TRIP_SCHEMA``.

    Columns match by output name ignoring case; a column the source lacks is
    NULL; extra columns are dropped.  Types widen to the declared ones.
    """
    by_name: dict[str, str] = {}
    for raw in df.columns:
        by_name.setdefault(output_name(raw), raw)
    return df.select(*[_conform_column(df, by_name.get(f.name), f) for f in TRIP_SCHEMA.fields])


def _paths_by_schema(spark: SparkSession, path: str) -> list[tuple[str, str]]:
    """(schema, path) of everything to read at a path: itself, or its files if their types differ.

    A folder's files may each lack columns that others have, so their schemas
    are merged.  Spark merges columns but not types.
    """
    try:
        return [(_merged(spark, path).schema.json(), path)]
    except (Py4JJavaError, PySparkException) as error:
        if "CANNOT_MERGE_SCHEMAS" not in str(error):
            raise
        files = sorted(spark.read.parquet(path).inputFiles())
        return [(spark.read.parquet(f).schema.json(), f) for f in files]


def _merged(spark: SparkSession, *paths: str) -> DataFrame:
    return spark.read.option("mergeSchema", "true").parquet(*paths)


def _named(df: DataFrame) -> DataFrame:
    if "source_file" in map(output_name, df.columns):
        return df
    return df.withColumn("source_file", F.col("_metadata.file_name"))


def read_raw_trips(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read trip files and folders and conform them to ``TRIP_SCHEMA``, repeats kept, no fill.

    A folder gives the same rows as its files given one by one, whatever
    columns and types each has.  Paths with the same schema are one scan; the
    scans are combined with ``unionByName``.  Without a source_file column, rows
    take the name of their file.
    """
    if isinstance(paths, str):
        paths = [paths]
    groups: dict[str, list[str]] = {}
    for p in paths:
        for schema, part in _paths_by_schema(spark, p):
            groups.setdefault(schema, []).append(part)
    frames = [conform(_named(_merged(spark, *ps))) for ps in groups.values()]
    return union_trips(frames)


def union_trips(frames: Iterable[DataFrame]) -> DataFrame:
    """UNION ALL of conformed trip frames by column name; duplicates stay."""
    frames = list(frames)
    if not frames:
        raise ValueError("no trip sources given")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def fill_missing(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Replace NULL and NaN with 0 in numeric columns only; text and times are untouched."""
    cols = [c for c in (columns or NUMERIC_COLUMNS) if c in df.columns]
    return df.na.fill(0, subset=cols)


def fill_trips(raw: DataFrame) -> DataFrame:
    """Conformed trips with 0 for missing numbers and zone ids."""
    return fill_missing(raw).withColumns({z: F.coalesce(F.col(z), F.lit("0")) for z in ZONE_COLUMNS})


def read_trips(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Loaded trips: conformed, unioned and zero-filled; a NULL zone id becomes '0'."""
    return fill_trips(read_raw_trips(spark, paths))


def side_columns(side: str) -> tuple[str, str]:
    """(timestamp column, zone column) of a trip side: 'pickup' or 'dropoff'."""
    if side == "pickup":
        return "pickup_ts", "pu_zone"
    if side == "dropoff":
        return "dropoff_ts", "do_zone"
    raise ValueError(f"side must be 'pickup' or 'dropoff', not {side!r}")
