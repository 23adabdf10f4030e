"""Daily demand series and the model's features: lags, rolling means, splits, vocabulary.

The daily table has one row per (zone, day) with trips, so its size is set
by zones times days, not by the number of trips.  All per-zone windows share
one partitioning on zone_id, so the whole feature build costs one exchange
after the daily aggregate.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripdemand.functions.calendar import calendar_columns, date_lit, ntz
from tripdemand.functions.numeric import coerce_double
from tripdemand.sources.trips import side_columns

PERIOD_START = "2024-01-01 00:00:00"
PERIOD_END = "2024-11-30 23:59:59"
TRAIN_END = "2024-06-15"
VAL_END = "2024-09-07"
TEST_END = "2024-11-30"
SPLITS = ("train", "val", "test")

# Feature names in the model's vector order: ascending text order, with the
# zone indicators ('loc_<id>') between 'is_weekend' and 'month'.
LEADING_FEATURES = ["dayofweek", "is_weekend"]
TRAILING_FEATURES = ["month", "rolling_avg", "trip_count_lag1", "trip_count_lag7"]
FEATURE_COLUMNS = ["trip_count_lag1", "trip_count_lag7", "rolling_avg"]


def in_period(side: str, start: str = PERIOD_START, end: str = PERIOD_END) -> Column:
    """Whether the timestamp on ``side`` lies in [start, end], both inclusive."""
    ts, _ = side_columns(side)
    return (F.col(ts) >= ntz(start)) & (F.col(ts) <= ntz(end))


def filter_period(
    trips: DataFrame, side: str, start: str = PERIOD_START, end: str = PERIOD_END
) -> DataFrame:
    """Trips whose timestamp on ``side`` lies in [start, end], both inclusive.

    The bounds are timestamp_ntz literals on the raw column, so the filter
    reaches the Parquet scan as a pushed predicate.
    """
    return trips.where(in_period(side, start, end))


def date_range(trips: DataFrame, side: str, start: str = PERIOD_START, end: str = PERIOD_END) -> DataFrame:
    """Earliest and latest in-period timestamp of one side: side, first_ts, last_ts."""
    ts, _ = side_columns(side)
    return filter_period(trips, side, start, end).agg(
        F.lit(side).alias("side"), F.min(ts).alias("first_ts"), F.max(ts).alias("last_ts")
    )


def daily_demand(trips: DataFrame, side: str) -> DataFrame:
    """Trips per (zone_id, day) on one side; days without trips have no row."""
    ts, zone = side_columns(side)
    return trips.groupBy(F.col(zone).alias("zone_id"), F.to_date(ts).alias("day")).agg(
        F.count("*").alias("trip_count")
    )


def zone_mean(daily: DataFrame) -> DataFrame:
    """Each zone's number of observed days and mean trip count over them."""
    return daily.groupBy("zone_id").agg(
        F.count("*").alias("n_days"), F.avg("trip_count").alias("mean_trip_count")
    )


def demand_features(
    daily: DataFrame,
    include_current: bool = True,
    fill_before: str | _dt.date | None = None,
    fill_new: Column | None = None,
    lags: tuple[int, ...] = (1, 7),
    window: int = 7,
) -> DataFrame:
    """Calendar parts, lag counts and a rolling mean per zone and day.

    Positions count rows, not calendar days: a day without trips is skipped.
    ``trip_count_lag{k}`` is the count k rows earlier.  ``rolling_avg`` is the
    mean of the ``window`` rows ending at this row (``include_current=True``)
    or ending just before it (``False``), once that many rows exist.  Missing
    values are filled with the zone's mean count: over all its rows, or, with
    ``fill_before``, over its rows before that day.  A zone without such rows
    takes ``fill_new``, or the mean over all its rows when that is not given.
    """
    w = Window.partitionBy("zone_id").orderBy("day")
    zone = Window.partitionBy("zone_id")
    rn = F.row_number().over(w)
    if fill_before is None:
        m = F.avg("trip_count").over(zone)
    else:
        early = F.when(F.col("day") < date_lit(fill_before), F.col("trip_count"))
        late = F.avg("trip_count").over(zone) if fill_new is None else fill_new
        m = F.coalesce(F.avg(early).over(zone), late)
    cols: dict[str, Column] = dict(calendar_columns("day"))
    cols["_m"] = m.cast("double")
    for k in lags:
        cols[f"trip_count_lag{k}"] = F.lag("trip_count", k).over(w).cast("double")
    if include_current:
        roll = F.when(rn >= window, F.avg("trip_count").over(w.rowsBetween(-(window - 1), 0)))
    else:
        roll = F.when(rn > window, F.avg("trip_count").over(w.rowsBetween(-window, -1)))
    cols["rolling_avg"] = roll.cast("double")
    f = daily.withColumns(cols)
    filled = {c: F.coalesce(F.col(c), F.col("_m")) for c in [f"trip_count_lag{k}" for k in lags] + ["rolling_avg"]}
    return f.withColumns(filled).select(
        "zone_id",
        "day",
        "trip_count",
        "dayofweek",
        "month",
        "is_weekend",
        *[f"trip_count_lag{k}" for k in lags],
        "rolling_avg",
    )


def split_column(
    day: str | Column = "day", train_end: str = TRAIN_END, val_end: str = VAL_END, test_end: str = TEST_END
) -> Column:
    """'train' before train_end, 'val' before val_end, 'test' through test_end, else NULL."""
    d = F.col(day) if isinstance(day, str) else day
    return (
        F.when(d < date_lit(train_end), "train")
        .when(d < date_lit(val_end), "val")
        .when(d <= date_lit(test_end), "test")
    )


def with_split(features: DataFrame, **bounds: str) -> DataFrame:
    """Tag each row with its chronological split."""
    return features.withColumn("split", split_column("day", **bounds))


def split_sizes(tagged: DataFrame) -> DataFrame:
    """Rows per split: always three rows, 0 for an empty split."""
    sums = tagged.agg(
        *[F.sum(F.when(F.col("split") == s, 1).otherwise(0)).cast("long").alias(s) for s in SPLITS]
    )
    pairs = ", ".join(f"'{s}', {s}" for s in SPLITS)
    return sums.selectExpr(f"stack({len(SPLITS)}, {pairs}) as (split, rows)")


def zone_vocabulary(features: DataFrame) -> DataFrame:
    """The one-hot zone vocabulary: zone_id, feature_name ('loc_<id>'), slot.

    Slots number the distinct zones 0, 1, ... in ascending text order of
    feature_name.  The global ordering runs after ``distinct``, so it sees one
    row per zone only.
    """
    z = features.select("zone_id").distinct().withColumn("feature_name", F.concat(F.lit("loc_"), "zone_id"))
    return z.withColumn("slot", (F.row_number().over(Window.orderBy("feature_name")) - 1).cast("int"))


def feature_names(vocab_names: list[str]) -> list[str]:
    """Feature names in vector order for a vocabulary given in slot order."""
    return LEADING_FEATURES + list(vocab_names) + TRAILING_FEATURES


def model_feature_table(tagged: DataFrame, vocab: DataFrame, vocab_size: int) -> DataFrame:
    """Dense feature arrays and labels: zone_id, day, split, label, features.

    The array follows ``feature_names``: dayofweek, is_weekend, one indicator
    per vocabulary slot, month, rolling_avg, trip_count_lag1, trip_count_lag7.
    Missing or non-numeric values become 0.
    """
    j = tagged.join(vocab.select("zone_id", "slot"), "zone_id", "left")
    onehot = F.transform(
        F.sequence(F.lit(0), F.lit(vocab_size - 1)) if vocab_size > 0 else F.array().cast("array<int>"),
        lambda i: F.when(i == F.col("slot"), F.lit(1.0)).otherwise(F.lit(0.0)),
    )
    lead = F.array(*[coerce_double(c) for c in LEADING_FEATURES])
    trail = F.array(*[coerce_double(c) for c in TRAILING_FEATURES])
    return j.select(
        "zone_id",
        "day",
        "split",
        F.col("trip_count").cast("double").alias("label"),
        F.concat(lead, onehot, trail).alias("features"),
    )
