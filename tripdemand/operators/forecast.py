"""Recursive day-by-day forecasting per zone.

Each forecast day depends on the predictions of the days before it, so no
window function can express it.  Zones are independent, though: the daily
history is reduced to one seed row per zone (its last seven values and its
mean), and the recursion runs per seed row.  Fixed seasonal models run as a
Spark ``aggregate`` over the horizon, entirely in the JVM; a trained tree
ensemble runs in ``mapInPandas`` over the seed rows (see ``model``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripdemand.functions.calendar import calendar_columns, date_sequence

HORIZON_START = "2025-01-01"
HORIZON_END = "2025-12-31"
HISTORY = 7


def forecast_targets(daily: DataFrame, allowed: DataFrame) -> DataFrame:
    """Allow-listed zone ids that occur in the daily series, each once."""
    observed = daily.select("zone_id").distinct()
    return allowed.select("zone_id").distinct().join(observed, "zone_id", "left_semi")


def forecast_grid(targets: DataFrame, start: str = HORIZON_START, end: str = HORIZON_END) -> DataFrame:
    """Every target zone crossed with every horizon day, with calendar parts."""
    g = targets.select("zone_id", F.explode(date_sequence(start, end)).alias("day"))
    return g.withColumns(calendar_columns("day")).select(
        "zone_id", "day", "dayofweek", "month", "is_weekend"
    )


def forecast_seed(daily: DataFrame, targets: DataFrame, n: int = HISTORY) -> DataFrame:
    """One row per target zone with the tail of its history.

    Columns: zone_id, n_history, last7 (the last min(n, n_history) counts,
    oldest first), hist_mean, lag1, lag7 and rolling_avg (the two fall back
    to hist_mean while fewer than n values exist).  Only the last ``n`` rows
    per zone are collected, so a zone's group stays bounded.
    """
    d = daily.join(targets, "zone_id", "left_semi")
    back = Window.partitionBy("zone_id").orderBy(F.desc("day"))
    ranked = d.withColumn("_rn", F.row_number().over(back))
    g = ranked.groupBy("zone_id").agg(
        F.count("*").alias("n_history"),
        F.avg("trip_count").cast("double").alias("hist_mean"),
        F.array_sort(
            F.collect_list(F.when(F.col("_rn") <= n, F.struct("day", "trip_count")))
        ).alias("_tail"),
    )
    last = F.transform("_tail", lambda s: s["trip_count"])
    g = g.withColumn("last7", last)
    full = F.col("n_history") >= n
    return g.select(
        "zone_id",
        "n_history",
        "last7",
        "hist_mean",
        F.element_at("last7", -1).cast("double").alias("lag1"),
        F.when(full, F.element_at("last7", 1).cast("double")).otherwise(F.col("hist_mean")).alias("lag7"),
        F.when(full, F.aggregate("last7", F.lit(0.0), lambda a, x: a + x) / n)
        .otherwise(F.col("hist_mean"))
        .alias("rolling_avg"),
    )


def _tail(arr: Column, n: int) -> Column:
    # The last min(n, size) elements; slice(a, -n, n) would be empty for a shorter array.
    return F.slice(arr, F.greatest(F.size(arr) - (n - 1), F.lit(1)), n)


def recursive_fixed(
    seed: DataFrame,
    rule: str,
    start: str = HORIZON_START,
    end: str = HORIZON_END,
    n: int = HISTORY,
) -> DataFrame:
    """Day-by-day forecast with a fixed seasonal model, predictions fed back.

    ``rule='lag7'`` predicts the value ``n`` steps back; ``rule='rolling'``
    the mean of the last ``n`` values.  Both use the zone mean while the
    history (actuals plus predictions) holds fewer than ``n`` values.  The
    recursion is a Spark ``aggregate`` over the horizon's days, carrying the
    last ``n`` values and the history length.  Columns: zone_id, day, prediction.
    """
    if rule not in ("lag7", "rolling"):
        raise ValueError(f"rule must be 'lag7' or 'rolling', not {rule!r}")
    days = date_sequence(start, end)
    init = F.struct(
        F.transform("last7", lambda x: x.cast("double")).alias("hist"),
        F.col("n_history").alias("len"),
        F.array().cast("array<double>").alias("preds"),
    )

    def step(acc: Column, _d: Column) -> Column:
        hist, length = acc["hist"], acc["len"]
        if rule == "lag7":
            full = F.element_at(hist, 1)
        else:
            full = F.aggregate(hist, F.lit(0.0), lambda a, x: a + x) / n
        p = F.when(length >= n, full).otherwise(F.col("hist_mean"))
        return F.struct(
            _tail(F.concat(hist, F.array(p)), n).alias("hist"),
            (length + 1).alias("len"),
            F.concat(acc["preds"], F.array(p)).alias("preds"),
        )

    run = seed.select("zone_id", days.alias("_days"), F.aggregate(days, init, step)["preds"].alias("_p"))
    z = run.select("zone_id", F.explode(F.arrays_zip("_days", "_p")).alias("r"))
    return z.select("zone_id", F.col("r._days").alias("day"), F.col("r._p").alias("prediction"))


def backtest_errors(backtest: DataFrame) -> DataFrame:
    """MAE and RMSE of the model and of the seasonal forecast, per zone and overall (zone_id NULL)."""

    def errors(name: str) -> list[Column]:
        off = F.col(name) - F.col("actual")
        return [F.avg(F.abs(off)).alias(f"{name}_mae"), F.sqrt(F.avg(off * off)).alias(f"{name}_rmse")]

    return backtest.rollup("zone_id").agg(*errors("prediction"), *errors("naive"))


def forecast_summary(daily_forecast: DataFrame, zone_col: str = "zone_id") -> DataFrame:
    """Mean prediction per zone over the horizon: <zone_col>, pred_trip_count."""
    return daily_forecast.groupBy(F.col("zone_id").alias(zone_col)).agg(
        F.avg("prediction").alias("pred_trip_count")
    )
