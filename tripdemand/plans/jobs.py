"""Named jobs over a data folder: one function of (spark, data_dir) per result.

A data folder holds the six input tables under fixed names:
``yellow_trips.parquet`` and ``yellow_trips_legacy.parquet`` (monthly trip
exports of two schema generations), ``taxi_zones.parquet`` (GeoJSON features),
``target_zones.parquet`` (the forecast allow-list), ``trip_feed.parquet``
(trip messages from the bus) and ``gps_trips.parquet`` (older trips with
coordinates).  Each job reads what it needs, builds one lazy
plan and returns it; the caller decides when to run it.  Jobs that keep state
or models write under the session's checkpoint folder.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripdemand.operators import demand, features, flows, forecast, locate, model, quality, rhythm, sketches
from tripdemand.plans import describe, incremental
from tripdemand.plans.forecast import DemandForecast, compare_depths
from tripdemand.plans.load import TripInputs, attach_polygons
from tripdemand.session import checkpoint_dir, materialize, scratch_path
from tripdemand.sources import feed as feed_source
from tripdemand.sources import sinks
from tripdemand.sources import zones as zone_source
from tripdemand.sources.trips import TRIP_COLUMNS
from tripdemand.streaming import feed_jobs

TRIP_TABLES = ("yellow_trips.parquet", "yellow_trips_legacy.parquet")
ZONE_TABLE = "taxi_zones.parquet"
TARGET_TABLE = "target_zones.parquet"
FEED_TABLE = "trip_feed.parquet"
GPS_TABLE = "gps_trips.parquet"

FLOW_MIN_TRIPS = 30000
FLOW_TOP_N = 200

# First live day after the monthly files, then the first and last day of the week to forecast.
LIVE_WEEKS = ("2024-12-01", "2024-12-15", "2024-12-21")


def inputs(spark: SparkSession, data_dir: str) -> TripInputs:
    """The trip, zone and allow-list tables of a data folder."""
    d = data_dir.rstrip("/")
    return TripInputs(spark, [f"{d}/{t}" for t in TRIP_TABLES], f"{d}/{ZONE_TABLE}", f"{d}/{TARGET_TABLE}")


def _feed_path(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/{FEED_TABLE}"


# --- loading and zones ------------------------------------------------------


def load_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip with text zone ids, zero-filled numbers and zone polygons."""
    i = inputs(spark, data_dir)
    return attach_polygons(i.trips(), i.polygons())


def read_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed zone features: id, name, borough, geometry type and polygon."""
    return zone_source.read_zone_table(spark, f"{data_dir.rstrip('/')}/{ZONE_TABLE}")


def zone_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planar centroid of every drawable zone."""
    return describe.zone_centroids(inputs(spark, data_dir))


def zone_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone ids carried by more than one feature."""
    return zone_source.zone_id_conflicts(read_zones(spark, data_dir))


def locate_gps_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Older trips with the zone of either end found from its coordinates, written as a table and read back."""
    trips = spark.read.parquet(f"{data_dir.rstrip('/')}/{GPS_TABLE}")
    return materialize(locate.locate_trips(trips, read_zones(spark, data_dir)), "located-trips")


# --- descriptive demand -----------------------------------------------------


def hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups per calendar date and hour, with the weekday."""
    return demand.hourly_demand(inputs(spark, data_dir).trips())


def weekly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average rides per weekday and hour."""
    return describe.weekly_demand(inputs(spark, data_dir))


def weekly_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday-by-hour demand matrix."""
    return describe.weekly_matrix(inputs(spark, data_dir))


def zone_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop-offs against pickups per zone, weekday and hour."""
    return demand.zone_balance(inputs(spark, data_dir).trips())


def zone_week_groups(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Pickup zones in at most ``k`` groups of the same weekly rhythm."""
    return rhythm.group_by_rhythm(rhythm.weekly_profiles(inputs(spark, data_dir).trips()), k)


def demand_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly pickups and drop-offs per zone, borough and city, with the change from the month before."""
    daily = (_daily(spark, data_dir, side) for side in ("pickup", "dropoff"))
    return demand.demand_report(*daily, read_zones(spark, data_dir))


def observed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct pickup dates."""
    return demand.observed_days(inputs(spark, data_dir).trips())


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar parts of every pickup date."""
    return demand.calendar_features(inputs(spark, data_dir).trips())


def zone_demand_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average daily pickups per pickup zone with its polygon."""
    return describe.zone_demand(inputs(spark, data_dir), "pickup", "average")


def zone_demand_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average daily drop-offs per drop-off zone (over pickup dates) with its polygon."""
    return describe.zone_demand(inputs(spark, data_dir), "dropoff", "average")


def zone_total_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total pickups per pickup zone with its polygon."""
    return describe.zone_demand(inputs(spark, data_dir), "pickup", "total")


def zone_total_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total drop-offs per drop-off zone with its polygon."""
    return describe.zone_demand(inputs(spark, data_dir), "dropoff", "total")


def zone_demand_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map layer of average daily pickups with a 0-1 intensity."""
    return describe.zone_demand_layer(inputs(spark, data_dir))


def unknown_zone_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups and drop-offs in zones the map cannot draw."""
    return describe.unknown_zone_trips(inputs(spark, data_dir))


# --- flows ------------------------------------------------------------------


def od_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per directed origin-destination pair."""
    return flows.od_counts(inputs(spark, data_dir).trips())


def top_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Busiest drawable flows with centroids and widths."""
    return describe.top_flows(inputs(spark, data_dir), FLOW_MIN_TRIPS, FLOW_TOP_N)


def flow_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bundled flow map."""
    return describe.flow_map(inputs(spark, data_dir), FLOW_MIN_TRIPS, FLOW_TOP_N)


def flow_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bundled flows as a layer with a 0-1 intensity."""
    return describe.flow_layer(inputs(spark, data_dir), FLOW_MIN_TRIPS, FLOW_TOP_N)


def flow_map_change(
    spark: SparkSession, data_dir: str, min_trips: int = FLOW_MIN_TRIPS, top_n: int = FLOW_TOP_N
) -> DataFrame:
    """The busiest flows of the older trips or of today's, with their share of trips then and now."""
    return describe.flow_map_change(inputs(spark, data_dir), locate_gps_trips(spark, data_dir), min_trips, top_n)


def approx_top_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heavy-hitter pairs (share >= 0.1%) from one bounded-memory pass."""
    return sketches.heavy_flows(inputs(spark, data_dir).trips(), phi=0.001, eps=0.0001)


def trip_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate duration median, p90 and p99 per pickup zone."""
    return sketches.duration_quantiles(inputs(spark, data_dir).trips())


# --- modelling series and features -------------------------------------------


def _period_trips(spark: SparkSession, data_dir: str, side: str) -> DataFrame:
    t = features.filter_period(inputs(spark, data_dir).trips(), side)
    return t.select("pickup_ts", "dropoff_ts", "pu_zone", "do_zone")


def period_trips_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips picked up inside the modelling period."""
    return _period_trips(spark, data_dir, "pickup")


def period_trips_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips dropped off inside the modelling period."""
    return _period_trips(spark, data_dir, "dropoff")


def date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last in-period timestamp of each side."""
    t = inputs(spark, data_dir).trips()
    return features.date_range(t, "pickup").unionByName(features.date_range(t, "dropoff"))


def _daily(spark: SparkSession, data_dir: str, side: str) -> DataFrame:
    t = inputs(spark, data_dir).trips()
    return features.daily_demand(features.filter_period(t, side), side)


def daily_demand_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups per zone and day in the modelling period."""
    return _daily(spark, data_dir, "pickup")


def daily_demand_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop-offs per zone and day in the modelling period, by drop-off time."""
    return _daily(spark, data_dir, "dropoff")


def zone_mean_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean daily pickups per zone over its observed days."""
    return features.zone_mean(_daily(spark, data_dir, "pickup"))


def demand_features_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lag, rolling and calendar features of daily pickups."""
    return features.demand_features(_daily(spark, data_dir, "pickup"))


def demand_features_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lag, rolling and calendar features of daily drop-offs."""
    return features.demand_features(_daily(spark, data_dir, "dropoff"))


def demand_features_no_leak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup features whose rolling mean and fill values use no future rows."""
    return features.demand_features(
        _daily(spark, data_dir, "pickup"), include_current=False, fill_before=features.TRAIN_END
    )


def demand_features_no_leak_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop-off features whose rolling mean and fill values use no future rows."""
    return features.demand_features(
        _daily(spark, data_dir, "dropoff"), include_current=False, fill_before=features.TRAIN_END
    )


def _tagged(spark: SparkSession, data_dir: str, side: str = "pickup") -> DataFrame:
    return features.with_split(features.demand_features(_daily(spark, data_dir, side)))


def split_sizes_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the pickup feature table per chronological split."""
    return features.split_sizes(_tagged(spark, data_dir))


def split_sizes_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the drop-off feature table per chronological split."""
    return features.split_sizes(_tagged(spark, data_dir, "dropoff"))


def zone_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pickup model's one-hot zone vocabulary with slots."""
    return features.zone_vocabulary(_tagged(spark, data_dir))


def zone_vocabulary_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """The drop-off model's one-hot zone vocabulary with slots."""
    return features.zone_vocabulary(_tagged(spark, data_dir, "dropoff"))


def model_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense feature arrays and labels of the pickup model, tagged by split."""
    tagged = _tagged(spark, data_dir)
    vocab = features.zone_vocabulary(tagged)
    size = vocab.count()
    return features.model_feature_table(tagged, F.broadcast(vocab) if size <= 100_000 else vocab, size)


def zone_mean_baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test error of predicting each zone's training mean."""
    return model.zone_mean_baseline(_tagged(spark, data_dir))


# --- forecasting --------------------------------------------------------------


def forecast_targets_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow-listed zones that occur in the daily pickup series."""
    i = inputs(spark, data_dir)
    return forecast.forecast_targets(_daily(spark, data_dir, "pickup"), i.allowed())


def forecast_targets_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow-listed zones that occur in the daily drop-off series."""
    i = inputs(spark, data_dir)
    return forecast.forecast_targets(_daily(spark, data_dir, "dropoff"), i.allowed())


def forecast_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every target zone crossed with every day of 2025."""
    return forecast.forecast_grid(forecast_targets_pickup(spark, data_dir))


def forecast_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tail of each target zone's pickup history."""
    return forecast.forecast_seed(_daily(spark, data_dir, "pickup"), forecast_targets_pickup(spark, data_dir))


def forecast_seed_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tail of each target zone's drop-off history."""
    return forecast.forecast_seed(_daily(spark, data_dir, "dropoff"), forecast_targets_dropoff(spark, data_dir))


def recursive_forecast_lag7(spark: SparkSession, data_dir: str) -> DataFrame:
    """2025 forecast with the seasonal model 'value seven steps back'."""
    return forecast.recursive_fixed(forecast_seed(spark, data_dir), "lag7")


def recursive_forecast_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """2025 forecast with the model 'mean of the last seven values'."""
    return forecast.recursive_fixed(forecast_seed(spark, data_dir), "rolling")


_MODELS: dict[tuple[str, str], DemandForecast] = {}


def _data_fingerprint(spark: SparkSession, data_dir: str) -> list:
    """Number, size and a digest of the trip files, from their listing on any storage."""
    paths = [f"{data_dir.rstrip('/')}/{t}" for t in TRIP_TABLES]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    listed = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    return [str(v) for v in files.agg(F.count("*"), F.sum("length"), F.sum(listed)).first()]


def demand_forecast(
    spark: SparkSession, data_dir: str, side: str, params: model.BoostParams | None = None, **variant
) -> DemandForecast:
    """The forecaster of one side, sharing its trained model with later jobs.

    The model is stored under the checkpoint folder by a key of the inputs,
    the side and the settings, so scoring, evaluation and forecasting jobs of
    the same inputs load it instead of training again.  ``variant`` sets other
    fields of ``DemandForecast``.
    """
    p = params or model.BoostParams()
    key = json.dumps([_data_fingerprint(spark, data_dir), side, p.fingerprint(), variant], sort_keys=True)
    digest = hashlib.sha1(key.encode()).hexdigest()[:16]
    # A forecaster belongs to the application that made it; another loads the stored model.
    name = (spark.sparkContext.applicationId, digest)
    if name not in _MODELS:
        model_dir = f"{checkpoint_dir(spark)}/models/{side}-{digest}"
        _MODELS[name] = DemandForecast(inputs(spark, data_dir), side, p, model_dir, **variant)
    return _MODELS[name]


def train_demand_model_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit (or load) the pickup model; one row describing it."""
    return demand_forecast(spark, data_dir, "pickup").model_summary()


def train_demand_model_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit (or load) the drop-off model; one row describing it."""
    return demand_forecast(spark, data_dir, "dropoff").model_summary()


def validation_curve_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation RMSE per boosting round of the pickup model."""
    return demand_forecast(spark, data_dir, "pickup").validation_curve()


def validation_curve_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation RMSE per boosting round of the drop-off model."""
    return demand_forecast(spark, data_dir, "dropoff").validation_curve()


def predict_test_split_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup model predictions for the test split."""
    return demand_forecast(spark, data_dir, "pickup").test_predictions()


def predict_test_split_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop-off model predictions for the test split."""
    return demand_forecast(spark, data_dir, "dropoff").test_predictions()


def evaluate_demand_model_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out MAE, RMSE and R-squared of the pickup model."""
    return demand_forecast(spark, data_dir, "pickup").metrics()


def evaluate_demand_model_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out MAE, RMSE and R-squared of the drop-off model."""
    return demand_forecast(spark, data_dir, "dropoff").metrics()


def forecast_demand_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean 2025 daily pickups per target zone from the recursive forecast."""
    return demand_forecast(spark, data_dir, "pickup").forecast()


def forecast_demand_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean 2025 daily drop-offs per target zone from the recursive forecast."""
    return demand_forecast(spark, data_dir, "dropoff").forecast()


def forecast_map_layer_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow-listed zone shapes with their 2025 pickup forecast, on a 0-5000 scale."""
    return demand_forecast(spark, data_dir, "pickup").map_layer()


def forecast_map_layer_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow-listed zone shapes with their 2025 drop-off forecast, on a 0-5000 scale."""
    return demand_forecast(spark, data_dir, "dropoff").map_layer()


def evaluate_without_leakage(
    spark: SparkSession, data_dir: str, params: model.BoostParams | None = None
) -> DataFrame:
    """Test error of both sides' models on features without the label, next to the zone mean's."""
    sides = [demand_forecast(spark, data_dir, s, params, leak_free=True).evaluation() for s in ("pickup", "dropoff")]
    return sides[0].union(sides[1])


def tune_demand_model(
    spark: SparkSession, data_dir: str, depths: Sequence[int] = (4, 6, 10), params: model.BoostParams | None = None
) -> DataFrame:
    """Pickup models of several tree depths by validation error; only the best one meets the test split."""
    settings = {d: replace(params or model.BoostParams(), max_depth=d) for d in sorted(set(depths))}
    tried = {d: demand_forecast(spark, data_dir, "pickup", p, leak_free=True) for d, p in settings.items()}
    return compare_depths(spark, tried)


def forecast_next_week(spark: SparkSession, data_dir: str, params: model.BoostParams | None = None) -> DataFrame:
    """Pickups per target zone for the week after the newest live data, from monthly files and message feed."""
    live = materialize(stream_daily_demand(spark, data_dir).withColumnRenamed("trips", "trip_count"), "live-days")
    return demand_forecast(spark, data_dir, "pickup", params).forecast_after(live, *LIVE_WEEKS)


def backtest_forecast(spark: SparkSession, data_dir: str, params: model.BoostParams | None = None) -> DataFrame:
    """The last 85 days' pickups forecast from the days before, next to what happened."""
    past = {"known_before": features.VAL_END, "horizon_start": features.VAL_END, "horizon_end": features.TEST_END}
    return demand_forecast(spark, data_dir, "pickup", params, **past).backtest()


def demand_hotspots_2025(spark: SparkSession, data_dir: str, params: model.BoostParams | None = None) -> DataFrame:
    """Target zones ranked by their 2025 forecast and by their 2024 mean, for both sides."""
    pickup, dropoff = (demand_forecast(spark, data_dir, side, params).hotspots() for side in ("pickup", "dropoff"))
    return pickup.union(dropoff)


def forecast_csv_pickup(spark: SparkSession, data_dir: str, params: model.BoostParams | None = None) -> DataFrame:
    """The pickup forecast written as one CSV file and read back, with its header line."""
    path = scratch_path(spark, "forecast-csv")
    sinks.write_csv(demand_forecast(spark, data_dir, "pickup", params).forecast(), path)
    lines = spark.read.text(path).select("value", F.col("_metadata.file_path").alias("file"))
    header = lines.where(F.col("value").startswith("PULocationID"))
    first, files = header.agg(F.first("value"), F.count_distinct("file")).first()
    rows = spark.read.csv(path, header=True, schema="PULocationID string, pred_trip_count double")
    return rows.withColumns({"header": F.lit(first), "files": F.lit(files).cast("long")})


# --- data quality ---------------------------------------------------------------


def trip_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-file validation report."""
    return describe.trip_quality_report(inputs(spark, data_dir))


def quarantine_bad_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips failing at least one load rule, with the reasons; good and bad trips are written apart."""
    out, i = scratch_path(spark, "trips-checked"), inputs(spark, data_dir)
    quality.write_quarantine_split(describe.quarantine_bad_trips(i), out)
    return quality.read_quarantine_split(spark, out, i.trips()).where("status = 'quarantined'").select(
        "pickup_ts", "dropoff_ts", "pu_zone", "do_zone", "total_amount", "source_file", "reasons"
    )


def dedupe_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct trip records with their copy counts, written as a table."""
    d = materialize(quality.dedupe(inputs(spark, data_dir).raw_trips()), "trips-distinct")
    return d.select(
        "vendor_id", "pickup_ts", "dropoff_ts", "pu_zone", "do_zone", "passenger_count",
        "trip_distance", "total_amount", "source_file", "copies",
    )


def curate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips without exact copies that pass every load rule; the others are written apart."""
    i, out = inputs(spark, data_dir), scratch_path(spark, "trips-curated")
    return quality.curate(i.raw_trips(), i.mapped_ids(), out).where("status = 'clean'").select(TRIP_COLUMNS)


def late_and_stray_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose pickup month is not their file's month."""
    return quality.late_and_stray(inputs(spark, data_dir).raw_trips())


def incremental_month_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every delivered file once (run twice to show a rerun adds nothing)."""
    table = scratch_path(spark, "trips-incremental")
    deliveries = inputs(spark, data_dir).trips()
    incremental.append_new_files(deliveries, table)
    incremental.append_new_files(deliveries, table)
    loaded = incremental.read_loaded(spark, table)
    return loaded.groupBy("source_file").agg(F.count("*").alias("rows"))


def zone_daily_demand_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily pickups per zone kept current by per-file merges (each merged twice)."""
    table = scratch_path(spark, "zone-daily")
    trips = inputs(spark, data_dir).trips()
    incremental.merge_daily_counts(trips, table)
    incremental.merge_daily_counts(trips, table)
    return incremental.current_daily_counts(spark, table)


def demand_features_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pickup features kept current while monthly files arrive one by one, the first one twice."""
    table = scratch_path(spark, "features")
    trips = inputs(spark, data_dir).trips()
    files = sorted(r[0] for r in trips.select("source_file").distinct().collect())
    for name in files + files[:1]:
        incremental.merge_features(trips.where(F.col("source_file") == name), table, [name])
    return incremental.current_features(spark, table)


# --- the message feed -------------------------------------------------------------


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_source.parse_feed(feed_source.read_feed(spark, _feed_path(data_dir)))


def feed_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid feed messages as typed trips, parsed by the streaming ingest job."""
    out = scratch_path(spark, "feed")
    trips, _ = feed_jobs.ingest_feed(spark, _feed_path(data_dir), out, f"{out}/_checkpoints")
    return spark.read.parquet(trips).select(*feed_source.VALID_COLUMNS)


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected feed messages with the first reason, from the streaming ingest job."""
    out = scratch_path(spark, "feed")
    _, bad = feed_jobs.ingest_feed(spark, _feed_path(data_dir), out, f"{out}/_checkpoints")
    return spark.read.parquet(bad).select("feed_offset", "received_at", "reason", "payload")


def feed_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per trip in the feed: first delivery and copies."""
    out = scratch_path(spark, "feed-dedup")
    return feed_jobs.dedup_feed(spark, _feed_path(data_dir), out, f"{out}/_checkpoints")


def approx_distinct_trips_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct trips per pickup date in the feed."""
    return sketches.distinct_trips_per_day(feed_source.valid_messages(_feed(spark, data_dir)))


def _trip_totals(spark: SparkSession, data_dir: str, name: str, keys: dict[str, Column]) -> DataFrame:
    out = scratch_path(spark, f"feed-{name}")
    return feed_jobs.trip_totals(spark, _feed_path(data_dir), out, f"{out}/_checkpoints", keys, name)


def stream_daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming distinct trips per pickup zone and pickup day."""
    keys = {"zone_id": F.col("pu_zone"), "day": F.to_date("pickup_ts")}
    return _trip_totals(spark, data_dir, "daily", keys).select(*keys, "trips")


def stream_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming distinct trips per pickup zone and pickup hour."""
    keys = {"zone_id": F.col("pu_zone"), "window_start": F.date_trunc("hour", "pickup_ts").cast("timestamp_ntz")}
    return _trip_totals(spark, data_dir, "hourly", keys).select(*keys, "trips")


def stream_demand_vs_usual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streamed pickups per zone and hour next to what is usual there at that time of the week."""
    past = features.filter_period(inputs(spark, data_dir).trips(), "pickup")
    hourly = past.groupBy(
        F.col("pu_zone").alias("zone_id"), F.to_date("pickup_ts").alias("date"), F.hour("pickup_ts").alias("hour")
    ).agg(F.count("*").alias("rides"))
    return demand.against_usual(stream_hourly_demand(spark, data_dir), hourly)


def stream_od_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming distinct trips per origin-destination pair."""
    keys = {"pu_zone": F.col("pu_zone"), "do_zone": F.col("do_zone")}
    return _trip_totals(spark, data_dir, "od", keys).select(*keys, F.col("trips").alias("trip_count"))


def stream_late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid deliveries that arrived over an hour after drop-off."""
    out = scratch_path(spark, "feed-late")
    return feed_jobs.late_messages(spark, _feed_path(data_dir), out, f"{out}/_checkpoints")


def stream_zone_totals_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-zone trip, fare and last-arrival totals merged per micro-batch."""
    return _trip_totals(spark, data_dir, "zones", {"zone_id": F.col("pu_zone")})
