"""The forecasting job: daily counts, features, training, evaluation, forecast.

``DemandForecast`` runs one side ('pickup' or 'dropoff') end to end:

1. filter trips to the modelling period on that side's timestamp and count
   trips per zone and day;
2. build lag and rolling features and the chronological split;
3. train the boosted-tree model with early stopping on the validation split,
   or load it from ``model_dir`` when an earlier run already stored it;
4. report test MAE, RMSE and R-squared;
5. forecast each allow-listed zone day by day through the horizon, feeding
   predictions back, and report each zone's mean;
6. write the forecast CSV and a map layer on a fixed 0-5000 scale.

A model can also be trained and scored on features that never contain the
label or later counts (``leak_free``), or as of an earlier day
(``known_before``), which lets the forecast be held against what happened.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripdemand.functions.calendar import date_lit
from tripdemand.functions.numeric import normalize
from tripdemand.operators import features as feat
from tripdemand.operators import forecast as fc
from tripdemand.operators import model as mdl
from tripdemand.plans.load import TripInputs
from tripdemand.session import bounded_broadcast, checkpoint_dir
from tripdemand.sources import sinks
from tripdemand.sources.zones import filter_zones

FORECAST_SCALE = (0.0, 5000.0)
ZONE_COLUMN = {"pickup": "PULocationID", "dropoff": "DOLocationID"}


@dataclass
class DemandForecast:
    """End-to-end demand forecast for one side of the trips."""

    inputs: TripInputs
    side: str = "pickup"
    params: mdl.BoostParams = field(default_factory=mdl.BoostParams)
    model_dir: str | None = None
    horizon_start: str = fc.HORIZON_START
    horizon_end: str = fc.HORIZON_END
    leak_free: bool = False
    known_before: str | None = None
    _memo: dict = field(default_factory=dict, repr=False)

    def _once(self, key, make):
        if key not in self._memo:
            self._memo[key] = make()
        return self._memo[key]

    # 1-2. series and features
    def period_trips(self) -> DataFrame:
        return feat.filter_period(self.inputs.trips(), self.side)

    def daily(self) -> DataFrame:
        """Trips per zone and day, up to the day before ``known_before``."""
        counts = feat.daily_demand(self.period_trips(), self.side)
        return counts if self.known_before is None else counts.where(F.col("day") < date_lit(self.known_before))

    def features(self) -> DataFrame:
        daily = self.daily()
        if not self.leak_free:
            return feat.demand_features(daily)
        trained = daily.where(F.col("day") < date_lit(feat.TRAIN_END)).agg(F.avg("trip_count")).scalar()
        return feat.demand_features(daily, include_current=False, fill_before=feat.TRAIN_END, fill_new=trained)

    def tagged(self) -> DataFrame:
        return feat.with_split(self.features())

    # 3. model
    def model(self) -> mdl.TrainedModel:
        """The trained model, loaded from ``model_dir`` when stored there already."""
        return self._once("model", self._train_or_load)

    def _train_or_load(self) -> mdl.TrainedModel:
        spark = self.inputs.spark
        if self.model_dir and _exists(spark, f"{self.model_dir}/_COMPLETE"):
            return mdl.load_model(self.model_dir)
        checkpoint_dir(spark)
        tagged = self.tagged().where(F.col("split").isNotNull()).cache()
        m = mdl.fit_demand_model(tagged, self.params)
        tagged.unpersist()
        if self.model_dir:
            mdl.save_model(m, self.model_dir)
            spark.createDataFrame([("ok",)], "s string").write.mode("overwrite").text(f"{self.model_dir}/_COMPLETE")
        return m

    def ensemble(self) -> mdl.TreeEnsemble:
        """The trees up to the best validation round."""
        return self.model().best()

    def validation_curve(self) -> DataFrame:
        return mdl.validation_curve(self.inputs.spark, self.model())

    def model_summary(self) -> DataFrame:
        """One row describing the fitted model."""
        m = self.model()
        rows = [
            (
                self.side,
                m.n_train,
                m.n_val,
                m.rounds_trained,
                m.best_round,
                float(m.val_rmse[m.best_round - 1]) if m.val_rmse else None,
                len(m.vocab) + len(feat.LEADING_FEATURES) + len(feat.TRAILING_FEATURES),
            )
        ]
        return self.inputs.spark.createDataFrame(
            rows,
            "side string, n_train bigint, n_val bigint, rounds_trained int, best_round int, "
            "best_val_rmse double, n_features int",
        )

    # 4. evaluation
    def test_predictions(self) -> DataFrame:
        """Test rows scored with the rounds up to the best validation round."""
        m = self.model()
        vocab = self.inputs.spark.createDataFrame(
            [(z, f"loc_{z}", i) for i, z in enumerate(m.vocab)], "zone_id string, feature_name string, slot int"
        )
        table = feat.model_feature_table(self.tagged(), bounded_broadcast(vocab), len(m.vocab))
        test = table.where(F.col("split") == "test")
        scored = mdl.score_features(test, self.inputs.spark, self.ensemble())
        return scored.select("zone_id", "day", F.col("label").cast("long").alias("trip_count"), "prediction")

    def metrics(self) -> DataFrame:
        return mdl.regression_metrics(self.test_predictions())

    def evaluation(self) -> DataFrame:
        """Test error of the model next to that of each zone's training mean; no row if a split is empty."""
        sizes = {r["split"]: r["rows"] for r in feat.split_sizes(self.tagged()).collect()}
        if not all(sizes.values()):
            none = "side string, n_test bigint, mae double, rmse double, r2 double"
            return self.inputs.spark.createDataFrame([], f"{none}, baseline_mae double, baseline_rmse double")
        naive = mdl.zone_mean_baseline(self.tagged())
        naive = naive.select(F.col("mae").alias("baseline_mae"), F.col("rmse").alias("baseline_rmse"))
        return self.metrics().select(F.lit(self.side).alias("side"), "*").join(naive)

    # 5. forecast
    def targets(self) -> DataFrame:
        allowed = self.inputs.allowed()
        if allowed is None:
            return self.daily().select("zone_id").distinct()
        return fc.forecast_targets(self.daily(), allowed)

    def daily_forecast(self) -> DataFrame:
        seed = fc.forecast_seed(self.daily(), self.targets())
        return self._forecast_from(seed, self.horizon_start, self.horizon_end)

    def _forecast_from(self, seed: DataFrame, start: str, end: str) -> DataFrame:
        m = self.model()
        tasks = min(self.inputs.spark.sparkContext.defaultParallelism, len(m.vocab) // 8 + 1)
        seed = seed.repartition(tasks, "zone_id")
        return mdl.recursive_model_forecast(
            seed, self.inputs.spark, self.ensemble(), m.vocab, start, end
        )

    def forecast_after(self, live: DataFrame, first: str, start: str, end: str) -> DataFrame:
        """Forecast the week from ``start`` to ``end`` with the stored model and live counts since the files end.

        ``live`` counts trips per zone and day (zone_id, day, trip_count); its
        days from ``first`` to the day before ``start`` continue the files'
        history.  Columns: zone_id, day, horizon (from 1), last_week (the live
        count seven days earlier, 0 if none), prediction.  No rows when the
        training or validation split is empty.
        """
        spark = self.inputs.spark
        daily = self.daily()
        splits = {r[0] for r in daily.select(feat.split_column("day")).distinct().collect()}
        if not {"train", "val"} <= splits:
            columns = "zone_id string, day date, horizon int, last_week bigint, prediction double"
            return spark.createDataFrame([], columns)
        since = live.where(F.col("day").between(date_lit(first), F.date_sub(date_lit(start), 1)))
        history = daily.unionByName(since.select("zone_id", "day", "trip_count"))
        seed = fc.forecast_seed(history, fc.forecast_targets(history, self.inputs.allowed()))
        week_on = live.select("zone_id", F.date_add("day", 7).alias("day"), F.col("trip_count").alias("last_week"))
        return self._forecast_from(seed, start, end).join(week_on, ["zone_id", "day"], "left").select(
            "zone_id",
            "day",
            (F.date_diff("day", date_lit(start)) + 1).alias("horizon"),
            F.coalesce("last_week", F.lit(0)).cast("long").alias("last_week"),
            "prediction",
        )

    def forecast(self) -> DataFrame:
        """Mean daily prediction per target zone: <PU|DO>LocationID, pred_trip_count."""
        return fc.forecast_summary(self.daily_forecast(), ZONE_COLUMN[self.side])

    def backtest(self) -> DataFrame:
        """Each horizon day's forecast next to the count of that day and a seasonal forecast.

        Needs ``known_before`` at the start of the horizon.  Columns: zone_id,
        day, horizon (days ahead, from 1), actual (0 on a day without trips),
        prediction and naive (the value seven steps back).  No rows when the
        training or validation split is empty.
        """
        sizes = {r["split"]: r["rows"] for r in feat.split_sizes(self.tagged()).collect()}
        if not (sizes["train"] and sizes["val"]):
            columns = "zone_id string, day date, horizon int, actual bigint, prediction double, naive double"
            return self.inputs.spark.createDataFrame([], columns)
        seed = fc.forecast_seed(self.daily(), self.targets())
        naive = fc.recursive_fixed(seed, "lag7", self.horizon_start, self.horizon_end)
        happened = feat.daily_demand(self.period_trips(), self.side).withColumnRenamed("trip_count", "actual")
        both = self.daily_forecast().join(naive.withColumnRenamed("prediction", "naive"), ["zone_id", "day"])
        return both.join(happened, ["zone_id", "day"], "left").select(
            "zone_id",
            "day",
            (F.date_diff("day", date_lit(self.horizon_start)) + 1).alias("horizon"),
            F.coalesce("actual", F.lit(0)).cast("long").alias("actual"),
            "prediction",
            "naive",
        )

    def hotspots(self) -> DataFrame:
        """Target zones by forecast demand next to their mean so far, each with its rank on both."""
        key = ZONE_COLUMN[self.side]
        seen = feat.zone_mean(self.daily()).select("zone_id", F.col("mean_trip_count").alias("mean_2024"))
        named = self.inputs.zones().where(F.col("zone_id").isNotNull()).groupBy("zone_id").agg(
            F.max_by(F.struct("zone_name", "borough"), "feature_no").alias("z")
        )
        both = self.forecast().select(F.col(key).alias("zone_id"), F.col("pred_trip_count").alias("forecast_2025"))
        both = both.join(seen, "zone_id").join(named, "zone_id", "left")

        def rank(by: str) -> Column:  # over one row per target zone
            return F.row_number().over(Window.orderBy(F.desc(by), "zone_id"))

        return both.select(
            F.lit(self.side).alias("side"),
            "zone_id",
            "z.zone_name",
            "z.borough",
            "mean_2024",
            "forecast_2025",
            (F.col("forecast_2025") - F.col("mean_2024")).alias("change"),
            rank("mean_2024").alias("rank_2024"),
            rank("forecast_2025").alias("rank_2025"),
        )

    # 6. outputs
    def map_layer(self, forecast: DataFrame | None = None) -> DataFrame:
        """Allow-listed zone features joined to the forecast, intensity on 0-5000."""
        f = forecast if forecast is not None else self.forecast()
        key = ZONE_COLUMN[self.side]
        zones = self.inputs.zones()
        allowed = self.inputs.allowed()
        z = filter_zones(zones.where(F.col("zone_id").isNotNull()), allowed)
        j = z.join(f.withColumnRenamed(key, "zone_id"), "zone_id", "inner")
        lo, hi = FORECAST_SCALE
        return j.select(
            "feature_no",
            "zone_id",
            "geometry",
            F.col("pred_trip_count").alias("value"),
            normalize(F.col("pred_trip_count"), F.lit(lo), F.lit(hi)).alias("intensity"),
        )

    def write_outputs(self, out_dir: str) -> dict[str, str]:
        """Write test metrics, the forecast CSV and its map layer under ``out_dir``.

        The per-zone forecast is computed once and checkpointed, then read by
        both the CSV and the layer.  Returns the written folders by name.
        """
        out = out_dir.rstrip("/")
        checkpoint_dir(self.inputs.spark)
        paths = {
            "metrics": f"{out}/{self.side}_metrics",
            "forecast": f"{out}/{self.side}_forecast",
            "layer": f"{out}/{self.side}_forecast_layer",
        }
        sinks.write_csv(self.metrics(), paths["metrics"])
        forecast = self.forecast().checkpoint(eager=True)
        sinks.write_csv(forecast.orderBy(ZONE_COLUMN[self.side]), paths["forecast"])
        sinks.write_geojson(sinks.zone_layer_features(self.map_layer(forecast)), paths["layer"])
        return paths


def compare_depths(spark: SparkSession, tried: dict[int, DemandForecast]) -> DataFrame:
    """Validation error per tree depth, and the test error of the best depth next to the zone mean's.

    The smallest depth wins a tie.  ``test_rmse`` is NULL for the others, whose
    models never see the test split.  No rows when a split is empty.
    """
    columns = (
        "depth int, best_round int, val_rmse double, chosen boolean, test_rmse double, baseline_rmse double"
    )
    sizes = feat.split_sizes(next(iter(tried.values())).tagged())
    if not sizes.where("rows = 0").isEmpty():
        return spark.createDataFrame([], columns)
    rounds = {depth: f.model().best_round for depth, f in tried.items()}
    errors = {depth: float(f.model().val_rmse[rounds[depth] - 1]) for depth, f in tried.items()}
    best = min(errors, key=lambda depth: (errors[depth], depth))
    test = tried[best].evaluation().first()
    rows = [
        (d, rounds[d], errors[d], d == best, test["rmse"] if d == best else None, test["baseline_rmse"]) for d in tried
    ]
    return spark.createDataFrame(rows, columns)


def _exists(spark, path: str) -> bool:
    """Whether a marker written by ``spark.write.text`` exists at ``path``."""
    try:
        spark.read.text(path).limit(1).collect()
        return True
    except AnalysisException:
        return False
