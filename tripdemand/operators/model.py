"""The demand model: one boosted regression-tree ensemble for all zones.

Training (``boosting``) follows a patience rule: it stops ``patience`` rounds
after the best validation round, and the model keeps the rounds up to that one.

Scoring and the recursive forecast, which needs a prediction per zone and day,
walk the trees for whole Arrow batches at a time inside ``mapInPandas``.
"""

from __future__ import annotations

import datetime as _dt
import io
import json
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripdemand.operators.boosting import TreeEnsemble, boost
from tripdemand.operators.features import LEADING_FEATURES, TRAILING_FEATURES, zone_vocabulary
from tripdemand.workers import ship_by_value


@dataclass
class BoostParams:
    """Training settings of the demand forecaster: 500 rounds of depth 10, rate 0.05, sampling 0.8, patience 50.

    ``subsample`` draws rows and ``colsample`` features, anew for each tree.
    ``leaf_penalty`` counts as that many rows without a residual in each leaf.
    """

    max_rounds: int = 500
    learning_rate: float = 0.05
    max_depth: int = 10
    subsample: float = 0.8
    colsample: float = 0.8
    patience: int = 50
    min_instances: int = 1
    leaf_penalty: float = 1.0
    max_bins: int = 64
    seed: int = 42

    def fingerprint(self) -> str:
        return json.dumps(asdict(self), sort_keys=True)


@dataclass
class TrainedModel:
    """A fitted ensemble with its validation curve.  Its first tree is the mean, before any round."""

    trees: TreeEnsemble
    val_rmse: list[float]
    best_round: int
    vocab: list[str] = field(default_factory=list)
    n_train: int = 0
    n_val: int = 0

    @property
    def rounds_trained(self) -> int:
        return len(self.trees.weights) - 1

    def best(self) -> TreeEnsemble:
        """The trees up to the best validation round."""
        return self.trees.first(self.best_round + 1)


def patience_stop(val_rmse: list[float], patience: int, max_rounds: int) -> tuple[int, int]:
    """(best round b, rounds R) under the patience rule, rounds counted from 1.

    Training stops after round R = min(max_rounds, b + patience), where b is
    the earliest round with the lowest validation error among rounds 1..R.
    Returns R = len(val_rmse) + 1 when the curve is too short to decide.
    """
    best, best_r = math.inf, 0
    for r, e in enumerate(val_rmse, start=1):
        if e < best:
            best, best_r = e, r
        if r - best_r >= patience or r >= max_rounds:
            return best_r, r
    return best_r, len(val_rmse) + 1


def _numeric(df: DataFrame) -> DataFrame:
    cols = LEADING_FEATURES + TRAILING_FEATURES
    clean = {c: F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0)) for c in cols}
    return df.withColumns(clean).withColumn("label", F.col("trip_count").cast("double"))


def fit_demand_model(tagged: DataFrame, params: BoostParams | None = None) -> TrainedModel:
    """Fit the ensemble on the 'train' rows of a feature table with a ``split`` column.

    The errors on the validation rows ('val') end the training; without any, all
    rounds are trained and kept.  The zones of all splits have a feature each.
    """
    p = params or BoostParams()
    vocab = [r.zone_id for r in zone_vocabulary(tagged).orderBy("slot").collect()]
    sizes = {r["split"]: r["count"] for r in tagged.groupBy("split").count().collect()}
    n_train, n_val = sizes.get("train", 0), sizes.get("val", 0)
    if n_train == 0:
        raise ValueError("the training split is empty")
    rows = _numeric(tagged).where(F.col("split").isin("train", "val"))

    def stop(errors: list[float]) -> bool:
        return patience_stop(errors, p.patience, p.max_rounds)[1] <= len(errors)

    trees, curve = boost(rows, vocab, p, stop)
    best = patience_stop(curve, p.patience, p.max_rounds)[0] if curve else p.max_rounds
    return TrainedModel(trees, curve, best, vocab, n_train, n_val)


def save_model(m: TrainedModel, path: str) -> None:
    """Write the trees and the curve under ``path`` (shared storage)."""
    arrays = io.BytesIO()
    np.savez_compressed(arrays, **m.trees.arrays())
    meta = {"val_rmse": m.val_rmse, "best_round": m.best_round, "vocab": m.vocab, "n_train": m.n_train, "n_val": m.n_val}
    row = (json.dumps(meta), bytearray(arrays.getvalue()))
    spark = SparkSession.getActiveSession()
    spark.createDataFrame([row], "meta string, trees binary").coalesce(1).write.mode("overwrite").parquet(f"{path}/model")


def load_model(path: str) -> TrainedModel:
    """Read a model written by ``save_model``."""
    row = SparkSession.getActiveSession().read.parquet(f"{path}/model").first()
    with np.load(io.BytesIO(row.trees)) as stored:
        arrays = {name: stored[name] for name in stored.files}
    return TrainedModel(TreeEnsemble(**arrays | {"depth": int(arrays["depth"])}), **json.loads(row.meta))


def validation_curve(spark: SparkSession, m: TrainedModel) -> DataFrame:
    """One row per round trained: round, val_rmse, is_best."""
    rows = [(r, float(e), r == m.best_round) for r, e in enumerate(m.val_rmse, start=1)]
    return spark.createDataFrame(rows, "round int, val_rmse double, is_best boolean")


def score_features(features: DataFrame, spark: SparkSession, ensemble: TreeEnsemble) -> DataFrame:
    """Score rows holding a dense ``features`` array with the broadcast ensemble.

    Adds ``prediction``; runs per Arrow batch in ``mapInPandas``.
    """
    bc = spark.sparkContext.broadcast(ensemble.arrays())
    schema = T.StructType(features.schema.fields + [T.StructField("prediction", T.DoubleType())])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ens = TreeEnsemble(**bc.value)
        for b in batches:
            if b.empty:
                yield b.assign(prediction=pd.Series(dtype="float64"))
                continue
            x = np.stack(b["features"].to_numpy()).astype(float)
            yield b.assign(prediction=ens.predict(x))

    return features.mapInPandas(run, schema)


def regression_metrics(scored: DataFrame, label: str = "trip_count", prediction: str = "prediction") -> DataFrame:
    """n_test, MAE, RMSE and R-squared in one aggregate; no row when empty.

    R-squared of a constant label is 1 for a perfect fit and 0 otherwise.
    """
    e = F.col(prediction) - F.col(label).cast("double")
    y = F.col(label).cast("double")
    agg = scored.agg(
        F.count("*").alias("n_test"),
        F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.sum(e * e).alias("_sse"),
        F.var_pop(y).alias("_var"),
    )
    sst = F.col("_var") * F.col("n_test")
    r2 = F.when(sst > 0, F.lit(1.0) - F.col("_sse") / sst).when(F.col("_sse") == 0, F.lit(1.0)).otherwise(
        F.lit(0.0)
    )
    return agg.where(F.col("n_test") > 0).select("n_test", "mae", "rmse", r2.alias("r2"))


def zone_mean_baseline(tagged: DataFrame) -> DataFrame:
    """Test metrics of predicting each zone's mean count over its 'train' rows.

    A zone without train rows gets the mean over all train rows; no row at
    all when the train or the test split is empty.
    """
    train = tagged.where(F.col("split") == "train")
    means = train.groupBy("zone_id").agg(F.avg("trip_count").alias("_zm"))
    overall = train.agg(F.avg("trip_count")).scalar()
    test = tagged.where((F.col("split") == "test") & overall.isNotNull()).select("zone_id", "trip_count")
    scored = test.join(means, "zone_id", "left").withColumn(
        "prediction", F.coalesce(F.col("_zm"), overall).cast("double")
    )
    return regression_metrics(scored)


def _calendar(days: list[_dt.date]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    dow = np.array([d.weekday() for d in days], dtype=float)
    month = np.array([d.month for d in days], dtype=float)
    return dow, (dow >= 5).astype(float), month


def recursive_model_forecast(
    seed: DataFrame,
    spark: SparkSession,
    ensemble: TreeEnsemble,
    vocab: list[str],
    start: str,
    end: str,
    history: int = 7,
) -> DataFrame:
    """Day-by-day forecast of every seed zone with the tree ensemble.

    ``seed`` holds one row per zone (zone_id, n_history, last7, hist_mean).
    Each task steps through the horizon once, scoring all of its zones
    together per day; each prediction is appended to that zone's history, so
    lag1, lag7 and the rolling mean of the next day see it.  lag7 and the
    rolling mean fall back to the zone mean while fewer than ``history``
    values exist.  Columns: zone_id, day, prediction.
    """
    s, e = _dt.date.fromisoformat(str(start)), _dt.date.fromisoformat(str(end))
    days = [s + _dt.timedelta(days=i) for i in range((e - s).days + 1)] if s <= e else []
    slots = {z: i for i, z in enumerate(vocab)}
    width = len(LEADING_FEATURES) + len(vocab) + len(TRAILING_FEATURES)
    bc = spark.sparkContext.broadcast((ensemble.arrays(), slots))
    dow, weekend, month = _calendar(days)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        arrays, slot_of = bc.value
        ens = TreeEnsemble(**arrays)
        for b in batches:
            n = len(b)
            if n == 0 or not days:
                continue
            hist = np.full((n, history), np.nan)
            for i, tail in enumerate(b["last7"]):
                vals = np.asarray(tail, dtype=float)[-history:]
                if len(vals):
                    hist[i, history - len(vals):] = vals
            length = b["n_history"].to_numpy(dtype=np.int64).copy()
            mean = b["hist_mean"].to_numpy(dtype=float)
            x = np.zeros((n, width))
            zslot = np.array([slot_of.get(z, -1) for z in b["zone_id"]])
            has = zslot >= 0
            x[np.arange(n)[has], len(LEADING_FEATURES) + zslot[has]] = 1.0
            k = len(LEADING_FEATURES) + len(vocab)
            preds = np.empty((n, len(days)))
            for j in range(len(days)):
                full = length >= history
                x[:, 0], x[:, 1] = dow[j], weekend[j]
                x[:, k] = month[j]
                x[:, k + 1] = np.where(full, np.nanmean(np.where(full[:, None], hist, 0.0), axis=1), mean)
                x[:, k + 2] = np.where(length >= 1, hist[:, -1], mean)
                x[:, k + 3] = np.where(full, hist[:, 0], mean)
                p = ens.predict(x)
                preds[:, j] = p
                hist = np.concatenate([hist[:, 1:], p[:, None]], axis=1)
                length = length + 1
            yield pd.DataFrame(
                {
                    "zone_id": np.repeat(b["zone_id"].to_numpy(), len(days)),
                    "day": np.tile(np.array(days, dtype=object), n),
                    "prediction": preds.reshape(-1),
                }
            )

    return seed.select("zone_id", "n_history", "last7", "hist_mean").mapInPandas(
        run, "zone_id string, day date, prediction double"
    )


ship_by_value(__name__)
