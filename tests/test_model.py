"""Training, the patience rule, the tree scorer and the metrics."""

from __future__ import annotations

import datetime as dt
import pickle

import numpy as np
import pytest
from pyspark import RDD
from pyspark.sql import functions as F

from tripdemand.operators import boosting
from tripdemand.operators import features as feat
from tripdemand.operators import model as mdl


def test_patience_rule():
    curve = [5.0, 4.0, 3.0] + [3.5] * 60
    assert mdl.patience_stop(curve, 50, 500) == (3, 53)
    assert mdl.patience_stop([3.0, 2.0, 2.0], 50, 3) == (2, 3)
    best, r = mdl.patience_stop([3.0, 2.0], 50, 500)
    assert (best, r) == (2, 3)  # undecided: needs more rounds


def test_metrics_fixture(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 3.0), (4, 6.0)], "trip_count bigint, prediction double")
    m = mdl.regression_metrics(df).first()
    assert (m.n_test, m.mae, m.rmse, m.r2) == (4, 0.5, 1.0, pytest.approx(0.2))


def test_metrics_constant_label_and_empty(spark):
    perfect = spark.createDataFrame([(3, 3.0), (3, 3.0)], "trip_count bigint, prediction double")
    off = spark.createDataFrame([(3, 3.0), (3, 4.0)], "trip_count bigint, prediction double")
    assert mdl.regression_metrics(perfect).first().r2 == 1.0
    assert mdl.regression_metrics(off).first().r2 == 0.0
    assert mdl.regression_metrics(perfect.limit(0)).count() == 0


def _seasonal(spark, zones: int = 8):
    """Made-up daily counts: a zone level, a weekend lift and hashed noise."""
    start = dt.date(2024, 1, 1)
    days = (dt.date(2024, 11, 30) - start).days + 1
    d = spark.range(zones).select(
        F.col("id").cast("int").alias("z"),
        F.explode(F.sequence(F.lit(start), F.lit(start + dt.timedelta(days=days - 1)))).alias("day"),
    )
    lift = F.when(F.weekday("day") >= 5, 1.3).otherwise(1.0)
    n = F.round((100 + 50 * F.col("z")) * lift) + F.pmod(F.xxhash64("z", "day"), F.lit(11))
    return d.select(F.col("z").cast("string").alias("zone_id"), "day", n.cast("long").alias("trip_count"))


@pytest.fixture(scope="module")
def trained(spark):
    tagged = feat.with_split(feat.demand_features(_seasonal(spark))).cache()
    params = mdl.BoostParams(max_rounds=30, max_depth=4, patience=10, min_instances=1)
    return tagged, mdl.fit_demand_model(tagged, params)


def test_curve_follows_patience_rule(trained):
    _, m = trained
    best, r = mdl.patience_stop(m.val_rmse, 10, 30)
    assert (best, r) == (m.best_round, m.rounds_trained)
    assert m.vocab == sorted(m.vocab)


def table_of(spark, tagged, m, split):
    vocab = spark.createDataFrame([(z, f"loc_{z}", i) for i, z in enumerate(m.vocab)], "zone_id string, feature_name string, slot int")
    return feat.model_feature_table(tagged, vocab, len(m.vocab)).where(F.col("split") == split)


def test_curve_is_the_error_of_each_prefix_of_the_trees(spark, trained):
    tagged, m = trained
    assert m.rounds_trained == len(m.val_rmse)
    rows = table_of(spark, tagged, m, "val").select("features", "label").collect()
    x, y = np.array([r.features for r in rows]), np.array([r.label for r in rows])
    errors = [np.sqrt(np.mean((m.trees.first(n + 2).predict(x) - y) ** 2)) for n in range(m.rounds_trained)]
    assert errors == pytest.approx(m.val_rmse)


def test_a_stored_model_predicts_alike(trained, tmp_path):
    _, m = trained
    mdl.save_model(m, str(tmp_path))
    again = mdl.load_model(str(tmp_path))
    x = np.random.default_rng(1).normal(100, 50, (50, len(m.vocab) + 6))
    assert (again.trees.predict(x) == m.trees.predict(x)).all()
    assert (again.val_rmse, again.best_round, again.vocab) == (m.val_rmse, m.best_round, m.vocab)


def test_one_split_equals_a_search_of_all_splits(spark):
    rng = np.random.default_rng(5)
    days = [dt.date(2024, 2, 1) + dt.timedelta(days=i) for i in range(40)]
    # Made-up features of two zones; the label depends on one of them.
    rows = [(z, d, *map(int, rng.integers(0, 9, 6))) for z in "ab" for d in days]
    columns = "zone_id string, day date, dayofweek int, is_weekend int, month int, rolling_avg int, trip_count_lag1 int, trip_count_lag7 int"
    tagged = feat.with_split(spark.createDataFrame(rows, columns))
    tagged = tagged.withColumn("trip_count", F.expr("if(trip_count_lag1 > 5, 40, 10) + if(zone_id = 'b', 3, 0)"))
    params = mdl.BoostParams(max_rounds=1, max_depth=1, subsample=1, colsample=1, learning_rate=1, leaf_penalty=2)
    m = mdl.fit_demand_model(tagged, params)
    got = table_of(spark, tagged, m, "train").select("features", "label").collect()
    x, y = np.array([r.features for r in got]), np.array([r.label for r in got])
    best = None
    for column in range(x.shape[1]):
        for threshold in np.unique(x[:, column])[:-1]:
            low = x[:, column] <= threshold
            rest = y - y.mean()
            value = np.where(low, rest[low].sum() / (low.sum() + 2), rest[~low].sum() / ((~low).sum() + 2))
            gain = sum(rest[side].sum() ** 2 / (side.sum() + 2) for side in (low, ~low))
            if best is None or gain > best[0]:
                best = gain, y.mean() + value
    assert m.trees.predict(x) == pytest.approx(best[1])


def test_only_a_few_numbers_per_node_are_collected(trained, monkeypatch):
    tagged, _ = trained
    sizes, collect = [], RDD.collect

    def measured(rdd):
        out = collect(rdd)
        sizes.append(len(pickle.dumps(out)))
        return out

    monkeypatch.setattr(RDD, "collect", measured)
    params = mdl.BoostParams(max_rounds=2, max_depth=3, subsample=1)
    whole = mdl.fit_demand_model(tagged, params)
    monkeypatch.setattr(boosting, "BLOCK_ROWS", 1000)
    in_blocks = mdl.fit_demand_model(tagged, params)
    assert in_blocks.val_rmse == pytest.approx(whole.val_rmse)
    # The sums over all bins take 7 KB for each node.
    assert 0 < max(sizes) < 2000


def test_model_beats_zone_mean_baseline(spark, trained):
    tagged, m = trained
    scored = mdl.score_features(table_of(spark, tagged, m, "test"), spark, m.best())
    model_rmse = mdl.regression_metrics(scored.withColumn("trip_count", F.col("label"))).first().rmse
    assert model_rmse < mdl.zone_mean_baseline(tagged).first().rmse
