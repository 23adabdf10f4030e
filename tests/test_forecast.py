"""Forecast targets, grid, seed and the recursive forecasts."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from tripdemand.operators import forecast as fc
from tripdemand.operators import model as mdl


def _daily(spark, series: dict[str, list[int]]):
    rows = [(z, dt.date(2024, 1, 1) + dt.timedelta(days=i), n) for z, vals in series.items() for i, n in enumerate(vals)]
    return spark.createDataFrame(rows, "zone_id string, day date, trip_count bigint")


def _targets(spark, ids):
    return spark.createDataFrame([(i,) for i in ids], "zone_id string")


def _run(spark, series, rule):
    d = _daily(spark, series)
    seed = fc.forecast_seed(d, fc.forecast_targets(d, _targets(spark, list(series))))
    out = fc.recursive_fixed(seed, rule).orderBy("zone_id", "day").collect()
    return {z: [r.prediction for r in out if r.zone_id == z] for z in series}


def test_targets_are_allow_listed_and_observed(spark):
    d = _daily(spark, {"1": [1], "2": [1]})
    t = fc.forecast_targets(d, _targets(spark, ["2", "2", "3", "2643"]))
    assert [r.zone_id for r in t.collect()] == ["2"]


def test_grid_and_empty_horizon(spark):
    t = _targets(spark, ["1", "2"])
    g = fc.forecast_grid(t, "2025-01-01", "2025-12-31")
    assert g.count() == 730
    first = g.where("zone_id = '1' AND day = DATE'2025-01-04'").first()
    assert (first.dayofweek, first.month, first.is_weekend) == (5, 1, 1)
    assert fc.forecast_grid(t, "2025-02-01", "2025-01-01").count() == 0


def test_seed_tail(spark):
    d = _daily(spark, {"a": list(range(1, 10)), "b": [2, 4]})
    s = {r.zone_id: r for r in fc.forecast_seed(d, _targets(spark, ["a", "b"])).collect()}
    assert s["a"].last7 == [3, 4, 5, 6, 7, 8, 9] and s["a"].n_history == 9
    assert (s["a"].lag1, s["a"].lag7, s["a"].rolling_avg) == (9.0, 3.0, 6.0)
    assert s["b"].last7 == [2, 4] and (s["b"].lag7, s["b"].rolling_avg) == (3.0, 3.0)


def test_lag7_model_repeats_history(spark):
    got = _run(spark, {"a": list(range(1, 8)), "b": [2, 4]}, "lag7")
    assert len(got["a"]) == 365
    assert got["a"][:14] == [1, 2, 3, 4, 5, 6, 7] * 2
    assert sum(got["a"]) / 365 == pytest.approx(1457 / 365)
    assert got["b"][:14] == [3, 3, 3, 3, 3, 2, 4] * 2


def test_rolling_model_feeds_predictions_back(spark):
    got = _run(spark, {"a": list(range(1, 8))}, "rolling")["a"]
    assert got[0] == pytest.approx(4.0)
    assert got[1] == pytest.approx(31 / 7)
    assert got[2] == pytest.approx((3 + 4 + 5 + 6 + 7 + 4 + 31 / 7) / 7)


def _stump(feature: int, threshold: float, lo: float, hi: float) -> mdl.TreeEnsemble:
    """A one-split tree: ``lo`` when x[feature] <= threshold else ``hi``; made up for the test."""
    return mdl.TreeEnsemble(
        feature=np.array([[feature, -1, -1]]),
        threshold=np.array([[threshold, 0.0, 0.0]]),
        left=np.array([[1, -1, -1]]),
        right=np.array([[2, -1, -1]]),
        value=np.array([[0.0, lo, hi]]),
        weights=np.array([1.0]),
        depth=1,
    )


def test_model_forecast_matches_a_plain_loop(spark):
    vocab = ["a", "b"]
    k = 2 + len(vocab)  # position of 'month'; then rolling_avg, lag1, lag7
    lag1_at = k + 2
    ens = _stump(lag1_at, 5.0, 7.0, 1.0)  # predicts 7 after a small value, 1 after a big one
    d = _daily(spark, {"a": [1, 2, 3], "b": [9, 9, 9, 9, 9, 9, 9, 9]})
    seed = fc.forecast_seed(d, _targets(spark, vocab))
    out = mdl.recursive_model_forecast(seed, spark, ens, vocab, "2025-01-01", "2025-01-10").collect()
    got = {z: [r.prediction for r in sorted(out, key=lambda r: r.day) if r.zone_id == z] for z in vocab}

    def loop(history):
        h, preds = list(history), []
        for _ in range(10):
            p = 7.0 if h[-1] <= 5.0 else 1.0
            preds.append(p)
            h.append(p)
        return preds

    assert got["a"] == loop([1, 2, 3])
    assert got["b"] == loop([9] * 8)


def test_model_forecast_uses_zone_mean_until_seven_values(spark):
    vocab = ["z"]
    k = 2 + len(vocab)
    ens2 = _stump(k + 1, 2.5, 10.0, 20.0)  # rolling_avg <= 2.5 -> 10, else 20
    d = _daily(spark, {"z": [2, 4]})  # mean 3 while short: 20, then the mean of the tail
    seed = fc.forecast_seed(d, _targets(spark, vocab))
    out = mdl.recursive_model_forecast(seed, spark, ens2, vocab, "2025-01-01", "2025-01-07").collect()
    preds = [r.prediction for r in sorted(out, key=lambda r: r.day)]
    assert preds[:5] == [20.0] * 5  # rolling_avg is the zone mean 3 while fewer than 7 values
    assert preds[5] == 20.0  # tail 2, 4, 20, 20, 20, 20, 20 has mean > 2.5
