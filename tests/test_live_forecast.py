"""Forecasts from files and live data together, and the choice of a tree depth."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from tripdemand.operators.model import BoostParams
from tripdemand.plans import jobs

FEW = BoostParams(max_rounds=3, max_depth=3)


def test_next_week_follows_the_live_days(spark, small_dir):
    rows = jobs.forecast_next_week(spark, small_dir, FEW).collect()
    live = {(r.zone_id, r.day): r.trips for r in jobs.stream_daily_demand(spark, small_dir).collect()}
    seen = {z for z, day in live if dt.date(2024, 12, 1) <= day <= dt.date(2024, 12, 14)}
    seen |= {r.zone_id for r in jobs.daily_demand_pickup(spark, small_dir).select("zone_id").distinct().collect()}
    targets = {r.zone_id for r in jobs.inputs(spark, small_dir).allowed().collect()} & seen
    days = [dt.date(2024, 12, 15) + dt.timedelta(n) for n in range(7)]
    assert sorted((r.zone_id, r.day) for r in rows) == sorted((z, d) for z in targets for d in days)
    for r in rows:
        assert r.horizon == (r.day - days[0]).days + 1 and math.isfinite(r.prediction)
        assert r.last_week == live.get((r.zone_id, r.day - dt.timedelta(7)), 0)
    assert any(r.last_week for r in rows)


def test_the_depth_with_the_least_validation_error_is_scored_once(spark, small_dir):
    rows = jobs.tune_demand_model(spark, small_dir, (3, 1, 3), FEW).collect()
    assert sorted(r.depth for r in rows) == [1, 3]
    chosen = min(rows, key=lambda r: (r.val_rmse, r.depth))
    assert [r.depth for r in rows if r.chosen] == [chosen.depth]
    assert [r.depth for r in rows if r.test_rmse is not None] == [chosen.depth]
    naive = jobs.evaluate_without_leakage(spark, small_dir, FEW).where(F.col("side") == "pickup").first()
    assert {r.baseline_rmse for r in rows} == {naive.baseline_rmse}
