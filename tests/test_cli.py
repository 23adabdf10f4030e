"""The batch jobs end to end: the tables and layers they write."""

from __future__ import annotations

import glob
import json
import os

from tripdemand import cli
from tripdemand.operators import model as mdl
from tripdemand.plans import jobs
from tripdemand.plans.forecast import DemandForecast


def _lines(folder: str, pattern: str) -> list[str]:
    out = []
    for f in sorted(glob.glob(os.path.join(folder, pattern))):
        with open(f) as fh:
            out.extend(line.rstrip("\n") for line in fh if line.strip())
    return out


def test_load_writes_trips_by_file_and_zone_table(spark, small_dir, tmp_path):
    out = str(tmp_path / "load")
    paths = cli.run_load(spark, small_dir, out)
    loaded = spark.read.parquet(paths["trips"])
    assert loaded.count() == jobs.inputs(spark, small_dir).trips().count()
    assert glob.glob(os.path.join(paths["trips"], "source_file=*"))
    zones = spark.read.parquet(paths["zones"])
    assert zones.count() == zones.select("zone_id").distinct().count()


def test_describe_writes_matrix_and_layers(spark, small_dir, tmp_path):
    out = str(tmp_path / "describe")
    paths = cli.run_describe(spark, small_dir, out, min_trips=1, top_n=20)
    matrix = _lines(paths["weekly_matrix"], "*.csv")
    assert matrix[0].split(",") == ["day_name"] + [str(h) for h in range(24)]
    assert 1 <= len(matrix) - 1 <= 7
    for name in ("pickup_layer", "dropoff_layer", "flow_layer"):
        feats = [json.loads(line) for line in _lines(paths[name], "*.txt")]
        assert feats and all(f["type"] == "Feature" for f in feats)
        assert all(0.0 <= f["properties"]["intensity"] <= 1.0 for f in feats if f["properties"]["intensity"] is not None)
    flows = [json.loads(line) for line in _lines(paths["flow_layer"], "*.txt")]
    assert all(f["geometry"]["type"] == "LineString" for f in flows)
    assert len(flows) <= 20


def test_forecast_writes_csv_metrics_and_layer(spark, small_dir, tmp_path):
    params = mdl.BoostParams(max_rounds=6, max_depth=3, patience=3, min_instances=1)
    f = DemandForecast(jobs.inputs(spark, small_dir), "pickup", params, str(tmp_path / "model"))
    paths = f.write_outputs(str(tmp_path / "forecast"))
    rows = _lines(paths["forecast"], "*.csv")
    assert rows[0] == "PULocationID,pred_trip_count"
    targets = {r.zone_id for r in f.targets().collect()}
    assert {r.split(",")[0] for r in rows[1:]} == targets
    metrics = _lines(paths["metrics"], "*.csv")
    assert metrics[0] == "n_test,mae,rmse,r2"
    layer = [json.loads(line) for line in _lines(paths["layer"], "*.txt")]
    assert {feat["properties"]["zone_id"] for feat in layer} <= targets
    assert all(0.0 <= feat["properties"]["intensity"] <= 1.0 for feat in layer)
