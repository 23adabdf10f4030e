"""Command line: the batch jobs, each writing its tables to a folder.

    python -m tripdemand load     --data DIR --out OUT
    python -m tripdemand curate   --data DIR --out OUT
    python -m tripdemand describe --data DIR --out OUT [--min-trips N] [--top-n N]
    python -m tripdemand forecast --data DIR --out OUT [--side pickup|dropoff]
    python -m tripdemand backtest --data DIR --out OUT

``DIR`` holds the input tables (see ``tripdemand.plans.jobs``).  ``load`` and
``curate`` also take trip files or folders (``--trips``) and a zone map as a
GeoJSON file (``--zones``) in their place.  Run it with
``spark-submit`` on a cluster; the session comes from the submit settings, and
``spark.checkpoint.dir`` must name shared storage there.
"""

from __future__ import annotations

import argparse
import json
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import SparkSession

from tripdemand.operators import demand, flows, forecast, quality
from tripdemand.operators.model import BoostParams
from tripdemand.plans import describe, jobs
from tripdemand.plans.load import TripInputs, save_table
from tripdemand.sources import sinks


def _inputs(spark: SparkSession, data_dir: str, trips: Sequence[str] | None, zones: str | None) -> TripInputs:
    i = jobs.inputs(spark, data_dir)
    return replace(i, trip_paths=trips or i.trip_paths, zone_path=zones or i.zone_path)


def run_load(
    spark: SparkSession, data_dir: str, out: str, trips: Sequence[str] | None = None, zones: str | None = None
) -> dict[str, str]:
    """Write the merged trip table (by source file) and the zone polygons.

    The polygons are kept in their own table rather than copied onto every
    trip; ``load_trips`` joins them back by zone id when a reader wants them.
    """
    i = _inputs(spark, data_dir, trips, zones)
    paths = {"trips": f"{out}/trips", "zones": f"{out}/zone_polygons"}
    save_table(i.trips(), paths["trips"], partition_by=["source_file"])
    save_table(i.polygons(), paths["zones"])
    return paths


def run_curate(
    spark: SparkSession, data_dir: str, out: str, trips: Sequence[str] | None = None, zones: str | None = None
) -> dict[str, int]:
    """Write trips without exact copies, good and bad ones apart; returns how many of each."""
    i = _inputs(spark, data_dir, trips, zones)
    curated = quality.curate(i.raw_trips(), i.mapped_ids(), f"{out}/curated")
    return quality.curation_report(curated).first().asDict()


def run_describe(
    spark: SparkSession, data_dir: str, out: str, min_trips: int = jobs.FLOW_MIN_TRIPS, top_n: int | None = jobs.FLOW_TOP_N
) -> dict[str, str]:
    """Write the weekday-by-hour matrix, both zone layers and the flow layer."""
    i = jobs.inputs(spark, data_dir)
    paths = {
        "weekly_matrix": f"{out}/weekly_matrix",
        "pickup_layer": f"{out}/pickup_layer",
        "dropoff_layer": f"{out}/dropoff_layer",
        "flow_layer": f"{out}/flow_layer",
    }
    sinks.write_csv(describe.weekly_matrix(i), paths["weekly_matrix"])
    for side in ("pickup", "dropoff"):
        layer = demand.zone_demand_layer(describe.zone_demand(i, side), f"{side}_count")
        sinks.write_geojson(sinks.zone_layer_features(layer), paths[f"{side}_layer"])
    layer = flows.flow_layer(describe.flow_map(i, min_trips, top_n), bounded=top_n is not None)
    sinks.write_geojson(sinks.flow_layer_features(layer), paths["flow_layer"])
    return paths


def run_forecast(spark: SparkSession, data_dir: str, out: str, side: str = "pickup") -> dict[str, str]:
    """Train (or reuse) the side's model and write metrics, forecast CSV and map layer."""
    return jobs.demand_forecast(spark, data_dir, side).write_outputs(out)


def run_backtest(
    spark: SparkSession, data_dir: str, out: str, params: BoostParams | None = None
) -> dict[str, str]:
    """Write the forecast of known days next to their counts, and its errors per zone and overall."""
    paths = {"days": f"{out}/backtest", "errors": f"{out}/backtest_errors"}
    save_table(jobs.backtest_forecast(spark, data_dir, params), paths["days"])
    sinks.write_csv(forecast.backtest_errors(spark.read.parquet(paths["days"])), paths["errors"])
    return paths


def main(argv: Sequence[str] | None = None) -> None:
    ap = argparse.ArgumentParser(prog="tripdemand", description="Trip-demand batch jobs on Spark.")
    sub = ap.add_subparsers(dest="job", required=True)
    for name in ("load", "curate", "describe", "forecast", "backtest"):
        p = sub.add_parser(name)
        p.add_argument("--data", required=True, help="folder with the input tables")
        p.add_argument("--out", required=True, help="folder for the results")
        if name in ("load", "curate"):
            p.add_argument("--trips", nargs="+", help="trip files or folders, instead of the folder's tables")
            p.add_argument("--zones", help="zone map as a GeoJSON file, instead of the folder's table")
        if name == "describe":
            p.add_argument("--min-trips", type=int, default=jobs.FLOW_MIN_TRIPS)
            p.add_argument("--top-n", type=int, default=jobs.FLOW_TOP_N, help="0 keeps every flow")
        if name == "forecast":
            p.add_argument("--side", choices=("pickup", "dropoff"), default="pickup")
    args = ap.parse_args(argv)
    spark = SparkSession.builder.appName(f"tripdemand-{args.job}").getOrCreate()
    out = args.out.rstrip("/")
    if args.job == "load":
        written = run_load(spark, args.data, out, args.trips, args.zones)
    elif args.job == "curate":
        written = run_curate(spark, args.data, out, args.trips, args.zones)
    elif args.job == "backtest":
        written = run_backtest(spark, args.data, out)
    elif args.job == "describe":
        written = run_describe(spark, args.data, out, args.min_trips, args.top_n or None)
    else:
        written = run_forecast(spark, args.data, out, args.side)
    print(json.dumps(written))
