"""Descriptive jobs over loaded trips: profiles, zone maps, flows and quality."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripdemand.operators import demand, flows, quality
from tripdemand.plans.load import TripInputs
from tripdemand.sources import zones as zone_source
from tripdemand.session import bounded_broadcast, checkpoint_dir


def weekly_demand(inputs: TripInputs) -> DataFrame:
    """Mean rides per weekday and hour over the hours that had rides."""
    return demand.weekly_profile(demand.hourly_demand(inputs.trips()))


def weekly_matrix(inputs: TripInputs) -> DataFrame:
    """Weekday-by-hour matrix of the weekly profile, for a heat map."""
    return demand.weekly_matrix(weekly_demand(inputs))


def zone_demand(inputs: TripInputs, side: str, metric: str = "average") -> DataFrame:
    """Average daily (or total) trips per zone on one side, with its polygon."""
    return demand.zone_demand(inputs.trips(), inputs.polygons(), side, metric)


def zone_demand_layer(inputs: TripInputs) -> DataFrame:
    """Average daily pickups per mapped zone with a 0-1 colour intensity."""
    return demand.zone_demand_layer(zone_demand(inputs, "pickup"), "pickup_count")


def unknown_zone_trips(inputs: TripInputs) -> DataFrame:
    """Trip volume in zones the zone map cannot draw."""
    return demand.unknown_zone_trips(inputs.trips(), inputs.mapped_ids())


def top_flows(inputs: TripInputs, min_trips: int = 30000, top_n: int | None = 200) -> DataFrame:
    """The busiest drawable origin-destination flows with centroids and widths.

    The pair table is read three ways (origins, both ends, the width range),
    so it is aggregated once and checkpointed; it holds at most zones squared
    rows, however many trips there are.
    """
    checkpoint_dir(inputs.spark)
    return _top_flows(inputs, flows.od_counts(inputs.trips()).checkpoint(eager=True), min_trips, top_n)


def _top_flows(inputs: TripInputs, od: DataFrame, min_trips: int, top_n: int | None) -> DataFrame:
    centroids = bounded_broadcast(flows.pickup_centroids(od, inputs.polygons()))
    return flows.top_flows(od, centroids, min_trips, top_n)


def flow_map_change(
    inputs: TripInputs, located: DataFrame, min_trips: int = 30000, top_n: int | None = 200
) -> DataFrame:
    """The busiest flows of older trips (``located``, with zones found) or of today's, then and now."""
    checkpoint_dir(inputs.spark)
    known = located.where(F.col("pu_zone").isNotNull() & F.col("do_zone").isNotNull())
    old, new = (flows.od_counts(t).checkpoint(eager=True) for t in (known, inputs.trips()))
    return flows.flow_changes(old, new, *(_top_flows(inputs, od, min_trips, top_n) for od in (old, new)))


def flow_map(inputs: TripInputs, min_trips: int = 30000, top_n: int | None = 200) -> DataFrame:
    """Top flows bundled by rounded endpoints."""
    return flows.bundle_flows(top_flows(inputs, min_trips, top_n))


def flow_layer(inputs: TripInputs, min_trips: int = 30000, top_n: int | None = 200) -> DataFrame:
    """Bundled flows with a 0-1 intensity by trip count."""
    return flows.flow_layer(flow_map(inputs, min_trips, top_n), bounded=top_n is not None)


def zone_centroids(inputs: TripInputs) -> DataFrame:
    """Centroid of every drawable zone id."""
    return zone_source.zone_centroids(inputs.zones())


def trip_quality_report(inputs: TripInputs) -> DataFrame:
    """Per-file counts of rows breaking each data rule."""
    return quality.trip_quality_report(inputs.raw_trips(), inputs.mapped_ids())


def quarantine_bad_trips(inputs: TripInputs) -> DataFrame:
    """Loaded trips tagged with the rules they break (geometry left out)."""
    return quality.quarantine_reasons(inputs.trips(), inputs.mapped_ids())
