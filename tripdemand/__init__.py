"""Trip-demand analytics and forecasting on Spark.

The package turns raw taxi trip records and a zone map into demand tables,
map layers, origin-destination flows, model features, a boosted-tree demand
model and a recursive day-by-day forecast.  Every step is a function from
DataFrames to a DataFrame, so Catalyst sees one plan per query and can push
filters and projections down to the Parquet scans.

Layout:

* ``sources``   -- readers for trip files, the zone map and the trip feed,
  plus the sinks that write tables, CSV files and GeoJSON layers.
* ``functions`` -- column helpers: calendar parts, geometry, numeric coercion.
* ``operators`` -- the building blocks: demand, flows, features, quality,
  sketches, forecasting and the model.
* ``plans``     -- end-to-end jobs composed from the operators.
* ``streaming`` -- Structured Streaming jobs over the trip message feed.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
