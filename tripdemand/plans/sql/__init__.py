"""DuckDB statements of what the jobs compute, one ``<job>.sql`` file per job.

Each statement reads the input tables by name (yellow_trips,
yellow_trips_legacy, taxi_zones, target_zones, trip_feed) and gives the
job's rows, so a second engine can check the Spark plans.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name -> SQL text, for every ``.sql`` file in this folder."""
    out = {}
    for f in resources.files(__name__).iterdir():
        if f.name.endswith(".sql"):
            out[f.name[:-4]] = f.read_text()
    return dict(sorted(out.items()))
