"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripdemand.session import materialize


def _toward_smallest(edges: DataFrame, hub: str, other: str) -> DataFrame:
    """Point every neighbour of a hub, and the hub, at the smallest of them all."""
    smallest = edges.groupBy(hub).agg(F.min(other).alias("least"))
    smallest = smallest.withColumn("least", F.least(hub, "least"))
    return edges.join(smallest, hub)


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the long columns (a, b) of ``edges``.

    The component is the smallest node that can be reached.  Alternates the
    large-star and small-star steps, which halve long chains, so the number of
    rounds grows with the logarithm of the longest path.  Each round reads and
    writes a table no larger than the edges.  Edges with a null end are ignored
    and no edges give no rows.
    """
    pairs = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    pairs = materialize(pairs.where("a > b").distinct(), "edges")
    before = None
    while True:
        both = pairs.union(pairs.select("b", "a"))
        large = _toward_smallest(both, "a", "b").where("b > a")
        large = large.select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        small = _toward_smallest(large, "a", "b")
        small = small.select("b", "least").union(small.select("a", "least")).toDF("a", "b")
        pairs = materialize(small.where("a > b").distinct(), "edges")
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    ends = pairs.toDF("node", "component")
    return ends.union(ends.select("component", "component")).distinct()
