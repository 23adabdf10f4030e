"""Planar geometry on zone polygons as Spark higher-order-function expressions.

A geometry is ``array<array<array<array<double>>>>``: parts, rings, vertices,
``[x, y]``.  In each part the first ring is the shell and later rings are holes.
Everything runs inside the JVM; no geometry library is needed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POINT = "struct<x:double,y:double>"


def _ring_moments(ring: Column, ox: Column, oy: Column) -> Column:
    """Signed shoelace sums of one ring, relative to the origin ``(ox, oy)``.

    Returns ``struct(a, mx, my)`` with ``a = sum(c)``, ``mx = sum((x0 + x1) c)``
    and ``my = sum((y0 + y1) c)`` where ``c = x0 y1 - x1 y0`` for each edge.
    The edge from the last vertex back to the first is included, so closed
    and unclosed rings give the same sums.  Shifting by the origin keeps the
    products small at city coordinates.
    """
    n = F.size(ring)
    shifted = F.transform(
        ring, lambda p: F.struct((F.element_at(p, 1) - ox).alias("x"), (F.element_at(p, 2) - oy).alias("y"))
    )
    # Each vertex paired with the next one, the last with the first.
    nxt = F.concat(F.slice(shifted, 2, F.greatest(n - 1, F.lit(1))), F.slice(shifted, 1, 1))
    edges = F.zip_with(
        shifted,
        nxt,
        lambda p, q: F.struct(
            (p["x"] * q["y"] - q["x"] * p["y"]).alias("c"),
            (p["x"] + q["x"]).alias("sx"),
            (p["y"] + q["y"]).alias("sy"),
        ),
    )
    zero = F.struct(F.lit(0.0).alias("a"), F.lit(0.0).alias("mx"), F.lit(0.0).alias("my"))
    sums = F.aggregate(
        edges,
        zero,
        lambda acc, e: F.struct(
            (acc["a"] + e["c"]).alias("a"),
            (acc["mx"] + e["sx"] * e["c"]).alias("mx"),
            (acc["my"] + e["sy"] * e["c"]).alias("my"),
        ),
    )
    return F.when(n >= 3, sums).otherwise(zero)


def centroid(geometry: str | Column) -> Column:
    """Area-weighted planar centroid of a (multi)polygon as ``struct<x, y>``.

    Shells add and holes subtract whatever their winding: a ring's signed
    area is flipped to positive for a shell and negative for a hole.  Raw
    coordinates are used with no projection.  NULL for a NULL geometry or a
    region of zero area.  Intermediate sums are passed on as lambda
    variables, so no ring is scanned more than once.
    """
    g = F.col(geometry) if isinstance(geometry, str) else geometry
    first = F.element_at(F.element_at(F.element_at(g, 1), 1), 1)
    ox, oy = F.element_at(first, 1), F.element_at(first, 2)

    def signed(m: Column, k: Column) -> Column:
        s = F.when(k == 0, F.signum(m["a"])).otherwise(-F.signum(m["a"]))
        return F.struct((s * m["a"]).alias("a"), (s * m["mx"]).alias("mx"), (s * m["my"]).alias("my"))

    moments = F.transform(g, lambda part: F.transform(part, lambda ring: _ring_moments(ring, ox, oy)))
    terms = F.flatten(F.transform(moments, lambda part: F.transform(part, signed)))
    zero = F.struct(F.lit(0.0).alias("a"), F.lit(0.0).alias("mx"), F.lit(0.0).alias("my"))

    def merge(acc: Column, t: Column) -> Column:
        return F.struct(
            (acc["a"] + t["a"]).alias("a"),
            (acc["mx"] + t["mx"]).alias("mx"),
            (acc["my"] + t["my"]).alias("my"),
        )

    def finish(tot: Column) -> Column:
        area3 = tot["a"] * 3.0
        return F.when(
            tot["a"] != 0.0,
            F.struct((ox + tot["mx"] / area3).alias("x"), (oy + tot["my"] / area3).alias("y")),
        )

    return F.when(g.isNotNull(), F.aggregate(terms, zero, merge, finish)).cast(POINT)


def line(p0: Column, p1: Column) -> Column:
    """Two-point line ``[[x0, y0], [x1, y1]]`` between point structs."""
    return F.array(F.array(p0["x"], p0["y"]), F.array(p1["x"], p1["y"]))
