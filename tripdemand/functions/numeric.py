"""Numeric coercion and scaling helpers that stay safe under ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def coerce_double(c: str | Column) -> Column:
    """Cast to double; unparsable, NULL and NaN values become 0."""
    c = F.col(c) if isinstance(c, str) else c
    d = c.try_cast("double")
    return F.coalesce(F.nanvl(d, F.lit(0.0)), F.lit(0.0))


def normalize(value: Column, lo: Column, hi: Column) -> Column:
    """Linear 0-1 scale of ``value`` between ``lo`` and ``hi``; 0 when the range is flat.

    The result is clamped to [0, 1].
    """
    scaled = F.when(hi > lo, (value - lo) / (hi - lo)).otherwise(F.lit(0.0))
    return F.least(F.greatest(scaled.cast("double"), F.lit(0.0)), F.lit(1.0))
