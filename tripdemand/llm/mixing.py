"""Mixing sources to target weights with balanced sampling by the cube method.

Each source is repeated or thinned to its target.  The whole part of a source's
rate is a number of sure copies.  The rest is a chance that all its documents
share, and the cube method turns the chances into a choice: it moves three
documents' chances at a time along the one direction that changes neither the
expected number of documents nor the expected words, until one chance is 0 or 1.
At most two documents of a block stay open.  They go on to larger blocks, and
only the few left at the end are rounded, with a few more that were set aside
so that rounding a long document can be made up for.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripdemand.llm.text import WORD_PATTERN
from tripdemand.session import bounded_broadcast, materialize
from tripdemand.workers import ship_by_value

ship_by_value(__name__)

# Documents of a source for each block of the first and of the second flight.
BLOCKS = (1_000, 250_000)
# Documents of a source that are set aside for the landing, on average.
RESERVE = 24
NEAR = 1e-9


def move_three(count: list[float], size: list[float], chance: list[float], rng: random.Random) -> None:
    """Move three chances, keeping both totals, until one of them is 0 or 1."""
    (a, b, c), (x, y, z) = count, size
    way = (b * z - c * y, c * x - a * z, a * y - b * x)
    if max(map(abs, way)) < NEAR:  # the same size per document: two are enough
        way = (b, -a, 0.0)
    up = min((1 - p) / d if d > 0 else -p / d for p, d in zip(chance, way) if abs(d) >= NEAR)
    down = min(p / d if d > 0 else (p - 1) / d for p, d in zip(chance, way) if abs(d) >= NEAR)
    step = up if rng.random() * (up + down) < down else -down
    for i, d in enumerate(way):
        p = chance[i] + step * d
        chance[i] = 0.0 if p < NEAR else 1.0 if p > 1 - NEAR else p


def _fly(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Settle chances block by block; rows come sorted by block and at most two stay open."""
    block, rng, waiting = None, random.Random(0), []
    for batch in batches:
        done = []
        for key, *row in zip(*(column.to_pylist() for column in batch.columns)):
            if key != block:
                done += waiting
                block, rng, waiting = key, random.Random(key), []
            if not 0 < row[-1] < 1:
                done.append(row)
                continue
            waiting.append(row)
            if len(waiting) == 3:
                chance = [w[-1] for w in waiting]
                move_three([w[2] for w in waiting], [w[3] for w in waiting], chance, rng)
                moved = [[*w[:-1], p] for w, p in zip(waiting, chance)]
                done += [w for w in moved if w[-1] in (0, 1)]
                waiting = [w for w in moved if w[-1] not in (0, 1)]
        yield _rows(done, batch.schema)
    if waiting:
        yield _rows(waiting, batch.schema)


def _rows(rows: list, schema: pa.Schema) -> pa.RecordBatch:
    fields = list(schema)[1:]
    columns = list(zip(*rows)) or [()] * len(fields)
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, fields)], [f.name for f in fields])


def land(units: pd.DataFrame) -> pd.DataFrame:
    """Round a source's last open chances, largest document first, each against the error so far."""
    units = units.sort_values(["size", "unit"], ascending=[False, True])
    error, taken = 0.0, []
    for size, chance in zip(units["size"], units["chance"]):
        take = abs(error + (1 - chance) * size) <= abs(error - chance * size) if size else chance >= 0.5
        error += (take - chance) * size
        taken.append(float(take))
    return units.assign(chance=taken)


def source_targets(sources: DataFrame, weights: tuple[float, ...], most: float) -> DataFrame:
    """Add ``target`` to (source, source_size): its share of all words, by weight.

    Sources take the weights in turn, by code point with null last.  No target
    exceeds ``most`` times the source's size; what is over is shared among the
    others by weight.  Works on one row per source.
    """
    everything = Window.orderBy(F.col("source").isNull(), "source")
    turn = F.row_number().over(everything) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (turn % len(weights) + 1).cast("int"))
    ranked = sources.withColumn("weight", weight).withColumn("limit", F.lit(float(most)) * F.col("source_size"))
    # Sources reach their limit in this order; the rest of the words goes by weight to those that do not.
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    rest, whole = order.rowsBetween(0, Window.unboundedFollowing), Window.partitionBy()
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(whole) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    level = ranked.withColumn("level", left / F.sum("weight").over(rest))
    free = F.when(F.col("level") <= F.col("limit") / F.col("weight"), F.col("level"))
    return level.withColumn("level", F.max(free).over(whole)).select(
        "source", "source_size", "n_units", F.least("limit", F.col("level") * F.col("weight")).alias("target")
    )


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: int = 3) -> DataFrame:
    """How often each document goes into a mix with the sources at their targets.

    ``docs`` needs doc_id, source and text.  Keeps its rows and columns and adds
    these, which replace any of the same names:

    - size (long): words in the text, 0 for null;
    - source_size (long): words of the whole source; null is a source too;
    - target (double): words the source should give, see ``source_targets``;
    - copies (int): times the document is taken, 0 to ``most``.

    The same rows give the same choice whatever their order.  Rows that agree
    in doc_id, source and text are taken alike.  A source without words gives
    nothing.
    """
    docs = docs.drop("size", "source_size", "target", "copies", "unit")
    sized = docs.withColumn("unit", F.xxhash64("doc_id", "source", "text")).withColumn(
        "size", F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD_PATTERN)).cast("long")
    )
    units = sized.groupBy("unit", "source").agg(F.count("*").alias("count"), F.sum("size").alias("size"))
    units = materialize(units, "units")
    sources = units.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_units"))
    sources = bounded_broadcast(materialize(source_targets(sources, weights, most), "sources"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    named = units.withColumnRenamed("source", "_source")
    rated = named.join(sources, F.col("_source").eqNullSafe(F.col("source"))).withColumn("rate", rate)
    open_units = rated.select(
        "unit", "source", "count", "size", "n_units", (F.col("rate") - F.floor("rate")).alias("chance")
    )
    aside = F.expr(f"pmod(xxhash64(unit, 1), n_units) < {RESERVE}")
    reserve, open_units, settled = open_units.where(aside), open_units.where(~aside), []
    for per_block in BLOCKS:
        blocks = F.ceil(F.col("n_units") / per_block)
        block = F.xxhash64("source", F.pmod(F.xxhash64("unit"), blocks), F.lit(per_block))
        dealt = open_units.select(
            block.alias("block"), "unit", "source", "count", "size", "n_units", "chance"
        ).repartition("block")
        flown = dealt.sortWithinPartitions("block", "unit").mapInArrow(
            _fly, "unit long, source string, count long, size long, n_units long, chance double"
        )
        flown = materialize(flown, "flight")
        settled.append(flown.where("chance in (0, 1)"))
        open_units = flown.where("chance not in (0, 1)")
    left = open_units.union(reserve.select(open_units.columns))
    settled.append(left.groupBy("source").applyInPandas(land, left.schema))
    choice = settled[0].union(settled[1]).union(settled[2]).select("unit", F.col("source").alias("_source"), "chance")
    chosen = sized.join(choice, (sized["unit"] == choice["unit"]) & F.col("source").eqNullSafe(F.col("_source")))
    chosen = chosen.drop("unit", "_source").withColumnRenamed("source", "_source")
    out = chosen.join(sources, F.col("_source").eqNullSafe(F.col("source")))
    return out.withColumn("copies", (F.floor(rate) + F.col("chance")).cast("int")).select(
        *docs.columns, "size", "source_size", "target", "copies"
    )
