"""Near-duplicate documents by circulant MinHash, banding and exact comparison.

Two permutations of a fixed set of slots give every coordinate of a signature.
The first scatters a document's shingles over the slots.  The second, shifted
by k places in a circle, gives coordinate k.  The coordinates of one slot are
therefore neighbours in memory, and a signature is a minimum over short slices.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripdemand.llm.components import connected_components
from tripdemand.llm.text import Rolling, WordHasher, Words, chunks, mix64, runs_within
from tripdemand.session import materialize
from tripdemand.workers import ship_by_value

ship_by_value(__name__)

SLOTS = 1 << 20
BANDS = 32
ROWS_PER_BAND = 5
# Shingles compared in one block of documents (8 bytes each).
BLOCK_SHINGLES = 1 << 20


class Shingler:
    """Distinct hashed shingles of each text, sorted."""

    def __init__(self, length: int):
        self.length = length
        self.hasher = WordHasher(seed=11, fold_case=True)

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        words = Words(texts)
        hashes = self.hasher.words(words)
        start = runs_within(words, self.length)
        runs = self.hasher.runs(hashes, start, self.length)
        cut = np.searchsorted(start, words.bounds)
        out = []
        for i in range(len(texts)):
            first, last = words.bounds[i], words.bounds[i + 1]
            if 0 < last - first < self.length:
                out.append(self.hasher.runs(hashes, np.array([first]), last - first))
            else:
                out.append(np.unique(runs[cut[i] : cut[i + 1]]))
        return out


class Signatures:
    """Band hashes of shingle sets from two permutations of the slots."""

    def __init__(self):
        rng = np.random.default_rng(7)
        self.scatter = rng.permutation(SLOTS).astype(np.uint32)
        ring = rng.permutation(SLOTS).astype(np.uint32)
        size = BANDS * ROWS_PER_BAND
        ring = np.concatenate([ring, ring[:size]])
        self.shifted = np.lib.stride_tricks.sliding_window_view(ring, size)
        self.factors = rng.integers(1 << 63, size=ROWS_PER_BAND, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self.band = mix64(np.arange(1, BANDS + 1, dtype=np.uint64))

    def bands(self, shingles: np.ndarray) -> np.ndarray:
        places = self.scatter[(shingles % np.uint64(SLOTS)).astype(np.int64)]
        parts = [self.shifted[places[i : i + 2048]].min(axis=0) for i in range(0, len(places), 2048)]
        lowest = np.minimum.reduce(parts).astype(np.uint64).reshape(BANDS, ROWS_PER_BAND)
        return mix64((lowest * self.factors).sum(axis=1) ^ self.band).view(np.int64)


def _sign(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    shingler, signatures = Shingler(length), Signatures()
    for batch in chunks(batches):
        sets = shingler.sets(batch.column("text"))
        sums = [
            np.array([mix64(s + np.uint64(salt)).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)
            for salt in (1, 2)
        ]
        bands = [signatures.bands(s) if len(s) else [] for s in sets]
        yield pa.record_batch(
            [
                batch.column("doc_id"),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array(sums[0]),
                pa.array(sums[1]),
                pa.array(bands, pa.list_(pa.int64())),
            ],
            ["doc_id", "n_shingles", "sum_a", "sum_b", "bands"],
        )


def _collect_sets(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    shingler = Shingler(length)
    for batch in chunks(batches):
        sets = [s.tobytes() for s in shingler.sets(batch.column("text"))]
        yield pa.record_batch([batch.column("node"), pa.array(sets, pa.binary())], ["node", "shingles"])


def link_block(nodes: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join every pair of similar sets in a block, directly or through others.

    Compares one set with all others at a time, and stops when only members of
    the largest group have not been compared: two sets in different groups have
    then been compared, so no link between groups is missed.
    """
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    present = np.zeros(codes.max() + 1, np.int32)
    group = np.arange(len(sets))
    waiting = np.ones(len(sets), bool)
    links = []
    while True:
        counts = np.bincount(group, minlength=len(sets))
        left = np.flatnonzero(waiting & (group != counts.argmax()))
        if not len(left):
            return links
        for one in left[:1] if counts.max() == 1 else left:
            own = codes[starts[one] : starts[one] + sizes[one]]
            present[own] = 1
            shared = np.add.reduceat(present[codes], starts)
            present[own] = 0
            waiting[one] = False
            alike = 100 * shared >= percent * (sizes + sizes[one] - shared)
            for other in np.unique(group[alike & (group != group[one])]):
                member = np.flatnonzero(alike & (group == other))[0]
                links.append((int(nodes[one]), int(nodes[member])))
                group[group == other] = group[one]


def _link(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by block; a block may go on in the next batch."""
    block, nodes, sets = None, [], []

    def links() -> pa.RecordBatch:
        found = link_block(np.array(nodes), sets, percent) if len(nodes) > 1 else []
        return pa.record_batch(
            [pa.array([x[0] for x in found], pa.int64()), pa.array([x[1] for x in found], pa.int64())], ["a", "b"]
        )

    for batch in batches:
        for key, node, shingles in zip(*(batch.column(c) for c in ("block", "node", "shingles"))):
            if key.as_py() != block:
                if len(nodes) > 1:
                    yield links()
                block, nodes, sets = key.as_py(), [], []
            nodes.append(node.as_py())
            sets.append(np.frombuffer(shingles.as_buffer(), np.uint64))
    yield links()


def similar_links(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) within each pivot's candidates, (pivot, node, n_shingles).

    A pivot with many candidates is dealt out in parts, and each pair of parts
    is one block, so a block's memory is bounded and no pair goes uncompared.
    """
    parts = members.groupBy("pivot").agg(
        F.ceil(F.sum("n_shingles") / F.lit(BLOCK_SHINGLES)).cast("int").alias("parts")
    )
    dealt = members.join(parts, "pivot").withColumn("part", F.expr("pmod(xxhash64(node), parts)"))
    cells = dealt.withColumn("other", F.explode(F.expr("sequence(0, parts - 1)"))).select(
        "node", F.xxhash64("pivot", F.least("part", "other"), F.greatest("part", "other")).alias("block")
    )
    rows = cells.join(sets, "node").select("block", "node", "shingles")
    return rows.repartition("block").sortWithinPartitions("block", "node").mapInArrow(
        lambda batches: _link(batches, percent), "a long, b long"
    )


def near_duplicates(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents whose word shingles are at least ``percent`` % alike.

    ``docs`` needs doc_id (long) and text; other columns are ignored.  Words are
    compared without regard to the case of A-Z.  A text shorter than ``length``
    words is one shingle.  Returns a row per input row:

    - doc_id, n_shingles (long): size of the document's set;
    - component_id: the smallest doc_id that links of similar sets lead to;
    - kept: whether the document is that one.

    Texts that are null or have no word link to nothing and are kept, as are
    rows without a doc_id.  Rows that repeat a doc_id and its text are the same
    document and are all kept or all dropped.

    Equal sets are merged first, so exact copies cost one row each.  Candidates
    share one of 32 bands of 5 coordinates, which misses 3 in a million pairs
    at 80 % and fewer above, and are then compared on their full sets.
    """
    docs = docs.select("doc_id", "text")
    signed = materialize(
        docs.mapInArrow(
            lambda batches: _sign(batches, length),
            "doc_id long, n_shingles long, sum_a long, sum_b long, bands array<long>",
        ),
        "signatures",
    )
    classes = (
        signed.where("n_shingles > 0 and doc_id is not null")
        .groupBy("sum_a", "sum_b", "n_shingles")
        .agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands"))
    )
    buckets = classes.select("node", "n_shingles", F.explode("bands").alias("bucket"))
    pivots = buckets.groupBy("bucket").agg(F.min("node").alias("pivot"), F.max("node").alias("last"))
    pivots = materialize(pivots.where("pivot < last").drop("last"), "pivots")
    members = materialize(
        buckets.join(pivots, "bucket").select("pivot", "node", "n_shingles").distinct(), "candidates"
    )
    # The list of nodes grows with the corpus, so the plan does not depend on its size.
    wanted = members.select("node").distinct().hint("merge")
    texts = docs.withColumnRenamed("doc_id", "node").join(wanted, "node")
    sets = materialize(
        texts.mapInArrow(lambda batches: _collect_sets(batches, length), "node long, shingles binary"), "shingles"
    )
    groups = connected_components(similar_links(members, sets, percent))
    names = classes.drop("bands").join(groups, "node", "left")
    names = names.select("sum_a", "sum_b", "n_shingles", F.coalesce("component", "node").alias("component"))
    out = signed.drop("bands").join(names, ["sum_a", "sum_b", "n_shingles"], "left")
    return out.select(
        "doc_id",
        "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id")).alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def keep_first_copies(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without near copies: one row of each group of ``near_duplicates``.

    Rows are compared one by one, so doc_ids may repeat or be null.  The row
    with the smallest doc_id stays, and one without a doc_id only if all its
    copies lack one too.  Texts without a word have no copies and all stay.
    """
    rows = docs.withColumn("_row", F.xxhash64(*docs.columns))
    groups = near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"), length, percent)
    # Rows that repeat each other in full share a number.  Those with words must leave only one.
    several = (F.count("*") > 1) & (F.max("n_shingles") > 0)
    groups = groups.groupBy(F.col("doc_id").alias("_row")).agg(
        F.max("component_id").alias("component_id"), several.alias("_several")
    )
    order = rows.groupBy("_row").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id")).alias("_order"))
    first = groups.join(order, "_row").groupBy("component_id").agg(
        F.min(F.struct("_order", "_row", "_several")).alias("first")
    )
    kept = rows.join(first.select("first._row", "first._several"), "_row")
    once = kept.where("_several").select(docs.columns).dropDuplicates()
    return kept.where("not _several").select(docs.columns).union(once)
