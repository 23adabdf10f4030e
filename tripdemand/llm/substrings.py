"""Removal of passages that occur more than once in a corpus.

Comparing every run of ``window`` words would need a row for each word.  Runs
are first looked up by anchors: shorter runs that begin at the places of a
difference cover.  Whatever the places of two equal windows in their texts, the
cover holds a pair of places at the same distance into both, so both share an
anchor.  Only windows around anchors found twice are then compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripdemand.llm.text import WordHasher, Words, chunks, mix64, runs_within, spread, without_words
from tripdemand.workers import ship_by_value

ship_by_value(__name__)

# Perfect difference covers: every remainder of the period is a difference of two places.
COVERS = {1: (0,), 3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16), 31: (0, 1, 3, 8, 12, 18)}

# The order matters for the shuffle: small row keys end in zero bytes and anchors
# begin with them, and side by side these compress away.
OCCURRENCE = "_row long, key long, place int, known boolean"


def period_for(window: int) -> int:
    """The largest period whose anchors keep at least two fifths of the window."""
    return max(p for p in COVERS if p == 1 or 5 * (window - p + 1) >= 2 * window)


def row_key() -> Column:
    """Names a row by its doc_id and 16 bits of its text, so rows may repeat or lack a doc_id.

    Keys of small doc_ids compress well, and every occurrence that is shuffled has one.
    """
    text = F.xxhash64("text")
    return F.shiftleft(F.coalesce(F.col("doc_id").cast("long"), text), 16).bitwiseOR(text.bitwiseAND(0xFFFF))


def _occurrences(keys: np.ndarray, rows: np.ndarray, places: np.ndarray) -> pa.RecordBatch:
    """Rows that tell where each key occurs.

    A key found twice in the chunk is known to repeat.  Its occurrences are
    dealt out by their own place, and one row without a place (-1) stands for
    all of them elsewhere, so a very common passage does not meet in one task.
    """
    _, first, back, count = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    known = count[back] > 1
    stand_in = first[count > 1]
    own = mix64(rows.view(np.uint64) * np.uint64(31) + places.astype(np.uint64))
    return pa.record_batch(
        [
            pa.array(np.concatenate([rows, rows[stand_in]])),
            pa.array(np.concatenate([np.where(known, own, keys), keys[stand_in]]).view(np.int64)),
            pa.array(np.concatenate([places, np.full(len(stand_in), -1)]).astype(np.int32)),
            pa.array(np.concatenate([known, np.zeros(len(stand_in), bool)])),
        ],
        ["_row", "key", "place", "known"],
    )


def _places(words: Words, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text and place in the text of each word."""
    text = np.searchsorted(words.bounds, start, "right") - 1
    return text, start - words.bounds[text]


def _anchors(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    period = period_for(window)
    covered = np.isin(np.arange(period), COVERS[period])
    hasher = WordHasher(seed=21)
    for batch in chunks(batches):
        words = Words(batch.column("text"))
        start = runs_within(words, window - period + 1)
        text, place = _places(words, start)
        held = covered[place % period] & (words.counts()[text] >= window)
        # Anchors only point at windows to compare, so 48 bits do and take less to shuffle.
        keys = hasher.runs(hasher.words(words), start[held], window - period + 1) & ~np.uint64(0xFFFF)
        yield _occurrences(keys, batch.column("_row").to_numpy()[text[held]], place[held])


def _flat(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Values of all lists and the number of the list each came from."""
    sizes = np.array([0 if x is None else x for x in lists.value_lengths().to_pylist()], np.int64)
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64), np.repeat(np.arange(len(lists)), sizes)


def _windows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    period = period_for(window)
    hasher = WordHasher(seed=22)
    for batch in chunks(batches):
        words = Words(batch.column("text"))
        places, text = _flat(batch.column("places"))
        near = spread(words.bounds[text] + places, period - 1, 0, len(words.start))
        start = runs_within(words, window)
        start = start[near[start]]
        text, place = _places(words, start)
        keys = hasher.runs(hasher.words(words), start, window)
        yield _occurrences(keys, batch.column("_row").to_numpy()[text], place)


def _cut(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches):
        words = Words(batch.column("text"))
        places, text = _flat(batch.column("places"))
        gone = spread(words.bounds[text] + places, 0, window - 1, len(words.start))
        texts, removed = without_words(batch.column("text"), words, gone)
        columns = {name: batch.column(name) for name in batch.schema.names if name not in ("places", "_row")}
        columns["text"] = texts
        columns["n_words"] = pa.array(words.counts().astype(np.int64))
        columns["n_removed"] = pa.array(removed)
        yield pa.record_batch(list(columns.values()), list(columns))


def _repeated(occurrences: DataFrame) -> DataFrame:
    """(_row, places): the places of each row whose key occurs at least twice."""
    twice = F.count("*").over(Window.partitionBy("key")) > 1
    found = occurrences.withColumn("twice", twice).where("(twice or known) and place >= 0")
    return found.groupBy("_row").agg(F.collect_set("place").alias("places"))


def remove_repeats(docs: DataFrame, window: int = 35) -> DataFrame:
    """Cut every word that lies in a repeated window of ``window`` words.

    A window repeats if its words also begin anywhere else, in another text or
    the same one; all its occurrences go, the first included.  Windows are
    judged on the input.  ``docs`` needs doc_id and text.  Returns its rows and
    columns with ``text`` cut and two more, which replace any of these names:

    - n_words (long): words before the cut;
    - n_removed (long): words cut.

    Null texts stay null and texts shorter than the window stay as they are,
    with n_removed 0.  Rows that repeat each other exactly are repeats of each
    other.  No rows give no rows.
    """
    docs = docs.drop("n_words", "n_removed", "_row").withColumn("_row", row_key())
    texts = docs.select("_row", "text").where("text is not null")
    anchors = texts.mapInArrow(lambda batches: _anchors(batches, window), OCCURRENCE)
    # Both joins deal out the same columns by the same key, so Spark shuffles the texts once.
    near = docs.join(_repeated(anchors), "_row")
    windows = near.mapInArrow(lambda batches: _windows(batches, window), OCCURRENCE)
    marked = docs.join(_repeated(windows), "_row", "left")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.drop("_row").schema.fields)
    return marked.mapInArrow(lambda batches: _cut(batches, window), f"{fields}, n_words long, n_removed long")
