"""Stretches of text that repeat with a fixed period, found by seeds and diagonals.

Words that equal those one period later lie on a diagonal of the text compared
with itself.  A run holds at least three periods, so some number of words in a
row is sure to match: runs of that many words are the seeds.  Each seed is
paired with its next occurrence in the text, which inside a run lies exactly
one period on.  So no more pairs are made than the text has words, however
often a passage repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripdemand.llm.text import WORD_PATTERN, WordHasher, Words, chunks, runs_within, spread, without_words
from tripdemand.workers import ship_by_value

ship_by_value(__name__)

RUNS = "array<struct<start: long, length: long, period: long>>"


def _diagonals(place: np.ndarray, lag: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of the stretches that the seeds of each lag extend to.

    Along a diagonal, a seed that begins one word after the one before it only
    carries the same stretch further, so it opens none of its own.
    """
    order = np.lexsort((place, lag))
    place, lag = place[order], lag[order]
    opens = np.ones(len(place), bool)
    opens[1:] = (np.diff(place) != 1) | (np.diff(lag) != 0)
    closes = np.append(opens[1:], True)[: len(place)]
    first, furthest = place[opens], place[closes] + seed
    return first, furthest - first + lag[opens], lag[opens]


def periodic_runs(words: Words, hasher: WordHasher, least: int) -> np.ndarray:
    """(start, length, period) of every run in the texts, sorted by start and period.

    Seeds of k words find the periods up to k, as long as three periods hold a
    seed and its next occurrence.  Longer periods take seeds of twice the
    length, which only longer texts can hold.
    """
    hashes = hasher.words(words)
    text_end = np.repeat(words.bounds[1:], words.counts())
    text_size = np.repeat(words.counts(), words.counts())
    found = [np.zeros((0, 3), np.int64)]
    above, seed = 0, least - least // 3
    while True:
        start = runs_within(words, seed)
        start = start[text_size[start] >= max(least, 3 * (above + 1))]
        if not len(start):
            break
        keys = hasher.runs(hashes, start, seed)
        order = np.argsort(keys, kind="stable")
        here, after = order[:-1], order[1:]
        same = keys[here] == keys[after]
        place, lag = start[here[same]], start[after[same]] - start[here[same]]
        fits = (lag > above) & (lag <= seed) & (place + lag < text_end[place])
        runs = np.stack(_diagonals(place[fits], lag[fits], seed), axis=1)
        found.append(runs[runs[:, 1] >= np.maximum(least, 3 * runs[:, 2])])
        above, seed = seed, 2 * seed
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapse(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher(seed=31)
    for batch in chunks(batches):
        words = Words(batch.column("text"))
        start, length, period = periodic_runs(words, hasher, least).T
        gone = spread(start + period, 0, length - period - 1, len(words.start))
        offsets = np.searchsorted(start, words.bounds)
        text = np.searchsorted(words.bounds, start, "right") - 1
        fields = {"start": start - words.bounds[text], "length": length, "period": period}
        runs = pa.StructArray.from_arrays([pa.array(x) for x in fields.values()], list(fields))
        columns = {name: batch.column(name) for name in batch.schema.names}
        columns["text"], removed = without_words(batch.column("text"), words, gone)
        columns["n_removed"] = pa.array(removed)
        columns["runs"] = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), runs)
        yield pa.record_batch(list(columns.values()), list(columns))


def collapse_periodic_runs(docs: DataFrame, least: int = 24) -> DataFrame:
    """Find every periodic run of a text and leave only its first period.

    A run is a stretch of words in which each equals the word one period later.
    It has at least ``least`` words and three periods, its period is the
    smallest it has, and it can't be made longer on either side.  Runs may
    overlap.  ``docs`` needs text.  Returns its rows and columns with ``text``
    cut and two more, which replace any of these names:

    - n_removed (long): words cut, each with the white space after it;
    - runs: start (word number from 0), length and period in words, by start
      and then period.

    Null texts stay null and texts without runs stay as they are, with an empty
    list.  Rows are judged one by one, so they may repeat.
    """
    docs = docs.drop("n_removed", "runs")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    return docs.mapInArrow(lambda batches: _collapse(batches, least), f"{fields}, n_removed long, runs {RUNS}")


def _most_repeated(runs: Column) -> Column:
    """The run with the most periods, compared as exact fractions; the first of equal ones."""

    def better(best: Column, run: Column) -> Column:
        more = run["length"] * best["period"] > best["length"] * run["period"]
        return F.when(best.isNull() | more, run).otherwise(best)

    return F.aggregate(runs, F.lit(None).cast("struct<start: long, length: long, period: long>"), better)


def run_digests(collapsed: DataFrame) -> DataFrame:
    """One short row per document: its most repeated run, and digests of all runs and of the text left.

    The digests tell whether two versions of a corpus agree without comparing
    texts.  Takes the result of ``collapse_periodic_runs`` with doc_id.
    """
    words = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(f"({WORD_PATTERN})"))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return collapsed.withColumn("best", _most_repeated(F.col("runs"))).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.*",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2(F.array_join(words, " "), 256).alias("collapsed_sha256"),
    )
