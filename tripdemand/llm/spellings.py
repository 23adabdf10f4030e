"""Groups of spelling variants, found by an index of variable-length grams.

A gram that many words have is extended by the letters next to it, so common
grams are long and rare ones short.  One edit of a word affects only the grams
that reach over its place.  Whatever lies before and after is bounded by it and
stays whole, so two words that differ by one edit share the gram that ends there
and the gram that begins there.  Merging these two lists leaves few words to
compare letter by letter, also where each list alone is long.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripdemand.session import materialize
from tripdemand.workers import ship_by_value

ship_by_value(__name__)

LETTERS = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Shortest and longest gram, unless the word ends first.
SHORTEST, LONGEST = 2, 6
# A gram is extended if more than this share of all grams of its length equal it.
# So each length has at most 5,000 grams to extend, whatever the vocabulary.
COMMON = 1 / 5000

KEYS_PER_BATCH = 1 << 16


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n): how often each longest run of Latin letters occurs, with A-Z in lower case."""
    words = F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(f"({LETTERS})"))
    return docs.select(F.explode(words).alias("word")).groupBy("word").agg(F.count("*").alias("n"))


def common_grams(words: DataFrame) -> set[str]:
    """The grams that so many words have that a longer one must tell these apart."""
    length = F.explode(F.sequence(F.lit(SHORTEST), F.lit(LONGEST - 1))).alias("length")
    sized = words.select("word", length).where("length(word) >= length")
    places = F.sequence(F.lit(1), F.length("word") - F.col("length") + 1)
    grams = F.explode(F.transform(places, lambda i: F.substr("word", i, F.col("length")))).alias("gram")
    counts = materialize(sized.select("length", grams).groupBy("length", "gram").count(), "grams")
    total = counts.groupBy("length").agg(F.sum("count").alias("total"))
    common = counts.join(total, "length").where(F.col("count") > COMMON * F.col("total"))
    return {r.gram for r in common.select("gram").collect()}


def _bounds(word: str, common: set[str]) -> tuple[list[int], list[int]]:
    """Where the gram that begins at each place ends, and where the one that ends there begins."""
    n = len(word)
    ends, begins = [], []
    for i in range(n + 1):
        j = i + SHORTEST
        while j < n and j - i < LONGEST and word[i:j] in common:
            j += 1
        ends.append(min(j, n))
        j = i - SHORTEST
        while j > 0 and i - j < LONGEST and word[j:i] in common:
            j -= 1
        begins.append(max(j, 0))
    return ends, begins


def _edit_keys(word: str, common: set[str]) -> Iterator[tuple[str, int, int]]:
    """For each place of an edit: a key, where the part before it ends and where the part after it begins.

    An edit takes a letter's place or adds one between two.  The key holds the
    grams on both sides and how many letters lie there.
    """
    n = len(word)
    ends, begins = _bounds(word, common)
    for i in range(n + 1):
        before = f"{i} {word[begins[i] : i]} "
        for j in (i, i + 1)[: n + 1 - i]:
            yield f"{before}{word[j : ends[j]]} {n - j}", i, j


def _keys(batches: Iterator[pa.RecordBatch], common: set[str]) -> Iterator[pa.RecordBatch]:
    names = ["key", "until", "from", "word", "n"]
    types = [pa.string(), pa.int32(), pa.int32(), pa.string(), pa.int64()]
    rows: list[tuple] = []

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(x, t) for x, t in zip(zip(*rows), types)], names)

    for batch in batches:
        for word, n in zip(batch.column("word").to_pylist(), batch.column("n").to_pylist()):
            for key in _edit_keys(word, common):
                rows.append((*key, word, n))
                if len(rows) == KEYS_PER_BATCH:
                    yield batch_of(rows)
                    rows = []
    if rows:
        yield batch_of(rows)


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n): every two words that differ by one letter added, left out or replaced.

    ``words`` needs distinct ``word`` and ``n``.  Each pair comes in both directions.
    The keys are many times larger than the words, which the planner can't know,
    so they are merged and never broadcast.
    """
    shared = words.sparkSession.sparkContext.broadcast(common_grams(words))
    keys = words.select("word", "n").mapInArrow(
        lambda batches: _keys(batches, shared.value), "key string, until int, `from` int, word string, n long"
    )
    keys = keys.withColumn("key", F.xxhash64("key"))
    merged = keys.alias("a").join(
        keys.alias("b").hint("merge"),
        F.expr(
            "a.key = b.key and a.word != b.word and a.from + b.from > a.until + b.until"
            " and left(a.word, a.until) = left(b.word, b.until)"
            " and substr(a.word, a.from + 1) = substr(b.word, b.from + 1)"
        ),
    )
    # An edit within repeated letters can have several places.
    return merged.selectExpr("a.word", "b.word as near", "b.n as near_n").distinct()


def _follow(links: DataFrame) -> DataFrame:
    """(word, root): the end of each chain of links from ``word`` to ``root``.

    Each step doubles the part of a chain that is covered, and links lead to
    words at least twice as frequent, so a handful of steps always do.
    """
    links = materialize(links, "links")
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = links.join(further.hint("merge"), "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")
        )
        links = materialize(links, "links")
        if links.where("moved").isEmpty():
            return links.drop("moved")
        links = links.drop("moved")


def group_spellings(counts: DataFrame, letters: int = 5, least: int = 3) -> DataFrame:
    """Lead each word to the spelling it is probably a variant of.

    ``counts`` holds distinct words and how often each occurs (word, n).  Words
    of fewer than ``letters`` letters or ``least`` occurrences and null words
    take no part.  Returns one row per other word:

    - word, n;
    - form: of the words one letter away the most frequent one (of equals the
      first in code-point order), if at least twice as frequent, else null;
    - root: where forms lead to in the end, the word itself if it has none;
    - n_near (long): number of words one letter away;
    - form_n (long): n of the form.

    No words give no rows.
    """
    words = counts.select("word", "n").where((F.length("word") >= letters) & (F.col("n") >= least))
    words = materialize(words, "words")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    twice = -F.col("best.n") >= 2 * F.col("n")
    judged = words.join(near.hint("merge"), "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(twice, F.col("best.near")).alias("form"),
        F.when(twice, -F.col("best.n")).alias("form_n"),
    )
    judged = materialize(judged, "forms")
    roots = _follow(judged.where("form is not null").select("word", F.col("form").alias("root")))
    return judged.join(roots.hint("merge"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
