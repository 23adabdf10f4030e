"""Quality rules with thresholds learned per language and source.

All work is done by built-in functions.  Each text's statistics are summed up
in mergeable quantile sketches, one per language and source.  A small group
takes the thresholds of its language, merged from the same sketches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripdemand.llm.text import WORD_PATTERN
from tripdemand.session import bounded_broadcast, materialize

SYMBOLS = "[#*$%&|<>]"
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# The measures held against thresholds, each with the least distance from the
# median that counts as unusual, whatever the group.
# A short text may repeat a header or footer.
MEASURES = {"symbol_share": 0.05, "word_length": 2.0, "repeat_share": 0.3, "dup_line_share": 0.006}

# Texts a group needs for thresholds of its own.
LEAST_TEXTS = 200
# Where a group's tails begin.  What a larger share of its texts have in common is usual for it.
TAIL = 0.15
# How many times the distance between median and tail a text may lie off the median.
REACH = 2.0


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _repeated_words(words: Column) -> Column:
    """Words in runs of three that occur at least twice in the text.

    Each run becomes a hash with its place.  Sorting brings equal runs together
    without comparing all pairs.
    """
    n = F.size(words)

    def numbered(word: Column, i: Column) -> Column:
        run = F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2))
        return F.struct(run.alias("run"), i.alias("place"))

    def places(runs: Column) -> Column:
        def twice(x: Column, i: Column) -> Column:
            before = (i > 0) & (F.get(runs, i - 1)["run"] == x["run"])
            return before | F.coalesce(F.get(runs, i + 1)["run"] == x["run"], F.lit(False))

        return F.sort_array(F.transform(F.filter(runs, twice), lambda x: x["place"]))

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - p, F.lit(3))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)

    runs = F.sort_array(F.slice(F.transform(words, numbered), 1, F.greatest(n - 2, F.lit(0))))
    return _let(_let(runs, places), covered)


def text_statistics(docs: DataFrame) -> DataFrame:
    """Add counts (long) of each whole text; a null text counts as an empty one.

    - n_words: runs of characters that are not white space;
    - word_chars: characters in them;
    - n_symbols: characters that are markup or filler symbols;
    - n_dup_lines: lines with a word that equal an earlier line;
    - n_repeat_words: words in runs of three words that the text has more than once.

    Older columns of these names are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.regexp_extract_all(text, F.lit(f"({WORD_PATTERN})"))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts = _let(
        words,
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            _repeated_words(w).alias("n_repeat_words"),
        ),
    )
    return (
        docs.drop(*STATISTICS)
        .withColumn("_counts", counts)
        .withColumn("n_symbols", F.regexp_count(text, F.lit(SYMBOLS)).cast("long"))
        .withColumn("n_dup_lines", _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"))
        .select("*", "_counts.*")
        .drop("_counts")
    )


def _measures() -> dict[str, Column]:
    words = F.greatest("n_words", F.lit(1))
    return {
        "symbol_share": F.col("n_symbols") / F.greatest("word_chars", F.lit(1)),
        "word_length": F.col("word_chars") / words,
        "repeat_share": F.col("n_repeat_words") / words,
        "dup_line_share": F.col("n_dup_lines") / F.greatest("n_words", F.lit(500)),
    }


def _bounds(sketch: str, slack: float) -> Column:
    """Lowest and highest usual value of a sketched measure."""

    def at(rank: float) -> Column:
        return F.kll_sketch_get_quantile_double(sketch, F.lit(rank))

    low = at(0.5) - F.greatest(REACH * (at(0.5) - at(TAIL)), F.lit(slack))
    high = at(0.5) + F.greatest(REACH * (at(1 - TAIL) - at(0.5)), F.lit(slack))
    return F.struct(low.alias("low"), high.alias("high"))


def adaptive_thresholds(measured: DataFrame) -> DataFrame:
    """(lang, source) with the usual range of each measure, from the rows given.

    A group of fewer than 200 rows takes the range of its whole language, and
    a language of fewer that of all rows.
    """
    names = list(MEASURES)
    groups = measured.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *(F.kll_sketch_agg_double(m).alias(m) for m in names)
    )
    groups = materialize(groups, "sketches")
    merged = [F.sum("n").alias("wide_n"), *(F.kll_merge_agg_double(m).alias(f"wide_{m}") for m in names)]
    for keys in (["lang"], []):
        wide = groups.groupBy(*keys).agg(*merged).withColumnsRenamed({k: f"wide_{k}" for k in keys})
        on = F.lit(True)
        for k in keys:
            on &= F.col(k).eqNullSafe(F.col(f"wide_{k}"))
        few = F.col("n") < LEAST_TEXTS
        joined = groups.join(F.broadcast(wide) if not keys else wide, on)
        groups = joined.select(
            "lang",
            "source",
            F.when(few, F.col("wide_n")).otherwise(F.col("n")).alias("n"),
            *(F.when(few, F.col(f"wide_{m}")).otherwise(F.col(m)).alias(m) for m in names),
        )
    return groups.select("lang", "source", *(_bounds(m, slack).alias(m) for m, slack in MEASURES.items()))


def apply_quality_rules(docs: DataFrame) -> DataFrame:
    """Judge every text by fixed base rules and by what is usual for its kind.

    ``docs`` needs doc_id, text, lang and source; null is a language and a
    source too.  Returns doc_id, the counts of ``text_statistics``, and

    - base_failed: fewer than 50 words, or over half of them in repeated runs;
    - kept: whether the base rules hold and every measure lies in the usual
      range of the text's language and source.

    Thresholds are learned from the texts that pass the base rules.
    """
    counted = text_statistics(docs.select("doc_id", "lang", "source", "text")).drop("text")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    counted = materialize(counted.withColumn("base_failed", failed), "statistics")
    measures = _measures()
    passing = counted.where("not base_failed")
    usual = adaptive_thresholds(passing.select("lang", "source", *(c.alias(m) for m, c in measures.items())))
    usual = usual.withColumnsRenamed({"lang": "_lang", "source": "_source"})
    usual = bounded_broadcast(materialize(usual, "thresholds"))
    same = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    inside = F.lit(True)
    for name, measure in measures.items():
        inside &= measure.between(F.col(f"{name}.low"), F.col(f"{name}.high"))
    kept = ~F.col("base_failed") & F.coalesce(inside, F.lit(True))
    return counted.join(usual, same, "left").select("doc_id", *STATISTICS, "base_failed", kept.alias("kept"))
