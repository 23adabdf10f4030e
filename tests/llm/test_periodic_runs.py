"""Periodic runs against a search of all periods and places."""

from __future__ import annotations

import hashlib
import random
import re
from fractions import Fraction

import pytest

from tripdemand.llm.periods import collapse_periodic_runs, run_digests

WORD = r"[^\x20\x09-\x0D]+"


def all_runs(words: list[str], least: int) -> list[tuple[int, int, int]]:
    """(start, length, period) by comparing the text with itself at every distance."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            length = j - i + period
            # A stretch found at a smaller distance has that as its period.
            if j > i and length >= max(least, 3 * period):
                if not any(s <= i and i + length <= s + n for s, n, _ in found):
                    found[i, length, period] = None
            i = j + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def built_texts() -> list[str | None]:
    rng = random.Random(3)
    texts = [None, "", " \n", "one", "a " * 23, "a " * 24, "a b " * 12, "a b c " * 400, "x\x0by\tz " * 9]
    for _ in range(150):
        words = []
        for _ in range(rng.randrange(1, 6)):
            part = rng.choices("abcde", k=rng.choice([1, 2, 3, 5, 8, 9, 15, 16, 17, 31, 33, 60]))
            part = (part * 9)[: int(len(part) * rng.choice([1, 2.9, 3, 3.4, 5]))]
            words += part + rng.choices("abcde", k=rng.randrange(4))
        texts.append(rng.choice([" ", "\n", " \t "]).join(words))
    return texts + texts[-2:]


@pytest.mark.parametrize("least", [24, 7])
def test_runs_equal_a_comparison_at_every_distance(spark, least):
    texts = built_texts()
    # doc_ids are missing and n_removed clashes with a result column
    rows = [(None if i == 5 else i, t, i, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, place long, n_removed string").repartition(3)
    collapsed = collapse_periodic_runs(docs, least)
    digests = {r.doc_id: r for r in run_digests(collapsed).collect()}
    assert collapsed.count() == len(texts)
    for r in collapsed.collect():
        words = re.findall(WORD, texts[r.place] or "")
        runs = all_runs(words, least)
        assert [tuple(x) for x in r.runs] == runs
        gone = {i for s, n, p in runs for i in range(s + p, s + n)}
        kept = [w for i, w in enumerate(words) if i not in gone]
        assert re.findall(WORD, r.text or "") == kept and r.n_removed == len(gone)
        assert runs or r.text == texts[r.place]
        d = digests[r.doc_id]
        assert d.n_runs == len(runs)
        assert d.collapsed_sha256 == hashlib.sha256(" ".join(kept).encode()).hexdigest()
        lines = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        assert d.runs_sha256 == hashlib.sha256(lines.encode()).hexdigest()
        best = min(runs, key=lambda x: (-Fraction(x[1], x[2]), x[0], x[2]), default=(None, None, None))
        assert (d.start, d.length, d.period) == best
        assert d.exponent_milli == (1000 * best[1] // best[2] if runs else None)


def test_no_documents_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert run_digests(collapse_periodic_runs(docs)).isEmpty()
