"""Personal data: strict forms against plain patterns, votes of known reliability, and looser forms."""

from __future__ import annotations

import random
import re

import numpy as np

from tripdemand.llm.personal import KINDS, estimate_reliability, find_personal_data, loose_spans, strict_spans

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def holds(kind: str, found: str) -> bool:
    digits = [int(c) for c in found if c.isdigit()]
    if kind == "ip":
        return all(int(part) <= 255 for part in found.split("."))
    if kind == "card":
        total = sum(sum(divmod(2 * d, 10)) if i % 2 else d for i, d in enumerate(reversed(digits)))
        return 12 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def plain(text: str) -> list[tuple[str, int, int]]:
    found = [
        (m.start(), KINDS.index(kind), m.end())
        for kind, pattern in PATTERNS.items()
        for m in re.finditer(pattern, text)
        if holds(kind, m[0])
    ]
    return [(KINDS[kind], start, end) for start, kind, end in sorted(found)]


# All addresses and numbers here are made up for the test.
def made_up_texts() -> list[str]:
    rng = random.Random(8)
    parts = ["a@b.c", "x.y%z@mail.example.org", "@", ".", "-", " ", "+", "(", "é", "٣", "\n", "10.0.0.1", "256.1.1.1"]
    parts += ["4111 1111 1111 1111", "5500-0000-0000-0004", "+1 (555) 010-0199", "+49 30 0101", "007", "1.2.3.4.5.6.7.8"]
    parts += [str(rng.randrange(10**k)) for k in (1, 2, 3, 8, 16)]
    return ["".join(rng.choices(parts, k=rng.randrange(1, 14))) for _ in range(4000)]


def test_strict_forms_equal_plain_patterns():
    for text in made_up_texts():
        assert [(KINDS[kind], start, end) for start, kind, end in strict_spans(text)] == plain(text), text


def test_very_long_runs_end_soon():
    for text in ("a" * 10**6, "1" * 10**6, "1.1 " * 10**5, "a@" * 10**5, "+1" + " " * 10**6, "1 " * 10**6):
        assert strict_spans(text) == loose_spans(text, []) == []


def test_reliability_of_labelers_is_recovered():
    rng = np.random.default_rng(4)
    right = np.array([0.95, 0.8, 0.6, 0.7])
    true = rng.random(40_000) < 0.3
    votes = np.where(rng.random((40_000, 4)) < right, true[:, None], ~true[:, None]) * 2
    votes[rng.random(votes.shape) < 0.3] = 1
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    # What the known rates would decide is the best that can be done.
    best = np.log(0.3 / 0.7) + (patterns - 1) @ np.log(right / (1 - right)) > 0
    p, rates = estimate_reliability(patterns, counts, steps=300)
    assert np.allclose(rates[:, 1, 2] / (rates[:, 1, 2] + rates[:, 1, 0]), right, atol=0.05)
    assert counts[(p > 0.5) == best].sum() > 0.98 * counts.sum()


def test_looser_forms_are_told_from_other_numbers(spark):
    rng = random.Random(2)
    # Made-up numbers: half follow words for a phone, half those for orders and versions.
    rows = []
    for i in range(400):
        number = f"0{rng.randrange(100, 999)} {rng.randrange(10**6, 10**7)}"
        date = f"20{rng.randrange(10, 30)}-{rng.randrange(10, 13)}-{rng.randrange(10, 29)}"
        texts = (f"please call {number} soon", f"order {date} came", "write to jo (at) mail (dot) org")
        rows.append((i, texts[i % 3], "x"))
    rows += [(None, None, "x"), (None, "", "x"), (7, "tel +1 555 010 0199", "x"), (7, "tel +1 555 010 0199", "x")]
    got = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string, spans string")).collect()
    assert len(got) == len(rows) and "text" not in got[0]
    kinds = {0: ["phone"], 1: [], 2: ["email"]}
    found = [(r.doc_id, [s.kind for s in r.spans], all(s.strict for s in r.spans)) for r in got]
    loose = [x for x in found if x[0] is not None and (x[0] != 7 or not x[2])]
    assert sum(k == kinds[i % 3] for i, k, _ in loose) >= 0.98 * len(loose)
    assert found.count((7, ["phone"], True)) == 2 and found.count((None, [], True)) == 2


def test_no_documents_give_no_rows(spark):
    assert find_personal_data(spark.createDataFrame([], "doc_id long, text string")).isEmpty()
