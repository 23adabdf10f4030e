"""Spelling variants against a comparison of all pairs."""

from __future__ import annotations

import random
import re
from collections import Counter

from tripdemand.llm import spellings
from tripdemand.llm.spellings import count_words, group_spellings, near_words


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[i + 1 :] == b[i + 1 :] if len(a) == len(b) else a[i:] == b[i + 1 :])


def grouped(counts: dict[str, int]) -> dict[str, tuple]:
    near = {w: [v for v in counts if one_edit_apart(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None
    out = {}
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        out[w] = (form[w], root, counts[w], len(near[w]), counts.get(form[w]))
    return out


def test_variants_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    # With few words, a higher share makes grams of all lengths.
    monkeypatch.setattr(spellings, "COMMON", 1 / 60)
    rng = random.Random(11)
    words = {"aaaaa": 3, "aaaaaa": 6, "aaaaaaa": 12, "aaaaaaaa": 24, "ééééé": 3, "éééé": 90, "x" * 5000: 5}
    words |= {"x" * 2500 + "y" + "x" * 2499: 3, "x" * 2500 + "y" + "x" * 2500: 2}
    for _ in range(300):
        stem = "".join(rng.choices("abcé", k=rng.randrange(4, 12)))
        words[stem] = rng.randrange(1, 60)
        for _ in range(3):
            i = rng.randrange(len(stem))
            words[stem[:i] + rng.choice(["", "b", stem[i] + "c"]) + stem[i + 1 :]] = rng.randrange(1, 9)
    rows = [(w, n, "x") for w, n in words.items()] + [(None, 9, "x")]
    got = group_spellings(spark.createDataFrame(rows, "word string, n long, form string").repartition(3))
    want = grouped({w: n for w, n in words.items() if len(w) >= 5 and n >= 3})
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in got.collect()} == want
    assert got.count() == len(want) and any(root != form for form, root, *_ in want.values() if form)


def test_words_are_runs_of_latin_letters(spark):
    texts = [None, "", "12 !", "Été ÉTÉ été", "don't x9y", "ŁódŹ straße", "a " * 5000, "a " * 5000]
    got = count_words(spark.createDataFrame([(t, 1) for t in texts], "text string, n int")).collect()
    lower = [re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for t in texts]
    assert {r.word: r.n for r in got} == Counter(w for t in lower for w in re.findall("[a-zÀ-ÿ]+", t))


def test_no_words_give_no_rows(spark):
    empty = spark.createDataFrame([], "text string")
    assert group_spellings(count_words(empty)).isEmpty()


def test_a_vocabulary_is_never_broadcast(spark, capsys):
    # The planner takes a small file of words for small keys, which are many times larger.
    words = spark.createDataFrame([("house", 9), ("mouse", 3)], "word string, n long")
    for result in near_words(words), group_spellings(words):
        result.explain()
        plan = capsys.readouterr().out
        assert "SortMergeJoin" in plan and "Broadcast" not in plan
