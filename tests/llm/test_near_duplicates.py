"""Near-duplicate groups against all pairs compared in plain Python."""

from __future__ import annotations

import random
import re

import numpy as np

from tripdemand.llm.components import connected_components
from tripdemand.llm.minhash import link_block, near_duplicates

DOC = "doc_id long, text string, bands int"


def shingles(text: str | None, length: int) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if 0 < len(words) < length:
        return {tuple(words)}
    return {tuple(words[i : i + length]) for i in range(len(words) - length + 1)}


def expected(rows: list[tuple], length: int, percent: int) -> dict[int, tuple]:
    sets = {row[0]: shingles(row[1], length) for row in rows}
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_groups_equal_those_of_all_pairs(spark):
    rng = random.Random(1)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = []
    for _ in range(12):  # invented texts, each with copies that drift away from it
        words = rng.choices(vocabulary, k=80)
        for _ in range(8):
            texts.append(" ".join(words))
            words = [rng.choice(vocabulary) if rng.random() < 0.04 else w for w in words]
    odd = [None, "", " \n\t", "one", "One", "one two", "A b C", "a B c", "é É", "word " * 5000, "word " * 4000]
    rows = [(i, t, None) for i, t in enumerate(texts + odd + texts[:5])]
    for length in (2, 5):
        got = near_duplicates(spark.createDataFrame(rows, DOC), length, 80).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == expected(rows, length, 80)


def test_empty_table_and_rows_without_id(spark):
    assert near_duplicates(spark.createDataFrame([], DOC)).count() == 0
    same = "a b c d e f g"
    got = near_duplicates(spark.createDataFrame([(None, same, 1), (3, same, 1), (2, same, 2)], DOC))
    assert sorted((r.doc_id or 0, r.kept) for r in got.collect()) == [(0, True), (2, True), (3, False)]


def test_block_links_join_chains():
    sets = [np.arange(i, i + 20, dtype=np.uint64) for i in (0, 2, 4, 100, 102, 300)]
    links = link_block(np.arange(6), sets, 80)
    assert {frozenset(x) for x in links} == {frozenset(x) for x in ((0, 1), (1, 2), (3, 4))}


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(40)] + [(90, 80), (80, 90), (7, 7)]
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in got} == {i: 0 for i in range(41)} | {80: 80, 90: 80}
