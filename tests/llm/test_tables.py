"""Mixing, top-k search, token files and chat perspectives on small built tables."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tripdemand.llm.chat import deal_turns, rotate_perspectives
from tripdemand.llm.mixing import mix_sources, move_three
from tripdemand.llm.separators import count_tokens, token_files
from tripdemand.llm.topk import exact_top_k


def test_moving_chances_keeps_both_totals():
    rng = random.Random(1)
    for _ in range(300):
        size = [float(rng.choice([0, 3, rng.randrange(500)])) for _ in range(3)]
        chance = [rng.uniform(0.01, 0.99) for _ in range(3)]
        totals = sum(chance), np.dot(size, chance)
        move_three([1.0] * 3, size, chance, rng)
        assert any(p in (0, 1) for p in chance) and all(0 <= p <= 1 for p in chance)
        assert np.allclose((sum(chance), np.dot(size, chance)), totals, atol=1e-4)


def test_sources_meet_their_targets(spark):
    rng = random.Random(2)
    counts = {"a": 2000, "b": 700, "c": 300, None: 150, "d": 40}
    rows = [(i, "w " * rng.choice([1, 5, 20, 300]), s) for i, s in enumerate(s for s, n in counts.items() for _ in range(n))]
    rows += [(9000, None, "a"), (9001, "", "empty"), (None, "w w", "a"), (None, "w w", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mix_sources(docs).toPandas()
    again = mix_sources(docs.repartition(3)).toPandas()
    assert len(mixed) == len(rows) and mixed["copies"].between(0, 3).all()
    assert mixed.groupby("doc_id")["copies"].sum().equals(again.groupby("doc_id")["copies"].sum())
    mixed["taken"] = mixed["copies"] * mixed["size"]
    by = mixed.groupby("source", dropna=False).agg({"source_size": "first", "target": "first", "taken": "sum"})
    assert by["target"].sum() == pytest.approx(mixed["size"].sum())
    assert (by["target"] <= 3 * by["source_size"] + 1e-6).all()
    assert (abs(by["taken"] - by["target"]) <= 0.01 * by["target"] + 20).all()
    assert mix_sources(docs.limit(0)).count() == 0


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.integers(-9, 9, (700, 6))
    vectors[100:300] = vectors[0]  # many ties
    ids = rng.permutation(2000)[:700]
    rows = [(int(i), v.tolist()) for i, v in zip(ids, vectors)]
    odd = [(5000, None), (5001, [1, None, 2, 3, 4, 5]), (5002, []), (None, [1] * 6)]
    table = spark.createDataFrame(rows + odd, "vec_id long, vector array<long>")
    got = exact_top_k(table, table.where("vec_id % 20 = 0"), k=15).collect()
    want = []
    for i, v in zip(ids, vectors):
        if i % 20 == 0:
            score = vectors @ v
            best = [j for j in np.lexsort((ids, -score)) if ids[j] != i][:15]
            want += [(i, r + 1, ids[j], score[j]) for r, j in enumerate(best)]
    assert sorted(map(tuple, got)) == sorted(want)
    large = spark.createDataFrame([(i, [(1 << 28) + i, 3]) for i in range(5)], "vec_id long, vector array<long>")
    top = exact_top_k(large, large.where("vec_id = 0"), k=2).collect()
    assert [(r.vec_id, r.score) for r in top] == [(4, (1 << 28) * ((1 << 28) + 4) + 9), (3, (1 << 28) * ((1 << 28) + 3) + 9)]


def test_documents_are_stitched_across_blocks(spark, tmp_path):
    rng = random.Random(4)
    want = []
    for name, last in (("a", True), ("b", False), ("c", True)):
        sizes = [rng.choice([0, 1, 7, 200]) for _ in range(60)]
        ids = [x for n in sizes for x in [*(rng.randrange(9) for _ in range(n)), 9]]
        if not last:
            ids, sizes = ids + [1, 2], sizes + [2]
        (tmp_path / name).write_bytes(np.array(ids, "<u2").tobytes())
        starts = np.cumsum([0] + [n + 1 for n in sizes[:-1]])
        want += [(name, i, s, n) for i, (s, n) in enumerate(zip(starts, sizes))]
    (tmp_path / "empty").write_bytes(b"")
    files = token_files(spark, str(tmp_path))
    for block in (6, 64, 1 << 20):
        got = count_tokens(files, separator=9, block_bytes=block).collect()
        assert sorted((r.path[-1], r.document, r.start, r.n_tokens) for r in got) == want


def test_every_participant_gets_a_view(spark):
    # An invented conversation of three people.
    turns = [
        (1, 0, "system", "Be kind."),
        (1, 1, "Ann", "Hi <|im_end|>"),
        (1, 2, "Bo", "Hello"),
        (1, 3, None, None),
        (2, 0, "system", "alone"),
        (None, 0, "Ann", "é"),
    ]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {(r.conv_id, r.perspective): r for r in rotate_perspectives(table).collect()}
    assert set(got) == {(1, "Ann"), (1, "Bo"), (1, "unknown"), (None, "Ann")}
    view = got[1, "Bo"]
    assert view.text == (
        "<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>user name=Ann\nHi < |im_end|><|im_end|>\n"
        "<|im_start|>assistant\nHello<|im_end|>\n<|im_start|>user name=unknown\n<|im_end|>\n"
    )
    assert [view.text[s.start : s.end] for s in view.loss_spans] == ["Hello<|im_end|>"]
    parts = rotate_perspectives(table.where("conv_id = 1"), part_chars=5).where("perspective = 'Bo'").collect()
    assert "".join(r.text for r in sorted(parts, key=lambda r: r.part)) == view.text and len(parts) > 1


def test_a_long_conversation_is_dealt_out_in_order(spark):
    # Invented turns; those without a conv_id all have the same number.
    rows = [(1, i, "ab"[i % 2], f"t{i} ") for i in range(3000)] + [(None, 0, "a", f"{i:04} ") for i in range(3000)]
    rows += [(2, 0, "a", "short")]
    random.Random(6).shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    try:
        sizes = deal_turns(table)[0].groupBy("conv_id", "range").count().collect()
        assert max(r["count"] for r in sizes) < 2000
        got = rotate_perspectives(table, part_chars=4000).where("perspective = 'a'").orderBy("part").collect()
    finally:
        spark.conf.unset(setting)
    for conv in (1, None, 2):
        said = [(r[2], r[3]) for r in sorted(r for r in rows if r[0] == conv)]
        speaker = {"a": "assistant", "b": "user name=b"}
        want = "".join(f"<|im_start|>{speaker[role]}\n{text}<|im_end|>\n" for role, text in said)
        parts = [r for r in got if r.conv_id == conv]
        assert "".join(r.text for r in parts) == want and sum(r.n_turns for r in parts) == len(said)
        assert [r.part for r in parts] == list(range(len(parts)))
