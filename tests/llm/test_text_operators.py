"""Repeated passages, rules, language, quality and tokens on small built texts."""

from __future__ import annotations

import hashlib
import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripdemand.llm import bpe
from tripdemand.llm.bpe import (
    SPLIT_PATTERN,
    Encoder,
    StreamDecoder,
    decode_tokens,
    encode_texts,
    read_ranks,
    token_digests,
)
from tripdemand.llm.language import codewords, identify_language, train_language_model
from tripdemand.llm.quality import score_quality, train_quality_model
from tripdemand.llm.rules import apply_quality_rules, text_statistics
from tripdemand.llm.substrings import COVERS, remove_repeats

WORD = r"[^\x20\x09-\x0D]+"
ODD = [None, "", "  \n ", "x", "a a a a a a a", "é ü ñ\n\n", "tab\there\x0bthere", "#" * 300, "so " * 3000]


def test_covers_hold_every_difference():
    for period, places in COVERS.items():
        assert {(a - b) % period for a in places for b in places} == set(range(period))


def without_repeats(texts: list[str | None], window: int) -> list[tuple[int, list[str]]]:
    words = [re.findall(WORD, t or "") for t in texts]
    found = Counter(tuple(w[i : i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for w in words:
        gone = set()
        for i in range(len(w) - window + 1):
            if found[tuple(w[i : i + window])] > 1:
                gone |= set(range(i, i + window))
        out.append((len(w), [x for i, x in enumerate(w) if i not in gone]))
    return out


@pytest.mark.parametrize("window", [5, 12, 35])
def test_repeated_passages_equal_a_count_of_all_windows(spark, window):
    rng = random.Random(window)
    vocabulary = [f"v{i}" for i in range(60)]
    shared = [rng.choices(vocabulary, k=k) for k in (window - 1, window, window + 1, 3 * window)]
    texts = list(ODD)
    for _ in range(40):
        parts = [w for _ in range(4) for w in rng.choices(vocabulary, k=rng.randrange(30)) + rng.choice(shared)]
        texts.append(rng.choice([" ", "\n", " \t "]).join(parts))
    texts += texts[-3:]
    # doc_ids repeat and are missing; n_words clashes with a result column
    rows = [(None if i % 7 == 0 else i // 2, t, "x") for i, t in enumerate(texts)]
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string, n_words string"), window).collect()
    result = Counter((r.doc_id, r.n_words, r.n_removed, *re.findall(WORD, r.text or "")) for r in got)
    want = Counter(
        (row[0], n, n - len(kept), *kept) for row, (n, kept) in zip(rows, without_repeats(texts, window))
    )
    assert result == want


def test_statistics_equal_plain_counts(spark):
    rng = random.Random(5)
    texts = ODD + ["\n".join(" ".join(rng.choices("ab*c$", k=rng.randrange(9))) for _ in range(12)) for _ in range(40)]
    got = text_statistics(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    for r in got.collect():
        text = texts[r.doc_id] or ""
        words = re.findall(WORD, text)
        runs = Counter(zip(words, words[1:], words[2:]))
        again = {i + k for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if re.search(WORD, line)]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(again))
        assert (r.n_symbols, r.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))


def test_runs_of_a_very_long_text_are_not_confused(spark):
    # The hashes of these two runs agree in their lower 43 bits.
    text = F.concat(F.lit("w3095323 x y w4012245 x y"), F.repeat(F.lit(" so"), F.lit(1 << 20)))
    got = text_statistics(spark.range(1).select(text.alias("text"))).first()
    assert (got.n_words, got.n_repeat_words) == ((1 << 20) + 6, 1 << 20)


def test_rules_drop_texts_unusual_for_their_kind(spark):
    rng = random.Random(2)
    schema = "doc_id long, text string, lang string, source string"
    rows = [(i, " ".join(f"{rng.random():.4f}" for _ in range(80)), "aa", ("s", "t", None)[i % 3]) for i in range(900)]
    rows += [(1000, rows[0][1].replace(".", "#$%*"), "aa", "s"), (1001, "too short", None, None), (1002, None, "aa", "s")]
    got = {r.doc_id: r for r in apply_quality_rules(spark.createDataFrame(rows, schema)).collect()}
    assert [i for i, r in got.items() if not r.kept] == [i for i in got if i >= 1000]
    assert not got[1000].base_failed and got[1001].base_failed
    assert apply_quality_rules(spark.createDataFrame([], schema)).count() == 0


def test_rules_keep_what_a_part_of_a_source_shares(spark):
    rng = random.Random(3)

    def text(table: bool) -> str:
        return " ".join(f"{rng.random():.4f}" + "|" * table for _ in range(80))

    rows = [(i, text(i % 5 == 0 and i % 2 == 0), "aa", "st"[i % 2]) for i in range(1000)] + [(1001, text(True), "aa", "t")]
    got = apply_quality_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert [r.doc_id for r in got.where("not kept").collect()] == [1001]


def test_codewords_differ_in_many_bits():
    for n in (2, 4, 6, 40):
        code = codewords(n)
        apart = [(a != b).sum() for i, a in enumerate(code) for b in code[:i]]
        assert min(apart) >= max(1, code.shape[1] // 4)


def test_languages_are_told_apart(spark):
    rng = random.Random(3)
    sounds = {"aa": ["ka", "to", "mi"], "bb": ["sch", "ung", "er"], "cc": ["eau", "é", "que"], "dd": ["ción", "os", "ll"]}
    rows = [
        (lang, " ".join("".join(rng.choices(part, k=3)) for _ in range(20))) for lang, part in sounds.items() for _ in range(60)
    ]
    train = spark.createDataFrame(rows + [(None, "ka"), ("aa", None)], "lang string, text string")
    model = train_language_model(train)
    got = identify_language(train, model).collect()
    assert all(r.lang_pred == r.lang for r in got if r.lang and r.text)
    odd = spark.createDataFrame([(t, 1) for t in (None, "", "12 %", "é")], "text string, score int")
    assert [r.lang_pred for r in identify_language(odd, model).collect()][:3] == ["und"] * 3
    nothing = train_language_model(train.limit(0))
    assert {r.lang_pred for r in identify_language(odd, nothing).collect()} == {"und"}


def test_quality_of_held_out_documents(spark):
    rng = random.Random(4)

    def text(good: bool) -> str:
        def word() -> str:
            return "".join(rng.choices("aeinorst", k=5)) + ("" if good or rng.random() < 0.2 else "$$%")

        return "\n".join(" ".join(word() for _ in range(rng.randrange(1, 15))) for _ in range(rng.randrange(1, 8)))

    rows = [(i, text(i % 3 > 0), int(i % 3 > 0)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = train_quality_model(docs, docs.where("doc_id < 200"))
    got = score_quality(docs.where("doc_id >= 200"), model).collect()
    assert np.mean([(r.score >= 0.5) == (r.label == 1) for r in got]) > 0.97
    odd = score_quality(spark.createDataFrame([(t,) for t in ODD], "text string"), model).collect()
    assert all(0 <= r.score <= 1 for r in odd)
    unlabelled = train_quality_model(docs, docs.where("doc_id < 0"))
    assert {round(r.score, 3) for r in score_quality(docs, unlabelled).collect()} == {0.5}


@pytest.fixture(scope="module")
def ranks():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return read_ranks(os.path.join(folder, "byte_bpe_50k.tiktoken"))


def test_tokens_equal_those_of_merging_by_rank(spark, ranks):
    import tiktoken

    reference = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(6)
    texts = ODD + ["".join(rng.choices("abcdehinorst  't\n1é€𝄞", k=rng.randrange(200))) for _ in range(300)]
    texts += ["a" * 3000, "the" * 900, "<|endoftext|> is text"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in decode_tokens(encode_texts(rows, ranks), ranks).collect():
        assert r.tokens == reference.encode_ordinary(r.text or "")
        assert r.decoded == (r.text or "")


def test_decoder_waits_for_whole_characters(ranks):
    tokens = {rank: token for token, rank in ranks.items()}
    ids = Encoder(ranks).encode("a 𝄞€ b").tolist()
    decoder = StreamDecoder(tokens)
    parts = [decoder.feed([i]) for i in ids] + [decoder.feed([], final=True)]
    assert "".join(parts) == "a 𝄞€ b" and "" in parts[:-1]
    assert StreamDecoder({0: b"\xe2\x82"}).feed([0], final=True) == "�"


def test_kept_tables_stay_within_their_bytes(ranks, monkeypatch):
    for table, room in (("KEPT_PIECES", 1 << 20), ("KEPT_STATES", 3 << 20)):
        monkeypatch.setattr(bpe, table, room)
    rng = random.Random(6)
    encoder = Encoder(ranks)
    tracemalloc.start()
    for _ in range(20):
        encoder.encode(" ".join("".join(rng.choices("abcdefghijklmnop", k=7)) for _ in range(500)))
        assert encoder.size <= 1 << 20 and encoder.transducer.size < 1.01 * (3 << 20)
    kept, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert encoder.older and kept < 5 << 20


def test_digests_are_those_of_ids_and_text(spark, ranks):
    encoder = Encoder(ranks)
    rows = [(i if i else None, t, "x") for i, t in enumerate([*ODD, "Été, don't €"])]
    got = token_digests(spark.createDataFrame(rows, "doc_id long, text string, n_tokens string"), ranks).collect()
    for row, (doc_id, text, _) in zip(sorted(got, key=lambda r: r.doc_id or 0), rows):
        ids = encoder.encode(text or "").tolist()
        digests = [hashlib.sha256(x.encode()).hexdigest() for x in (" ".join(map(str, ids)), text or "")]
        assert tuple(row) == (doc_id, len(ids), *digests)
    assert token_digests(spark.createDataFrame([], "doc_id long, text string"), ranks).isEmpty()
