"""Language identification with error-correcting output codes.

Every language has a codeword of +1 and -1.  One binary classifier for each bit
weighs a text's character n-grams for one set of languages against the others.
The text's language is the one whose codeword loses least against the
classifiers' outputs, so some bits may be wrong.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripdemand.llm.text import chunks, mix64, text_bytes
from tripdemand.workers import ship_by_value

ship_by_value(__name__)

BUCKETS = 1 << 13
UNDETERMINED = "und"


def codewords(n: int, seed: int = 3) -> np.ndarray:
    """One row of +1 and -1 per class.

    Up to six classes get every way to split them in two, beyond that the best
    of many random codes by the distance of the closest two rows.
    """
    if n < 2:
        return np.ones((n, 1), int)
    if n <= 6:
        return np.array([(1, *rest) for rest in product((1, -1), repeat=n - 1) if -1 in rest]).T
    rng = np.random.default_rng(seed)
    length = 15 * int(np.ceil(np.log2(n)))

    def closest(code: np.ndarray) -> int:
        return int((length - (code @ code.T - 2 * length * np.eye(n))).min())

    return max((rng.choice([-1, 1], (n, length)) for _ in range(50)), key=closest)


def ngram_counts(texts: pa.Array) -> np.ndarray:
    """Hashed counts of runs of 1 to 3 bytes of letters per text, A-Z folded.

    All other bytes count as one blank, and blanks alone are not counted.
    """
    data, offsets = text_bytes(texts)
    fold = np.arange(256, dtype=np.uint64)
    fold[65:91] = fold[97:123]
    fold[:65] = fold[91:97] = fold[123:128] = 0
    byte = fold[data]
    text = np.repeat(np.arange(len(texts)), np.diff(offsets))
    out = np.zeros(len(texts) * BUCKETS)
    code = np.zeros(len(byte), np.uint64)
    for n in (1, 2, 3):
        code = code[: len(byte) - n + 1] * np.uint64(256) + byte[n - 1 :] if len(byte) >= n else code[:0]
        held = (text[: len(code)] == text[n - 1 :][: len(code)]) & (code > 0)
        place = mix64(code[held] + np.uint64(n << 32)) % np.uint64(BUCKETS)
        out += np.bincount(text[: len(code)][held] * BUCKETS + place.astype(np.int64), minlength=len(out))
    return out.reshape(len(texts), BUCKETS)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in chunks(batches, size=1 << 18):
        counts = ngram_counts(batch.column("text"))
        # Long texts count as much as short ones.
        counts /= np.maximum(counts.sum(axis=1, keepdims=True), 1)
        langs = np.array(batch.column("lang").to_pylist())
        for lang in np.unique(langs):
            totals[lang] = totals.get(lang, 0) + counts[langs == lang].sum(axis=0)
    rows = [(lang, i, v) for lang, sums in totals.items() for i, v in enumerate(sums) if v]
    lang, bucket, weight = zip(*rows) if rows else ((), (), ())
    yield pa.record_batch(
        [pa.array(lang, pa.string()), pa.array(bucket, pa.int32()), pa.array(weight, pa.float64())],
        ["lang", "bucket", "weight"],
    )


@dataclass
class LanguageModel:
    languages: list[str]
    code: np.ndarray
    weights: np.ndarray

    def losses(self, texts: pa.Array) -> np.ndarray:
        """Mean loss of each language's codeword, over bits, per text."""
        counts = ngram_counts(texts)
        total = counts.sum(axis=1, keepdims=True)
        # The mean evidence of an n-gram, scaled up with the root of their number.
        outputs = counts @ self.weights / np.maximum(total, 1) * np.sqrt(np.minimum(total, 400))
        # Bits whose classifier is sure of this text weigh more.
        sure = np.abs(outputs) + 1e-9
        sure /= sure.sum(axis=1, keepdims=True)
        return np.stack([(sure * np.logaddexp(0, -outputs * word)).sum(axis=1) for word in self.code], axis=1)


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Fit one classifier per code bit on all rows with a text and a language.

    The n-grams are counted on Spark; the driver gets one row per language and
    bucket, at most 8192 per language.  Each bit's classifier is the log ratio
    of n-gram shares between the languages on either side, each language
    weighing the same however many texts it has.
    """
    labelled = docs.where("lang is not null and text is not null").select("lang", "text")
    counted = labelled.mapInArrow(_count, "lang string, bucket int, weight double")
    rows = counted.groupBy("lang", "bucket").agg(F.sum("weight").alias("weight")).toPandas()
    languages = sorted(rows["lang"].unique())
    table = np.zeros((len(languages), BUCKETS))
    table[np.searchsorted(languages, rows["lang"]) if languages else [], rows["bucket"]] = rows["weight"]
    share = table / np.maximum(table.sum(axis=1, keepdims=True), 1e-300) + 0.01 / BUCKETS
    code = codewords(len(languages))
    weights = [
        np.log(share[word > 0].mean(axis=0) / share[word < 0].mean(axis=0)) if -1 in word else np.zeros(BUCKETS)
        for word in code.T
    ]
    return LanguageModel(languages, code, np.array(weights).reshape(-1, BUCKETS).T)


def _identify(batches: Iterator[pa.RecordBatch], model: LanguageModel) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches, size=1 << 18):
        texts = batch.column("text")
        letters = np.array([any(c.isalpha() for c in t or "") for t in texts.to_pylist()], bool)
        languages, score, margin = [UNDETERMINED] * len(texts), np.zeros(len(texts)), np.zeros(len(texts))
        if model.languages:
            losses = model.losses(texts)
            chance = np.exp(4 * (losses.min(axis=1, keepdims=True) - losses))
            chance /= chance.sum(axis=1, keepdims=True)
            best = losses.argmin(axis=1)
            ranked = np.sort(chance, axis=1)
            score = np.where(letters, ranked[:, -1], 0.0)
            margin = np.where(letters, ranked[:, -1] - (ranked[:, -2] if len(model.languages) > 1 else 0), 0.0)
            languages = [model.languages[b] if ok else UNDETERMINED for b, ok in zip(best, letters)]
        columns = {name: batch.column(name) for name in batch.schema.names}
        columns["lang_pred"] = pa.array(languages, pa.string())
        columns["score"] = pa.array(score, pa.float64())
        columns["ambiguous"] = pa.array(margin < 0.05)
        yield pa.record_batch(list(columns.values()), list(columns))


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of every whole text from the text alone.

    Keeps the rows and columns of ``docs`` and adds these, which replace any of
    the same names:

    - lang_pred: the language with the nearest codeword, the first by name on a
      tie; ``und`` if the text is null or has no letter, or for a model without
      languages;
    - score (double): 0 to 1, the language's share of the evidence, 0 for ``und``;
    - ambiguous: whether the next codeword is about as near, also for ``und``.
    """
    docs = docs.drop("lang_pred", "score", "ambiguous")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    return docs.mapInArrow(
        lambda batches: _identify(batches, model), f"{fields}, lang_pred string, score double, ambiguous boolean"
    )
