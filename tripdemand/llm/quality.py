"""Document quality from a linear-chain conditional random field over lines.

Every line of a text is good or bad.  A line's evidence comes from its own
features and those of the lines before and after it, and the chain ties
neighbouring labels together.  A document's quality is the mean chance of its
lines to be good, weighted by their length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripdemand.llm.text import chunks
from tripdemand.workers import ship_by_value

ship_by_value(__name__)

FEATURES = 9
UPPER = bytes(range(65, 91))
LETTERS = UPPER + bytes(range(97, 123)) + bytes(range(128, 256))
DIGITS = bytes(range(48, 58))


def line_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Features and lengths in bytes of the lines of one text; an empty text is one empty line."""
    seen: set[bytes] = set()
    rows, sizes = [], []
    for line in (text or "").encode().split(b"\n"):
        words = line.split()
        n = len(words)
        size = sum(map(len, words))
        letters = size - len(b"".join(words).translate(None, LETTERS))
        digits = len(line) - len(line.translate(None, DIGITS))
        rows.append(
            (
                np.log1p(n),
                size / max(n, 1),
                letters / max(size, 1),
                digits / max(size, 1),
                (len(line) - len(line.translate(None, UPPER))) / max(letters, 1),
                len(set(words)) / max(n, 1),
                line.count(b"|") / max(n, 1),
                line in seen,
                n == 0,
            )
        )
        sizes.append(size)
        seen.add(line)
    return np.array(rows, float), np.array(sizes, float)


class Chains:
    """Lines of many documents, one after the other, stepped through side by side."""

    def __init__(self, sizes: np.ndarray):
        self.start = np.concatenate([[0], np.cumsum(sizes)]).astype(int)
        order = np.argsort(-sizes, kind="stable")
        begin = self.start[:-1][order]
        alive = np.searchsorted(-sizes[order], -np.arange(1, sizes.max(initial=0) + 1), "right")
        self.steps = [begin[:n] + t for t, n in enumerate(alive)]

    def with_neighbours(self, x: np.ndarray) -> np.ndarray:
        """Each line's features, those of the lines around it, and a constant."""
        before, after = np.roll(x, 1, axis=0), np.roll(x, -1, axis=0)
        before[self.start[:-1]] = 0
        after[self.start[1:] - 1] = 0
        return np.hstack([x, before, after, np.ones((len(x), 1))])

    def marginals(self, evidence: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Chance of (bad, good) per line, and the expected number of each change of label."""
        good = 1 / (1 + np.exp(-np.clip(evidence, -30, 30)))
        local = np.stack([1 - good, good], axis=1)
        forward, backward = local.copy(), np.ones_like(local)
        for at in self.steps[1:]:
            step = (forward[at - 1] @ change) * local[at]
            forward[at] = step / step.sum(axis=1, keepdims=True)
        for at in self.steps[:0:-1]:
            step = (local[at] * backward[at]) @ change.T
            backward[at - 1] = step / step.sum(axis=1, keepdims=True)
        chance = forward * backward
        chance /= chance.sum(axis=1, keepdims=True)
        later = np.concatenate([*self.steps[1:], np.zeros(0, int)])
        pairs = forward[later - 1][:, :, None] * change * (local[later] * backward[later])[:, None, :]
        pairs /= pairs.sum(axis=(1, 2), keepdims=True)
        return chance, pairs.sum(axis=0)


@dataclass
class QualityModel:
    """Fitted weights; ``mean`` and ``spread`` bring features to one scale."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    change: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def document_evidence(self, x: np.ndarray, lengths: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Log odds of the length-weighted mean chance of a good line, per document."""
        chains = Chains(sizes)
        chance, _ = chains.marginals(
            chains.with_neighbours((x - self.mean) / self.spread) @ self.weights, np.exp(self.change)
        )
        weight = lengths + 1e-6
        first = chains.start[:-1]
        mean = np.add.reduceat(chance[:, 1] * weight, first) / np.add.reduceat(weight, first)
        mean = np.clip(mean, 1e-6, 1 - 1e-6)
        return np.log(mean / (1 - mean))

    def score(self, *lines: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * self.document_evidence(*lines) + self.offset)))


def fit_quality_model(rows: pd.DataFrame, rounds: int = 200, rate: float = 0.1, decay: float = 1e-3) -> QualityModel:
    """Fit on documents given as (features, lengths, label).

    All lines of a document carry its label.  Without rows of both labels the
    model gives every text the share of label 1, or 0.5 if there are no rows.
    """
    if rows["label"].nunique() < 2:
        share = np.clip(rows["label"].mean() if len(rows) else 0.5, 0.01, 0.99)
        flat = np.zeros(FEATURES)
        return QualityModel(
            flat, flat + 1, np.zeros(3 * FEATURES + 1), np.zeros((2, 2)), 0.0, float(np.log(share / (1 - share)))
        )
    sizes = np.array([len(x) for x in rows["lengths"]])
    x = np.concatenate(rows["features"].to_list()).reshape(-1, FEATURES)
    lengths = np.concatenate(rows["lengths"].to_list())
    label = rows["label"].to_numpy()
    chains = Chains(sizes)
    model = QualityModel(x.mean(axis=0), x.std(axis=0) + 1e-3, np.zeros(3 * FEATURES + 1), np.zeros((2, 2)))
    inputs = chains.with_neighbours((x - model.mean) / model.spread)
    target = np.repeat(label, sizes)
    held = np.diag([((sizes - 1) * (label == k)).sum() for k in (0, 1)])
    moments = [np.zeros(len(model.weights) + 4), np.zeros(len(model.weights) + 4)]
    for step in range(1, rounds + 1):
        chance, pairs = chains.marginals(inputs @ model.weights, np.exp(model.change))
        slope = np.concatenate([inputs.T @ (target - chance[:, 1]), (held - pairs).ravel()]) / len(x)
        slope -= decay * np.concatenate([model.weights, model.change.ravel()])
        moments[0] = 0.9 * moments[0] + 0.1 * slope
        moments[1] = 0.99 * moments[1] + 0.01 * slope**2
        move = rate * moments[0] / (1 - 0.9**step) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-9)
        model.weights = model.weights + move[:-4]
        model.change = model.change + move[-4:].reshape(2, 2)
    # Turn the chain's evidence into the chance of label 1.
    evidence = np.stack([model.document_evidence(x, lengths, sizes), np.ones(len(label))], axis=1)
    line = np.array([0.1, 0.0])
    for _ in range(25):
        chance = 1 / (1 + np.exp(-np.clip(evidence @ line, -30, 30)))
        curve = (evidence * (chance * (1 - chance))[:, None]).T @ evidence + 0.1 * np.eye(2)
        line += np.clip(np.linalg.solve(curve, evidence.T @ (label - chance) - 0.1 * line), -1, 1)
    model.slope, model.offset = map(float, line)
    return model


def _featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches):
        lines = [line_features(t) for t in batch.column("text").to_pylist()]
        yield pa.record_batch(
            [
                pa.array([x.ravel() for x, _ in lines], pa.list_(pa.float64())),
                pa.array([n for _, n in lines], pa.list_(pa.float64())),
                batch.column("label").cast(pa.int32()),
            ],
            ["features", "lengths", "label"],
        )


def train_quality_model(docs: DataFrame, labels: DataFrame, sample: int = 6000) -> QualityModel:
    """Fit on at most ``sample`` labelled documents, the first by a hash of their doc_id.

    ``labels`` has doc_id and label (0 or 1); rows with a null are left out.
    """
    chosen = labels.where("doc_id is not null and label is not null").select("doc_id", "label")
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(sample)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return fit_quality_model(
        texts.mapInArrow(_featurise, "features array<double>, lengths array<double>, label int").toPandas()
    )


def _score(batches: Iterator[pa.RecordBatch], model: QualityModel) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches):
        lines = [line_features(t) for t in batch.column("text").to_pylist()]
        score = model.score(
            np.concatenate([x for x, _ in lines]),
            np.concatenate([n for _, n in lines]),
            np.array([len(n) for _, n in lines]),
        )
        columns = {name: batch.column(name) for name in batch.schema.names} | {"score": pa.array(score)}
        yield pa.record_batch(list(columns.values()), list(columns))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` (double, 0 to 1, higher is better) to the rows of ``docs``.

    The score depends on the whole text alone.  A null text counts as an empty
    one.  An older column named ``score`` is replaced.
    """
    docs = docs.drop("score")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    return docs.mapInArrow(lambda batches: _score(batches, model), f"{fields}, score double")
