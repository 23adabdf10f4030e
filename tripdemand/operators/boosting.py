"""Gradient boosting of regression trees on daily demand, with shrunk leaves.

The feature table has a row per zone and day, however many trips there are.  It
is kept in memory as blocks of binned values, together with what the trees so
far leave unexplained.  For each level of a tree, every block sums its residuals
per node and bin.  Tasks add these sums up and find the best split of each node,
so only a few numbers per node reach the driver.  The next tree goes on from the
residuals of the last, so no round is ever trained twice.

A leaf's value is its sum of residuals divided by its rows plus ``leaf_penalty``:
a leaf of few rows stays close to zero.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from operator import itemgetter

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripdemand.operators.features import LEADING_FEATURES, TRAILING_FEATURES
from tripdemand.workers import ship_by_value

ship_by_value(__name__)

NUMBERS = LEADING_FEATURES + TRAILING_FEATURES
BLOCK_ROWS = 1 << 20
# Residuals are computed anew from the first ones after this many rounds, which bounds
# what has to be repeated when an executor is lost.
REBASE = 20


@dataclass
class TreeEnsemble:
    """Trees as padded arrays [tree, node]: go left when x <= threshold; a leaf has left = -1."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    weights: np.ndarray
    depth: int

    def arrays(self) -> dict:
        """Plain arrays for a broadcast; ``TreeEnsemble(**arrays)`` rebuilds it."""
        return {k: getattr(self, k) for k in self.__dataclass_fields__}

    def first(self, n: int) -> TreeEnsemble:
        """The ensemble of the first ``n`` trees."""
        return TreeEnsemble(**{k: v if k == "depth" else v[:n] for k, v in self.arrays().items()})

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Sum of weighted tree outputs for each row of ``x`` [rows, features]."""
        n, t = x.shape[0], self.feature.shape[0]
        if t == 0:
            return np.zeros(n)
        trees = np.broadcast_to(np.arange(t), (n, t))
        rows = np.broadcast_to(np.arange(n)[:, None], (n, t))
        idx = np.zeros((n, t), dtype=np.int64)
        for _ in range(self.depth):
            left = self.left[trees, idx]
            leaf = left < 0
            if leaf.all():
                break
            low = x[rows, np.maximum(self.feature[trees, idx], 0)] <= self.threshold[trees, idx]
            idx = np.where(leaf, idx, np.where(low, left, self.right[trees, idx]))
        return (self.value[trees, idx] * self.weights[None, :]).sum(axis=1)


@dataclass
class Block:
    """Rows of the feature table: bins of the numeric features, zone slot, residual, and whether to train on it."""

    bins: np.ndarray
    slot: np.ndarray
    residual: np.ndarray
    train: np.ndarray


@dataclass
class Tree:
    """A tree over bins.  ``column`` is a numeric feature, or the number of these plus a zone's slot."""

    column: np.ndarray
    bin: np.ndarray
    left: np.ndarray
    value: np.ndarray

    def nodes(self, block: Block) -> np.ndarray:
        """The node each row has come to; the right child follows the left one."""
        at = np.zeros(len(block.slot), np.int64)
        rows = np.arange(len(at))
        while True:
            go = self.left[at] >= 0
            if not go.any():
                return at
            column = self.column[at]
            zone = column >= len(NUMBERS)
            high = np.where(
                zone,
                block.slot == column - len(NUMBERS),
                block.bins[rows, np.where(zone, 0, column)] > self.bin[at],
            )
            at = np.where(go, self.left[at] + high, at)


def _make_blocks(tagged: DataFrame, slots: dict[str, int], edges: list[np.ndarray]) -> RDD:
    def make(rows):
        rows = [(slots[r[0]], r[1], r[2], *r[3:]) for r in rows]
        if rows:
            table = np.array(rows, float)
            bins = [np.searchsorted(e, table[:, 3 + i], "left") for i, e in enumerate(edges)]
            yield Block(np.stack(bins, 1).astype(np.uint8), table[:, 0].astype(np.int32), table[:, 1], table[:, 2] > 0)

    parts = max(1, math.ceil(tagged.count() / BLOCK_ROWS))
    rows = tagged.select("zone_id", "label", (F.col("split") == "train").cast("int"), *NUMBERS, "day")
    # In a fixed order, so that a block made again holds the same rows.
    dealt = rows.repartition(parts, "zone_id", "day").sortWithinPartitions("zone_id", "day").drop("day")
    return dealt.rdd.mapPartitions(make).persist(StorageLevel.MEMORY_AND_DISK)


def _explained(block: Block, trees: list[Tree], rate: float) -> Block:
    """The block less what ``trees`` explain."""
    known = sum((tree.value[tree.nodes(block)] for tree in trees), np.zeros(len(block.slot)))
    return replace(block, residual=block.residual - rate * known)


def _sums(block: Block, tree: Tree, level: int, widths: list[int], share: float, seed: int) -> np.ndarray:
    """[sum or count, node, bin]: residuals of the sampled rows in the nodes from ``level`` on."""
    chosen = block.train & (np.random.default_rng(seed).random(len(block.slot)) < share)
    node = tree.nodes(block) - level
    chosen &= node >= 0
    node, residual = node[chosen], block.residual[chosen]
    size = len(tree.left) - level
    parts = []
    for i, width in enumerate(widths):
        value = block.bins[chosen, i] if i < len(NUMBERS) else block.slot[chosen]
        at = node * width + value
        parts.append([np.bincount(at, w, size * width).reshape(size, width) for w in (residual, None)])
    return np.concatenate(parts, axis=2)


def _errors(block: Block) -> np.ndarray:
    return np.array([(block.residual[~block.train] ** 2).sum()])


def _total(blocks: RDD, measure) -> np.ndarray:
    return blocks.map(measure).treeReduce(np.add)


def _best_splits(sums: np.ndarray, widths: list[int], columns: np.ndarray, p) -> np.ndarray:
    """[value, best split and its gain; node] from the sums of all rows."""
    total, count = sums[:, :, : widths[0]].sum(axis=2)
    # Numeric features send low bins to the left; a zone's indicator sends all other zones there.
    parts = np.split(sums, np.cumsum(widths)[:-1], axis=2)
    whole = np.stack([total, count])[:, :, None]
    low = np.concatenate([*(x.cumsum(axis=2) for x in parts[:-1]), whole - parts[-1]], axis=2)
    high = whole - low
    gain = sum(s**2 / (n + p.leaf_penalty) for s, n in (low, high)) - (total**2 / (count + p.leaf_penalty))[:, None]
    allowed = columns & (low[1] >= p.min_instances) & (high[1] >= p.min_instances)
    gain = np.where(allowed, gain, 0)
    best = gain.argmax(axis=1)
    return np.stack([total / (count + p.leaf_penalty), best, gain[np.arange(len(best)), best]])


def _judge_nodes(blocks: RDD, measure, judge) -> np.ndarray:
    """What ``judge`` makes of each node's sums, which ``measure`` takes from every block.

    With several blocks, each task adds up and judges a share of the nodes.
    """
    tasks = blocks.getNumPartitions()

    def deal(number: int, own: Iterator[Block]) -> Iterator[tuple]:
        for block in own:
            sums = measure(block)
            for share, part in enumerate(np.array_split(sums, min(tasks, sums.shape[1]), axis=1)):
                yield share, (number, part)

    dealt = blocks.mapPartitionsWithIndex(deal)
    if tasks > 1:
        # In the order of the blocks, so that rounding does not depend on which comes first.
        ordered = dealt.groupByKey(tasks).mapValues(lambda parts: sorted(parts, key=itemgetter(0)))
        dealt = ordered.mapValues(lambda parts: (0, sum(part for _, part in parts)))
    judged = dealt.mapValues(lambda part: judge(part[1])).collect()
    return np.concatenate([x for _, x in sorted(judged, key=itemgetter(0))], axis=1)


def _grow(blocks: RDD, widths: list[int], p, seed: int, columns: np.ndarray) -> Tree:
    """One tree, level by level; ``columns`` marks the candidate splits of the sampled features."""
    tree = Tree(*(np.full(1, x) for x in (-1, 0, -1)), np.zeros(1))
    starts = np.concatenate([[0], np.cumsum(widths)[:-1]])
    level = 0
    for depth in range(p.max_depth + 1):
        value, best, gain = _judge_nodes(
            blocks,
            lambda b, t=tree, n=level: _sums(b, t, n, widths, p.subsample, seed),
            lambda sums: _best_splits(sums, widths, columns, p),
        )
        tree.value[level:] = value
        split = np.flatnonzero(gain > 1e-9)
        if depth == p.max_depth or not len(split):
            break
        best = best.astype(np.int64)
        column = np.searchsorted(starts, best, "right") - 1
        bins = best - starts[column]
        zone = column == len(NUMBERS)
        here, size = level + split, len(tree.left)
        tree.column[here] = (column + np.where(zone, bins, 0))[split]
        tree.bin[here] = bins[split]
        tree.left[here] = size + 2 * np.arange(len(split))
        new = 2 * len(split)
        tree = Tree(
            np.append(tree.column, np.full(new, -1)),
            np.append(tree.bin, np.zeros(new, np.int64)),
            np.append(tree.left, np.full(new, -1)),
            np.append(tree.value, np.zeros(new)),
        )
        level = size
    return tree


def _arrays(trees: list[Tree], mean: float, edges: list[np.ndarray], zones: int, p) -> TreeEnsemble:
    """The trees over plain feature vectors, after one that gives the mean."""
    shape = (len(trees) + 1, max((len(t.left) for t in trees), default=1))
    feature, left, right = (np.full(shape, -1, np.int64) for _ in range(3))
    threshold, value = np.zeros(shape), np.zeros(shape)
    value[0, 0] = mean
    bounds = np.full((len(edges), 256), np.inf)
    for i, e in enumerate(edges):
        bounds[i, : len(e)] = e
    lead = len(LEADING_FEATURES)
    for i, tree in enumerate(trees, 1):
        n = len(tree.left)
        zone = tree.column >= len(NUMBERS)
        number = np.clip(tree.column, 0, len(NUMBERS) - 1)
        place = np.where(zone, lead + tree.column - len(NUMBERS), np.where(number < lead, number, number + zones))
        feature[i, :n] = place
        threshold[i, :n] = np.where(zone, 0.5, bounds[number, np.where(zone, 0, tree.bin)])
        left[i, :n] = tree.left
        right[i, :n] = np.where(tree.left >= 0, tree.left + 1, -1)
        value[i, :n] = tree.value
    weights = np.append(1.0, np.full(len(trees), p.learning_rate))
    return TreeEnsemble(feature, threshold, left, right, value, weights, p.max_depth)


def boost(tagged: DataFrame, vocab: list[str], p, stop) -> tuple[TreeEnsemble, list[float]]:
    """Trees fitted to the 'train' rows, and the validation error after each.

    ``tagged`` holds zone_id, day, split, label and the numeric features.  After
    every round ``stop`` gets the errors so far and tells whether to end; without
    other rows there are no errors and all ``p.max_rounds`` rounds are trained.
    """
    ranks = [i / p.max_bins for i in range(1, p.max_bins)]
    train = tagged.where("split = 'train'")
    first = train.agg(F.avg("label"), *(F.percentile_approx(c, ranks, 10_000) for c in NUMBERS)).first()
    mean, edges = first[0], [np.unique(x) for x in first[1:]]
    widths = [p.max_bins] * len(NUMBERS) + [len(vocab)]
    source = _make_blocks(tagged, {z: i for i, z in enumerate(vocab)}, edges)
    others = source.map(lambda b: int((~b.train).sum())).sum()
    start = blocks = source.map(lambda b: replace(b, residual=b.residual - mean))
    trees: list[Tree] = []
    errors: list[float] = []
    while len(trees) < p.max_rounds and not (others and stop(errors)):
        rng = np.random.default_rng((p.seed, len(trees)))
        drawn = rng.random(len(NUMBERS) + len(vocab)) < p.colsample
        columns = np.concatenate([np.repeat(drawn[: len(NUMBERS)], p.max_bins), drawn[len(NUMBERS) :]])
        tree = _grow(blocks, widths, p, int(rng.integers(1 << 31)), columns)
        trees.append(tree)
        since, new = (start, trees[:]) if len(trees) % REBASE == 0 else (blocks, [tree])
        after = since.map(lambda b, new=new: _explained(b, new, p.learning_rate)).persist(StorageLevel.MEMORY_AND_DISK)
        squares = _total(after, _errors)[0]
        if others:
            errors.append(math.sqrt(squares / others))
        if len(trees) > 1:
            blocks.unpersist()
        blocks = after
    blocks.unpersist()
    source.unpersist()
    return _arrays(trees, mean, edges, len(vocab), p), errors
