"""Vectorised word splitting and hashing over Arrow batches of texts.

A word is a longest run of bytes other than space and the controls 9 to 13.
All functions work on whole texts; a null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tripdemand.workers import ship_by_value

ship_by_value(__name__)

# The same pattern for Spark's and Python's regular expressions.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

CHUNK_BYTES = 1 << 20
CHUNK_ROWS = 1 << 10


def mix64(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Rolling:
    """Hashes of slices of a sequence from one prefix sum, modulo 2**64.

    A slice's hash depends on its values alone, not on its place.
    """

    def __init__(self, seed: int):
        rng = np.random.default_rng(seed)
        self.base = int(rng.integers(1 << 62, dtype=np.uint64)) * 4 + 3
        self.powers = np.ones(1, np.uint64)
        self.inverses = np.ones(1, np.uint64)

    def _grow(self, n: int) -> None:
        if n <= len(self.powers):
            return
        n = max(n, 2 * len(self.powers))
        step = np.full(n, self.base, np.uint64)
        back = np.full(n, pow(self.base, -1, 1 << 64), np.uint64)
        step[0] = back[0] = 1
        self.powers, self.inverses = np.cumprod(step), np.cumprod(back)

    def slices(self, values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        n = len(values)
        self._grow(n + 1)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(values * self.powers[:n], out=sums[1:])
        return mix64((sums[end] - sums[start]) * self.inverses[start] + (end - start).astype(np.uint64))


class Words:
    """The words of a run of texts: places in the joined bytes and bounds per text."""

    def __init__(self, texts: pa.Array):
        data, offsets = text_bytes(texts)
        space = np.zeros(256, bool)
        space[[9, 10, 11, 12, 13, 32]] = True
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = ~space[data]
        begins = inside[1:-1] & ~inside[:-2]
        ends = inside[1:-1] & ~inside[2:]
        inner = offsets[1:-1]
        inner = inner[(inner > 0) & (inner < len(data))]
        begins[inner] = inside[inner + 1]
        ends[inner - 1] = inside[inner]
        self.data = data
        self.offsets = offsets
        self.start = np.flatnonzero(begins)
        self.end = np.flatnonzero(ends) + 1
        self.bounds = np.searchsorted(self.start, offsets)

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


class WordHasher:
    """Hashes words and runs of words; equal words hash alike on every machine."""

    def __init__(self, seed: int = 1, fold_case: bool = False):
        self.letters = np.random.default_rng(seed).integers(0, 1 << 64, 256, np.uint64)
        if fold_case:
            self.letters[65:91] = self.letters[97:123]
        self.in_word = Rolling(seed + 1)
        self.in_run = Rolling(seed + 2)

    def words(self, words: Words) -> np.ndarray:
        return self.in_word.slices(self.letters[words.data], words.start, words.end)

    def runs(self, hashes: np.ndarray, start: np.ndarray, length: int) -> np.ndarray:
        """Hash of the ``length`` words from each start."""
        return self.in_run.slices(hashes, start, start + length)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in one array, and where each text begins and ends."""
    texts = pc.fill_null(texts, "")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if len(texts) == 0 or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    at = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    if data is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def chunks(
    batches: Iterator[pa.RecordBatch], column: str = "text", size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slices of whole rows with about ``size`` bytes of text and few rows, to bound memory."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(column))
        row = 0
        while row < batch.num_rows:
            last = int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1
            last = min(max(last, row + 1), row + CHUNK_ROWS, batch.num_rows)
            yield batch.slice(row, last - row)
            row = last


def runs_within(words: Words, length: int) -> np.ndarray:
    """Index of each word that has ``length`` words of the same text from itself on."""
    n = len(words.start)
    text_end = np.repeat(words.bounds[1:], words.counts())
    return np.flatnonzero(np.arange(n) + length <= text_end)


def spread(at: np.ndarray, before: int, after: int | np.ndarray, size: int) -> np.ndarray:
    """Whether each of ``size`` places lies from ``before`` places before to ``after`` places after one in ``at``."""
    edge = np.zeros(size + 1, np.int64)
    np.add.at(edge, np.maximum(at - before, 0), 1)
    np.add.at(edge, np.minimum(at + after + 1, size), -1)
    return np.cumsum(edge[:-1]) > 0


def without_words(texts: pa.Array, words: Words, gone: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The texts less the words marked in ``gone``, each with the white space after it, and how many each lost."""
    filled = words.counts() > 0
    removed = np.add.reduceat(np.append(gone, False), words.bounds[:-1]) * filled
    until = np.append(words.start[1:], len(words.data))
    last = np.zeros(len(words.start), bool)
    last[words.bounds[1:][filled] - 1] = True
    until = np.where(last, words.end, until[: len(words.start)])
    edge = np.zeros(len(words.data) + 1, np.int8)
    edge[words.start[gone]] += 1
    np.subtract.at(edge, until[gone], 1)
    keep = np.cumsum(edge[:-1]) == 0
    left = np.concatenate([[0], np.cumsum(keep)])[words.offsets]
    data = words.data[keep].tobytes()
    cut = [data[a:b].decode() if r else old.as_py() for a, b, r, old in zip(left[:-1], left[1:], removed, texts)]
    return pa.array(cut, texts.type), removed.astype(np.int64)
