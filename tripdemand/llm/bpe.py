"""Byte-level BPE as a finite-state transducer, and streaming decoding.

The tokens of a piece of text are fixed by their neighbours alone: a sequence is
the one that merging by rank gives if merging every two neighbours gives those
two.  So a transducer can read a piece byte by byte and keep, for each place
where a longer token may still begin, the tokens up to there.  What all these
readings share is certain and is emitted.  States are made when a text first
needs them.
"""

from __future__ import annotations

import base64
import codecs
import hashlib
import marshal
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripdemand.llm.text import chunks
from tripdemand.workers import ByValue, ship_by_value

ship_by_value(__name__)

# The split pattern of the byte-level vocabularies; each match is encoded alone.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Bytes of pieces and of states that a worker keeps.  Full tables are emptied and filled anew.
KEPT_PIECES = 96 << 20
KEPT_STATES = 112 << 20
# What an entry of a dictionary takes: its place, a number as key and the head of its value.
ENTRY_BYTES = 130
NEVER = 1 << 62


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: a token in base64 and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _packed(ids: tuple[int, ...]) -> bytes:
    return array("i", ids).tobytes() if ids else b""


def _written(state: tuple) -> bytes:
    return marshal.dumps(state, 2)  # this version writes equal states alike


class Transducer:
    """Encodes one piece of text at a time; states and moves are made on demand."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.beginnings = {token[:i] for token in ranks for i in range(1, len(token))}
        self.clear()

    def clear(self) -> None:
        # A state: the bytes a longer token may begin with, and for each place in
        # them the last token up to there and the tokens not emitted yet.  States
        # are kept written out as bytes, a tenth of the size of their objects.
        self.states = [_written((b"", ((-1, ()),)))]
        self.numbers = {self.states[0]: 0}
        # By state and byte in one number: the next state, and the ids emitted on the way if any.
        self.moves: dict[int, int] = {}
        self.emits: dict[int, bytes] = {}
        self.stable: dict[int, bool] = {}
        self.size = 0

    def merge(self, piece: bytes) -> list[int]:
        """Merge neighbours by rank, the lowest and leftmost first."""
        parts = [piece[i : i + 1] for i in range(len(piece))]

        def rank(i: int) -> int:
            return self.ranks.get(parts[i] + parts[i + 1], NEVER)

        ranks = [rank(i) for i in range(len(parts) - 1)]
        while ranks and (lowest := min(ranks)) < NEVER:
            at = ranks.index(lowest)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del ranks[at]
            for i in range(max(at - 1, 0), min(at + 1, len(ranks))):
                ranks[i] = rank(i)
        return [self.ranks[p] for p in parts]

    def holds(self, *tokens: int) -> bool:
        """Whether merging the joined bytes of one or two tokens gives them back."""
        key = tokens[0] << 32 | tokens[-1] if len(tokens) > 1 else ~tokens[0]
        if key not in self.stable:
            self.size += ENTRY_BYTES
            joined = b"".join(self.tokens[t] for t in tokens)
            whole = len(tokens) > 1 and joined in self.ranks
            self.stable[key] = not whole and tuple(self.merge(joined)) == tokens
        return self.stable[key]

    def _move(self, state: int, byte: int) -> int:
        tail, readings = marshal.loads(self.states[state])
        tail += bytes((byte,))
        for begin, (last, pending) in enumerate(readings):
            token = self.ranks.get(tail[begin:])
            if token is not None and self.holds(token) and (last < 0 or self.holds(last, token)):
                readings += ((token, pending + (token,)),)
                break
        first = next(i for i in range(len(tail) + 1) if i == len(tail) or tail[i:] in self.beginnings)
        tail, readings = tail[first:], readings[first:]
        shared = 0
        while all(len(p) > shared and p[shared] == readings[0][1][shared] for _, p in readings):
            shared += 1
        if shared:
            self.emits[state << 8 | byte] = emitted = _packed(readings[0][1][:shared])
            self.size += ENTRY_BYTES + len(emitted)
        new = _written((tail, tuple((last, p[shared:]) for last, p in readings)))
        if new not in self.numbers:
            self.numbers[new] = len(self.states)
            self.states.append(new)
            self.size += ENTRY_BYTES + len(new)
        self.size += ENTRY_BYTES
        return self.numbers[new]

    def encode(self, piece: bytes) -> bytes:
        """Ids of the tokens of a piece, four bytes each."""
        if piece in self.ranks:
            return _packed((self.ranks[piece],))
        state, out = 0, []
        moves, emits = self.moves, self.emits
        for byte in piece:
            key = state << 8 | byte
            state = moves.get(key, -1)
            if state < 0:
                if self.size > KEPT_STATES:  # numbers of states no longer hold, so begin again
                    self.clear()
                    return self.encode(piece)
                state = moves[key] = self._move(key >> 8, byte)
            if key in emits:
                out.append(emits[key])
        _, readings = marshal.loads(self.states[state])
        out.append(_packed(readings[-1][1]))
        return b"".join(out)


class Encoder(dict):
    """Token ids by piece of text, looked up or read by the transducer."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.older: dict[str, bytes] = {}
        self.size = 0
        self.transducer = Transducer(ranks)
        self.split = regex.compile(SPLIT_PATTERN)

    def __reduce__(self):
        return Encoder, (self.transducer.ranks,)

    def __missing__(self, piece: str) -> bytes:
        if self.size > KEPT_PIECES // 2:  # pieces still in use come back from the older table
            self.older = dict(self)
            self.clear()
            self.size = 0
        ids = self.older.get(piece) or self.transducer.encode(piece.encode())
        if len(piece) < 100:
            self[piece] = ids
            self.size += ENTRY_BYTES + 2 * len(piece) + len(ids)
        return ids

    def encode(self, text: str) -> np.ndarray:
        if len(text) < 1 << 20:
            pieces = self.split.findall(text)
        else:
            pieces = (match.group() for match in self.split.finditer(text))
        return np.frombuffer(b"".join(map(self.__getitem__, pieces)), np.int32)


class StreamDecoder:
    """Turns tokens into text as they arrive; a character split over tokens waits for its last byte.

    Bytes that are not UTF-8 become U+FFFD and unknown tokens raise KeyError.
    """

    def __init__(self, tokens: dict[int, bytes]):
        self.tokens = tokens
        self.machine = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, tokens: list[int], final: bool = False) -> str:
        return self.machine.decode(b"".join(map(self.tokens.__getitem__, tokens)), final)


def encode_texts(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add ``tokens`` (array<int>) to the rows of ``docs``: its whole text, without special tokens.

    A null or empty text has no tokens.  An older column of that name is replaced.
    """
    docs = docs.drop("tokens")
    # A worker keeps the broadcast encoder, and the states it has made, from task to task.
    shared = docs.sparkSession.sparkContext.broadcast(ByValue(Encoder(ranks)))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared.value
        for batch in chunks(batches):
            tokens = [encoder.encode(text or "") for text in batch.column("text").to_pylist()]
            ends = np.cumsum([0, *map(len, tokens)]).astype(np.int32)
            column = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(tokens)))
            yield pa.record_batch([*batch.columns, column], [*batch.schema.names, "tokens"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    return docs.mapInArrow(encode, f"{fields}, tokens array<int>")


def _decoded(tokens: dict[int, bytes], ids: np.ndarray, step: int = 1 << 16) -> str:
    decoder = StreamDecoder(tokens)
    parts = [decoder.feed(ids[i : i + step].tolist()) for i in range(0, len(ids), step)]
    return "".join(parts) + decoder.feed([], final=True)


def decode_tokens(rows: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add ``decoded`` (string) to rows with ``tokens`` (array<int>); null decodes to an empty text."""
    rows = rows.drop("decoded")
    shared = rows.sparkSession.sparkContext.broadcast({rank: token for token, rank in ranks.items()})

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("tokens")
            ids = column.flatten().to_numpy(zero_copy_only=False)
            ends = np.cumsum([n or 0 for n in column.value_lengths().to_pylist()])
            texts = [_decoded(shared.value, row) for row in np.split(ids, ends[:-1])]
            yield pa.record_batch([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "decoded"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
    return rows.mapInArrow(decode, f"{fields}, decoded string")


def token_digests(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256): tells whether two tokenizations agree without keeping them.

    Each text is encoded, and its tokens are decoded again, in the same worker.
    The digests are of the decimal ids joined by spaces and of the decoded text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ByValue(Encoder(ranks)))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared.value
        for batch in chunks(batches):
            rows = []
            for text in batch.column("text"):
                ids = encoder.encode(text.as_py() or "")
                written = hashlib.sha256(" ".join(map(str, ids.tolist())).encode()).hexdigest()
                decoded = _decoded(encoder.transducer.tokens, ids).encode()
                rows.append((len(ids), written, hashlib.sha256(decoded).hexdigest()))
            columns = [batch.column("doc_id"), *map(pa.array, zip(*rows))]
            yield pa.record_batch(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        digest, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
