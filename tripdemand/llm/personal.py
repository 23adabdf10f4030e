"""Personal data in text: labelers vote, their reliabilities are estimated, and a classifier decides.

Nobody has marked the spans.  A labeler looks at one side of a span (its shape,
lists of known prefixes and endings, the words before it, what it touches) and
votes for or against it, or abstains.  Expectation-maximisation over how often
each pattern of votes occurs tells how far each labeler can be trusted.  The
probabilities that follow are the labels of a classifier that looks at features
of its own.  Spans of a strict form are always kept.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripdemand.llm.text import chunks
from tripdemand.session import materialize
from tripdemand.workers import ship_by_value

ship_by_value(__name__)

KINDS = ("email", "ip", "card", "phone")
SPAN = "struct<kind: string, start: long, end: long, strict: boolean, score: double>"
CANDIDATES = "array<struct<kind: int, start: long, end: long, strict: boolean, votes: int, features: int>>"

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Looser forms.  Each begins where no word or number is cut and has a bounded length.
LOOSE = {
    0: re.compile(
        r"(?<![\w.%+-])[\w.%+-]{1,64} ?[(\[] ?at ?[)\]] ?[A-Za-z0-9-]{1,63}"
        r"(?: ?(?:\.|[(\[] ?dot ?[)\]]) ?[A-Za-z0-9-]{1,63}){1,4}"
    ),
    1: re.compile(r"(?<![\w:])[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){7}(?![\w:])"),
    2: re.compile(r"(?<![\w.-])[0-9]{4}(?:[ ./-]{1,3}[0-9]{4}){3}(?![\w-])"),
    3: re.compile(r"(?<![\w.+/-])\(?[0-9]{2,5}\)?(?:[ ./-]{1,2}[0-9]{2,8}){1,4}(?![\w/-])"),
}

# Endings of addresses, card issuers' first digits and dialling codes that are in common use.
TOP_DOMAINS = frozenset("com org net edu gov int info biz io de fr es it nl at ch be eu uk us ca au pt pl se".split())
ISSUERS = re.compile(r"4|5[1-5]|2[2-7]|3[04-8]|6011|6[45]")
DIALLING = re.compile(r"\+?(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[2-9][0-9]{2})")
UNUSED_NETWORKS = re.compile(r"(?:0|127|2[2-5][0-9])\.")

# Words before a span that speak for its kind, and words before numbers of other kinds.
CUES = [
    re.compile(rf"\b(?:{words})\b", re.IGNORECASE)
    for words in (
        r"e-?mail|mail|contact|write to|kontakt|schreib\w*|courriel|écri\w+|correo|contacto",
        r"ip|host|server|address|adresse|client|login|dirección",
        r"card|visa|mastercard|credit|debit|karte|kreditkarte|carte|tarjeta",
        r"phone|tel|telephone|call|fax|mobile|cell|telefon|ruf\w*|mobil|téléphone|appel\w*|teléfono|llam\w+",
    )
]
OTHER = re.compile(
    r"\b(?:version|release|isbn|issn|order|invoice|ticket|page|pages|section|id|no|date|bestellung|rechnung|seite"
    r"|commande|facture|pedido|factura|página)\b",
    re.IGNORECASE,
)
CONTEXT = 30

LABELERS = 4
# Number of values of each feature of the classifier.
FEATURES = (4, 2, 6, 5, 3, 3, 3)


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_card(text: str) -> bool:
    """Whether 12 to 19 digits end in the right check digit."""
    digits = _digits(text)
    doubled = sum((0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[int(d)] for d in digits[-2::-2]) if len(digits) < 20 else 0
    return 12 <= len(digits) <= 19 and (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses by their @, so that long texts without one are not searched letter by letter."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        host = DOMAIN.match(text, at + 1) if start < at else None
        if host:
            yield start, host.end()
            end = host.end()
        at = text.find("@", max(at + 1, end))


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of everything in a strict form, each kind from left to right without overlaps."""
    found = [(start, 0, end) for start, end in _emails(text)]
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-4:]) <= 255 for part in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    found += [(m.start(), 2, m.end()) for m in CARD.finditer(text) if _is_card(m[0])]
    found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return sorted(found)


def loose_spans(text: str, taken: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """(start, kind, end) of looser forms that touch no span in ``taken`` or each other."""
    found: list[tuple[int, int, int]] = []
    busy = sorted((start, end) for start, _, end in taken)
    for kind, form in LOOSE.items():
        for m in form.finditer(text):
            digits = len(_digits(m[0]))
            if (kind == 2 and not _is_card(m[0])) or (kind == 3 and not 7 <= digits <= 15):
                continue
            found.append((m.start(), kind, m.end()))
    kept, last, i = [], 0, 0
    for start, kind, end in sorted(found):
        while i < len(busy) and busy[i][1] <= start:
            i += 1
        if start >= last and (i == len(busy) or end <= busy[i][0]):
            kept.append((start, kind, end))
            last = end
    return kept


def _known(kind: int, span: str) -> int:
    """Vote of the lists of known endings, issuers, networks and codes."""
    if kind == 0:
        return 1 if re.split(r"[^A-Za-z]+", span)[-1].lower() in TOP_DOMAINS else -1
    if kind == 1:
        return -1 if UNUSED_NETWORKS.match(span) else 1
    if kind == 2:
        return 1 if ISSUERS.match(_digits(span)) else -1
    return 1 if span[0] in "(0" or (span[0] == "+" and DIALLING.match(span)) else 0 if span[0] == "+" else -1


def _class(char: str) -> int:
    return 0 if not char or char.isspace() else 1 if char.isalnum() else 2


def judge(text: str, start: int, kind: int, end: int, strict: bool) -> tuple[int, int]:
    """The labelers' votes and the classifier's features of a span, each as one number."""
    span, before = text[start:end], text[max(0, start - CONTEXT) : start]
    left, right = text[start - 1 : start], text[end : end + 1]
    cue = 1 if CUES[kind].search(before) else -1 if OTHER.search(before) else 0
    touches = -1 if _class(left) == 1 or _class(right) == 1 or left in list("/=_#") else 0
    dated = re.match(r"(?:19|20)[0-9]{2}[ ./-]|[0-9]{1,2}[./-][0-9]{1,2}[./-](?:19|20)", span)
    shape = 1 if strict else -1 if dated else 0
    votes = 0
    for vote in (shape, _known(kind, span), cue, touches):
        votes = 3 * votes + vote + 1
    separators = len(re.findall(r"[^A-Za-z0-9]+", span))
    size = min(len(re.findall("[A-Za-z0-9]", span)) // 4, 5)
    features = 0
    values = (kind, int(strict), size, min(separators, 4), _class(left), _class(right), cue + 1)
    for value, count in zip(values, FEATURES):
        features = features * count + value
    return votes, features


def _unpacked(numbers: np.ndarray, counts: tuple[int, ...]) -> np.ndarray:
    """One column per value that was packed into each number."""
    columns = []
    for count in reversed(counts):
        columns.append(numbers % count)
        numbers = numbers // count
    return np.stack(columns[::-1], axis=1)


def estimate_reliability(votes: np.ndarray, counts: np.ndarray, steps: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """How likely each pattern of votes means a true span, by expectation-maximisation.

    ``votes`` has a row per pattern and a column per labeler (0 against, 1
    abstains, 2 for) and ``counts`` how many spans got the pattern.  Also returns
    how often each labeler votes each way on false and on true spans.  A few
    imagined spans on which labelers are mostly right start the estimate and
    keep it from turning round where votes never differ.
    """
    prior = np.array([[3.0, 2.0, 1.0], [1.0, 2.0, 3.0]])
    true = 1 / (1 + np.exp(-2.0 * (votes - 1).sum(axis=1)))
    cast = votes[:, :, None] == np.arange(3)
    for _ in range(steps):
        belief = np.stack([1 - true, true]) * counts
        rates = np.einsum("yp,plv->lyv", belief, cast) + prior
        rates /= rates.sum(axis=2, keepdims=True)
        share = (belief.sum(axis=1) + 1) / (counts.sum() + 2)
        log = np.log(share) + np.einsum("plv,lyv->py", cast, np.log(rates))
        true = 1 / (1 + np.exp(np.clip(log[:, 0] - log[:, 1], -500, 500)))
    return true, rates


def fit_classifier(features: np.ndarray, label: np.ndarray, counts: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression on one-hot features, whose labels are probabilities."""
    x = _one_hot(features)
    weights = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ weights))
        slope = x.T @ (counts * (label - p)) - penalty * weights
        curve = (x.T * (counts * p * (1 - p))) @ x + penalty * np.eye(len(weights))
        weights += np.clip(np.linalg.solve(curve, slope), -4, 4)
    return weights


def _one_hot(features: np.ndarray) -> np.ndarray:
    values = _unpacked(features, FEATURES)
    return np.concatenate([values[:, [i]] == np.arange(n) for i, n in enumerate(FEATURES)], axis=1).astype(float)


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches):
        found = []
        for text in batch.column("text"):
            text = text.as_py() or ""
            strict = strict_spans(text)
            spans = [(s, True) for s in strict] + [(s, False) for s in loose_spans(text, strict)]
            rows = []
            for (start, kind, end), is_strict in sorted(spans):
                votes, features = judge(text, start, kind, end, is_strict)
                rows.append((kind, start, end, is_strict, votes, features))
            found.append(rows)
        fields = ["kind", "start", "end", "strict", "votes", "features"]
        types = [pa.int32(), pa.int64(), pa.int64(), pa.bool_(), pa.int32(), pa.int32()]
        flat = list(zip(*(row for rows in found for row in rows))) or [()] * len(fields)
        structs = pa.StructArray.from_arrays([pa.array(x, t) for x, t in zip(flat, types)], fields)
        offsets = np.cumsum([0, *map(len, found)]).astype(np.int32)
        columns = {name: batch.column(name) for name in batch.schema.names if name != "text"}
        columns["candidates"] = pa.ListArray.from_arrays(pa.array(offsets), structs)
        yield pa.record_batch(list(columns.values()), list(columns))


def train_span_classifier(candidates: DataFrame) -> dict[int, float]:
    """Probability that a span is personal data, for each combination of features in ``candidates``.

    Reads one count per combination of votes and features.  Both have few
    values, so the table stays small however many spans there are.
    """
    spans = candidates.select(F.explode("candidates").alias("s")).groupBy("s.kind", "s.votes", "s.features").count()
    seen = np.array([tuple(row) for row in spans.collect()], np.int64).reshape(-1, 4)
    kind, votes, features, counts = seen.T
    label = np.zeros(len(seen))
    for k in np.unique(kind):
        of = kind == k
        label[of], _ = estimate_reliability(_unpacked(votes[of], (3,) * LABELERS), counts[of])
    known = np.unique(features)
    scores = 1 / (1 + np.exp(-_one_hot(known) @ fit_classifier(features, label, counts)))
    return dict(zip(known.tolist(), scores.tolist()))


def find_personal_data(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """Find e-mail addresses, IP addresses, card numbers and phone numbers in whole texts.

    Returns the rows and columns of ``docs``, which needs text, without the
    text and with ``spans``, which replaces older columns of this name: kind,
    start and end (characters from 0, end exclusive), strict and score, by start
    and kind.  All spans of a strict form are there.  Looser forms (``name (at)
    host (dot) org``, numbers without a country code) are there if they overlap
    no strict one and the classifier gives them ``least`` or more.

    A null or empty text has no spans, and no rows give no rows.
    """
    docs = docs.drop("spans", "candidates")
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.drop("text").schema.fields]
    found = materialize(docs.mapInArrow(_candidates, ", ".join([*fields, f"candidates {CANDIDATES}"])), "candidates")
    scores = train_span_classifier(found)
    table = F.expr("cast(map() as map<int, double>)")
    if scores:
        table = F.map_from_arrays(F.lit(list(scores)), F.lit(list(scores.values())))
    kinds = F.array(*map(F.lit, KINDS))

    def span(c):
        named = {"kind": F.get(kinds, c["kind"]), "start": c["start"], "end": c["end"], "strict": c["strict"]}
        named["score"] = F.element_at(table, c["features"])
        return F.struct(*(column.alias(name) for name, column in named.items()))

    kept = F.filter(F.transform("candidates", span), lambda s: s["strict"] | (s["score"] >= least))
    return found.withColumn("spans", kept.cast(f"array<{SPAN}>")).drop("candidates")
