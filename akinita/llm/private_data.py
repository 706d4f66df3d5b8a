"""Personal data in texts: fixed patterns, and a semi-Markov conditional random field.

The patterns find e-mail and IP addresses, card and phone numbers. The random field looks at
the surroundings of digits and at-signs. It scores whole candidate spans of up to ``LONGEST``
tokens by features of the span and its context, and picks boundaries and kinds together by
dynamic programming over the window. It learns from the spans of the patterns and from quoted
credentials in a bounded sample, and adds the spans that the patterns miss.

Edge cases: null and empty texts have no spans; offsets count code points, ends are
exclusive; spans of different patterns may overlap, added ones overlap none; a sample without
personal data gives a model that adds nothing. Extra columns stay.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from akinita.session import table_path

PATTERN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*PATTERN_KINDS, "secret")
TRAINING_ROWS = 3000
TRAINING_WINDOWS = 1500
LONGEST = 5
CONTEXT = 48

DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL_END = re.compile(r"[A-Za-z0-9._%+-]*\Z")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
SEED = re.compile(r"[0-9@]")
TOKEN = re.compile(r"[+(]?\w(?:[\w.@%+()-]*[\w)])?|\S")
CREDENTIAL = re.compile(r"(?i)\b(?:token|secret|password|api_?key)\s*[=:]\s*[\"']([\w+/=-]{16,})[\"']")
NAMING = re.compile(r"(?i)(?:token|secret|passw|key|credential)")
CALLING = re.compile(r"(?i)(?:tel|phone|call|fax|mobil)")


def digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def luhn(number: str) -> bool:
    """Whether a digit string passes the card checksum."""
    odd, even = number[-1::-2], number[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(c), 10)) for c in even)) % 10 == 0


def small_parts(text: str) -> bool:
    return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in text.split("."))


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of the fixed patterns, by kind and start."""
    found, end, at = [], 0, text.find("@")
    while at >= 0:
        # The local part is the run of its characters right before the sign.
        start = at
        while start > end:
            low = max(end, start - 64)
            run = len(LOCAL_END.search(text[low:start]).group())
            start -= run
            if run < 64:
                break
        if start < at and (domain := DOMAIN.match(text, at)):
            end = domain.end()
            found.append(("email", start, end))
        at = text.find("@", max(at + 1, end))
    if not SEED.search(text):
        return found
    found += [("ip", *m.span()) for m in IP.finditer(text) if small_parts(m.group())]
    found += [("card", *m.span()) for m in CARD.finditer(text) if m.end() - m.start() >= 13
              and 13 <= len(d := digits(m.group())) <= 19 and luhn(d)]
    found += [("phone", *m.span()) for m in PHONE.finditer(text)
              if 9 <= len(digits(m.group())) <= 15]
    return found


def windows(text: str) -> list[tuple[int, int]]:
    """Ranges around digits and at-signs, cut at white space where there is some."""
    found: list[tuple[int, int]] = []
    at = SEED.search(text)
    while at:
        start, end = max(0, at.start() - CONTEXT), min(len(text), at.end() + CONTEXT)
        if found and start <= found[-1][1]:
            found[-1] = found[-1][0], end
        else:
            found.append((start, end))
        # Seeds within the new range widen it only from its second half on.
        at = SEED.search(text, max(at.end(), end - CONTEXT + 1))
    return found


FEATURES = 18


def span_features(text: str, start: int, end: int, tokens: int) -> list[int]:
    """Numbers of the features that hold for a whole span in its context."""
    span, before = text[start:end], text[max(0, start - 24):start]
    number, size = digits(span), end - start
    plain = number and not span.translate(NOT_NUMBER)
    held = [0, 1 if tokens == 1 else 2]
    if "@" in span:
        held.append(3 if re.fullmatch(r"[^\s@]+@[^\s@]+\.[^\s@]+", span) else 4)
    if number:
        held.append(5 if plain else 6)
        if IP.fullmatch(span):
            held.append(7 if small_parts(span) else 8)
        elif plain:
            held.append(9 if len(number) < 9 else 10 if len(number) < 13 else
                        11 if len(number) <= 19 and luhn(number) else 12)
        if span[0] == "+":
            held.append(13)
    if size >= 16 and tokens == 1 and span.isalnum() and number and not plain:
        held.append(14)
    if before[-1:] in "\"'" and before and text[end:end + 1] == before[-1]:
        held.append(15)
    if NAMING.search(before):
        held.append(16)
    if CALLING.search(before):
        held.append(17)
    return held


NOT_NUMBER = dict.fromkeys(map(ord, "0123456789 ().+-"))


class Lattice:
    """Candidate segments of one window: their token range and the features of the span."""

    def __init__(self, text: str, start: int, end: int):
        self.tokens = [m.span() for m in TOKEN.finditer(text, start, end)]
        self.segments, held = [], []
        for i, (a, _) in enumerate(self.tokens):
            for n in range(1, min(LONGEST, len(self.tokens) - i) + 1):
                b = self.tokens[i + n - 1][1]
                if n == 1 or SEED.search(text, a, b):
                    self.segments.append((i, i + n))
                    held.append(span_features(text, a, b, n))
        self.matrix = np.zeros((len(held), FEATURES))
        for row, own in enumerate(held):
            self.matrix[row, own] = 1

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Scores by segment and kind; the last column is "no entity", for single tokens."""
        single = np.array([b - a == 1 for a, b in self.segments])
        scores = np.hstack([self.matrix @ weights, np.zeros((len(single), 1))])
        scores[~single, -1] = -np.inf
        return scores

    def best(self, weights: np.ndarray) -> list[tuple[int, int, int]]:
        """The highest-scoring segmentation: ``(kind, start, end)`` of its entities."""
        if not self.segments:
            return []
        scores = self.scores(weights)
        kind, top = scores.argmax(axis=1), scores.max(axis=1)
        total, back = [0.0] + [-np.inf] * len(self.tokens), [0] * (len(self.tokens) + 1)
        for row, (a, b) in enumerate(self.segments):
            if total[a] + top[row] > total[b]:
                total[b], back[b] = total[a] + top[row], row
        found, at = [], len(self.tokens)
        while at:
            a, b = self.segments[back[at]]
            if kind[back[at]] < len(KINDS):
                found.append((int(kind[back[at]]), self.tokens[a][0], self.tokens[b - 1][1]))
            at = a
        return found[::-1]

    def expected(self, weights: np.ndarray) -> np.ndarray:
        """Probability of each segment and kind, by the forward and backward sums."""
        scores = self.scores(weights)
        both = np.logaddexp.reduce(scores, axis=1)
        n = len(self.tokens)
        forward, backward = np.full(n + 1, -np.inf), np.full(n + 1, -np.inf)
        forward[0] = backward[n] = 0
        for row, (a, b) in enumerate(self.segments):
            forward[b] = np.logaddexp(forward[b], forward[a] + both[row])
        for row in range(len(self.segments) - 1, -1, -1):
            a, b = self.segments[row]
            backward[a] = np.logaddexp(backward[a], both[row] + backward[b])
        ends = np.array(self.segments)
        return np.exp(scores + (forward[ends[:, 0]] + backward[ends[:, 1]] - forward[n])[:, None])


@dataclass
class SpanModel:
    """Weights by feature and kind."""

    weights: np.ndarray

    def spans(self, text: str) -> list[tuple[str, int, int, bool]]:
        """``(kind, start, end, from_pattern)``, by kind and start."""
        fixed = pattern_spans(text)
        found = [(KINDS.index(k), a, b, True) for k, a, b in fixed]
        for start, end in windows(text):
            for kind, a, b in Lattice(text, start, end).best(self.weights):
                if all(b <= x or a >= y for _, x, y in fixed):
                    found.append((kind, a, b, False))
        return [(KINDS[k], *rest) for k, *rest in sorted(found)]


def fit_spans(texts: list[str], rounds: int = 60, rate: float = 0.3,
              decay: float = 1e-3) -> SpanModel:
    """Maximum likelihood on the windows of the sample, by Adam. The true segments are the
    patterns' spans and quoted credentials."""
    lattices, truths = [], []
    for text in texts:
        real = {(a, b): KINDS.index(k) for k, a, b in pattern_spans(text)}
        real |= {m.span(1): KINDS.index("secret") for m in CREDENTIAL.finditer(text)}
        for start, end in windows(text) if len(lattices) < TRAINING_WINDOWS else ():
            lattice = Lattice(text, start, end)
            truth = np.zeros((len(lattice.segments), len(KINDS)))
            for row, (a, b) in enumerate(lattice.segments):
                kind = real.get((lattice.tokens[a][0], lattice.tokens[b - 1][1]))
                if kind is not None:
                    truth[row, kind] = 1
            inside = sum(start <= a and b <= end for a, b in real)
            if truth.sum() == inside and len(lattice.tokens) < 200:
                lattices.append(lattice)
                truths.append(lattice.matrix.T @ truth)
    weights = np.zeros((FEATURES, len(KINDS)))
    weights[0] = -4.0
    if not lattices:
        return SpanModel(weights)
    observed = np.sum(truths, axis=0)
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, rounds + 1):
        expected = sum(x.matrix.T @ x.expected(weights)[:, :-1] for x in lattices)
        gradient = (expected - observed) / len(lattices) + decay * weights
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient ** 2
        weights -= (rate * first / (1 - 0.9 ** step)
                    / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8))
    return SpanModel(weights)


def train_spans(docs: DataFrame) -> SpanModel:
    """Fit on at most ``TRAINING_ROWS`` texts that hold a digit or at-sign, those with the
    smallest hash. The texts are cut down to their windows before they reach the driver."""

    def shortened(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(
                [" \n ".join(t[a:b] for a, b in windows(t)[:20])
                 for t in batch.column("text").to_pylist()], pa.string())], ["text"])

    sample = (docs.where(F.col("text").rlike("[0-9@]")).select("text")
              .orderBy(F.xxhash64("text"), "text").limit(TRAINING_ROWS))
    return fit_spans(sample.mapInArrow(shortened, "text string").toArrow()
                     .column("text").to_pylist())


def private_spans(text: Column, model: SpanModel) -> Column:
    """Array of ``(kind, start, end, from_pattern)`` by kind and start."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                               ("from_pattern", pa.bool_())]))

    @F.arrow_udf("array<struct<kind: string, start: int, end: int, from_pattern: boolean>>")
    def find(texts: pa.Array) -> pa.Array:
        names = ("kind", "start", "end", "from_pattern")
        return pa.array([[dict(zip(names, s)) for s in model.spans(t.as_py() or "")]
                         for t in texts], kind)

    return find(text)


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def corpus_private_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document. Counts and ``base_sha256`` are of
    the fixed patterns' spans, ``spans`` lists all."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    found = docs.select("doc_id", private_spans(F.col("text"), train_spans(docs)).alias("found"))
    fixed = F.filter("found", lambda s: s["from_pattern"])
    count = lambda kind: F.size(F.filter(fixed, lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *(count(k).alias(f"n_{k}") for k in PATTERN_KINDS),
                        F.sha2(listed(fixed), 256).alias("base_sha256"),
                        listed(F.col("found")).alias("spans"))
