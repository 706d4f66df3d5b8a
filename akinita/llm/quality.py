"""Quality classifier: ordinal cumulative-link regression on graded ratings.

One weight vector over hashed text features is shared by all grades; ordered thresholds cut
the resulting scale into grades: P(grade <= k) = sigmoid(threshold[k] - score). A document
gets its expected grade and the probability of reaching a wanted grade, by which documents
are selected.

Edge cases: null and empty texts have no features and get the score of the thresholds
alone; repeated rows get equal scores; ratings may miss grades in between; with fewer than
two grades among the rated documents nothing is learned and every document is accepted.
Extra columns of the input stay as they are, except that columns named like the outputs
are replaced.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import punctuation
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from akinita.llm.words import Words, sums, text_slices
from akinita.session import table_path

DIMENSIONS = 1 << 16
TRAINING_ROWS = 6000
ACCEPT_PROBABILITY = 0.5
#: Bucket of words that repeat the word before them.
REPEATED = crc32(b"word repeated") % DIMENSIONS


def word_features(words: list[str]) -> np.ndarray:
    """For each word two hashed buckets: its core without outer punctuation in lower case,
    and its dress, which is that punctuation and the case."""
    out = []
    for word in words:
        inner = word.strip(punctuation)
        at = word.find(inner) if inner else len(word)
        case = "A" if inner.isupper() else "a" if inner.islower() else "Aa"
        dress = f"{word[:at]} {case} {word[at + len(inner):]}"
        out.append(crc32(inner.lower().encode("utf-8", "replace")))
        out.append(crc32(dress.encode("utf-8", "replace")))
    return np.array(out, np.int64).reshape(-1, 2) % DIMENSIONS


def repeats(words: Words) -> np.ndarray:
    """Per text, how many words repeat the word before them."""
    again = np.append(False, words.codes[1:] == words.codes[:-1])[:len(words.codes)]
    again[words.offsets[:-1][words.counts() > 0]] = False
    return sums(again.astype(np.float64), words.offsets)


def sparse_rows(texts: pa.Array) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Per text the feature buckets and their values, which are shares of its words."""
    buckets, values = [], []
    for part in text_slices(texts):
        words = Words(part)
        table = word_features(words.distinct)
        for a, b, again in zip(words.offsets, words.offsets[1:], repeats(words)):
            found, n = np.unique(table[words.codes[a:b]], return_counts=True)
            buckets.append(np.append(found, REPEATED).astype(np.int32))
            values.append((np.append(n, again) / max(1, b - a)).astype(np.float32))
    return buckets, values


@dataclass
class OrdinalModel:
    """Shared weights, ordered thresholds and the grades they separate."""

    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        out = []
        for part in text_slices(texts):
            words = Words(part)
            weight = self.weights[word_features(words.distinct)].sum(axis=1)
            total = sums(weight[words.codes], words.offsets) + self.weights[REPEATED] * repeats(words)
            out.append(total / np.maximum(1, words.counts()))
        return np.concatenate(out) if out else np.zeros(0)

    def at_least(self, scores: np.ndarray) -> np.ndarray:
        """Per text the probabilities of reaching each grade but the lowest."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - scores[:, None], -50, 50)))


def fit_ordinal(buckets: list[np.ndarray], values: list[np.ndarray], ratings: np.ndarray,
                rounds: int = 300, rate: float = 0.1, decay: float = 1e-4) -> OrdinalModel:
    """Maximum likelihood by Adam. The thresholds stay ordered because all but the first are
    stored as logarithms of their distance from the one before."""
    grades, y = np.unique(ratings, return_inverse=True)
    if len(grades) < 2:
        raise ValueError("ratings need at least two grades")
    offsets = np.concatenate([[0], np.cumsum([len(b) for b in buckets])])
    columns, x = np.concatenate(buckets), np.concatenate(values)
    rows = np.repeat(np.arange(len(y)), np.diff(offsets))
    share = np.cumsum(np.bincount(y) / len(y))[:-1]
    start = np.log(share / (1 - share))
    theta = np.concatenate([np.zeros(DIMENSIONS), start[:1],
                            np.log(np.maximum(np.diff(start), 1e-3))])
    first, second = np.zeros_like(theta), np.zeros_like(theta)

    def cuts(t: np.ndarray) -> np.ndarray:
        return np.cumsum(np.concatenate([t[DIMENSIONS:DIMENSIONS + 1],
                                         np.exp(t[DIMENSIONS + 1:])]))

    n, k = len(y), len(grades) - 1
    for step in range(1, rounds + 1):
        score = sums(theta[columns] * x, offsets)
        below = 1 / (1 + np.exp(np.clip(score[:, None] - cuts(theta)[None, :], -50, 50)))
        below = np.hstack([np.zeros((n, 1)), below, np.ones((n, 1))])
        upper, lower = below[np.arange(n), y + 1], below[np.arange(n), y]
        p = np.maximum(upper - lower, 1e-12)
        up, low = upper * (1 - upper) / p, lower * (1 - lower) / p
        by_score = (up - low) / n
        by_cut = np.zeros(k + 2)
        np.add.at(by_cut, y + 1, -up / n)
        np.add.at(by_cut, y, low / n)
        tail = np.cumsum(by_cut[1:-1][::-1])[::-1]
        gradient = np.concatenate([
            np.bincount(columns, weights=x * by_score[rows], minlength=DIMENSIONS)
            + decay * theta[:DIMENSIONS],
            tail[:1], tail[1:] * np.exp(theta[DIMENSIONS + 1:])])
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient ** 2
        theta -= (rate * first / (1 - 0.9 ** step)
                  / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8))
    return OrdinalModel(theta[:DIMENSIONS], cuts(theta), grades.astype(np.float64))


def train_quality(docs: DataFrame, ratings: DataFrame,
                  rows: int = TRAINING_ROWS) -> OrdinalModel | None:
    """Fit on at most ``rows`` rated documents, those with the smallest hash of their id.

    ``ratings`` has ``doc_id`` and an integer ``grade``; rows with a null grade are left out.
    Only hashed features and grades reach the driver, bounded by ``rows``. Without documents of
    at least two grades there is nothing to learn and no model."""
    chosen = (ratings.where(F.col("grade").isNotNull() & F.col("doc_id").isNotNull())
              .select("doc_id", F.col("grade").cast("int").alias("grade"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    rated = docs.select("doc_id", "text").join(chosen, "doc_id").select("doc_id", "text", "grade")

    def features(batches):
        for batch in batches:
            buckets, values = sparse_rows(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("grade"),
                 pa.array(buckets, pa.list_(pa.int32())),
                 pa.array(values, pa.list_(pa.float32()))],
                ["doc_id", "grade", "buckets", "shares"])

    found = (rated.mapInArrow(features, "doc_id long, grade int, buckets array<int>, "
                                        "shares array<float>").toArrow().sort_by("doc_id"))
    if len(found.column("grade").unique()) < 2:
        return None
    split = lambda name: [x.values.to_numpy() for x in found.column(name)]
    return fit_ordinal(split("buckets"), split("shares"), found.column("grade").to_numpy())


def quality_columns(model: OrdinalModel, text: Column, wanted_grade: float) -> Column:
    """Struct of ``expected_grade`` and ``p_wanted``, the probability of ``wanted_grade`` or
    better."""
    reach = model.grades[1:] >= wanted_grade
    steps = np.diff(model.grades)

    @F.arrow_udf("struct<expected_grade: double, p_wanted: double>")
    def judge(texts: pa.Array) -> pa.Array:
        tails = model.at_least(model.scores(texts))
        wanted = tails[:, reach.argmax()] if reach.any() else np.zeros(len(tails))
        if wanted_grade <= model.grades[0]:
            wanted = np.ones(len(tails))
        return pa.StructArray.from_arrays(
            [pa.array(model.grades[0] + tails @ steps), pa.array(wanted)],
            ["expected_grade", "p_wanted"])

    return judge(text)


def score_quality(docs: DataFrame, model: OrdinalModel | None, wanted_grade: float,
                  probability: float = ACCEPT_PROBABILITY) -> DataFrame:
    """``docs`` with ``expected_grade``, ``p_wanted`` and ``accepted``. Without a model every
    document is accepted, unscored."""
    if model is None:
        unknown = F.lit(None).cast("double")
        return docs.withColumns({"p_wanted": unknown, "expected_grade": unknown, "accepted": F.lit(True)})
    judged = docs.withColumn("p_wanted", quality_columns(model, F.col("text"), wanted_grade))
    return judged.withColumns({
        "expected_grade": F.col("p_wanted.expected_grade"),
        "p_wanted": F.col("p_wanted.p_wanted"),
        "accepted": F.col("p_wanted.p_wanted") >= probability})


def grades_from_labels(labels: DataFrame) -> DataFrame:
    """Three ordered ratings from the two label flags: 0 is poor text, 1 is well-formed but
    toxic text, 2 is well-formed and harmless text. A null flag leaves the row unrated, save
    that poor text needs no toxicity flag."""
    return labels.select("doc_id", F.when(F.col("quality") == 0, 0)
                         .when(F.col("toxic") == 1, F.when(F.col("quality") == 1, 1))
                         .when((F.col("quality") == 1) & (F.col("toxic") == 0), 2)
                         .alias("grade"))


def corpus_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade, probability of well-formed text and verdict for every document."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    labels = spark.read.parquet(table_path(folder, "labels"))
    model = train_quality(docs, grades_from_labels(labels))
    return (score_quality(docs.select("doc_id", "text"), model, wanted_grade=1)
            .select("doc_id", "expected_grade", "p_wanted", "accepted"))
