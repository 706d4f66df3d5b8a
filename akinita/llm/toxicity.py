"""Toxicity scores learned from confirmed toxic examples and unlabelled text.

Non-negative positive-unlabelled learning: unlabelled texts are a mixture of toxic ones, in
the share of the class prior, and harmless ones. The risk on harmless texts is therefore the
risk of calling unlabelled texts harmless, less the prior's share of that risk on toxic
examples; where this estimate falls below zero the model has begun to fit the sample, and
the step is reversed.

A text is described by which words and word beginnings it has, wherever they stand, and which
of them it has often: twice at least, and once in ``FREQUENT_WORDS`` words. So one toxic word
counts the same in a short and in a long text, while a beginning that harmless words share by
chance tells little until it returns. Edge cases: null and empty texts
have no words and get the score of the intercept; repeated rows score alike; labels without
a toxic example raise ``ValueError``; extra columns of the input stay.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from akinita.llm.words import Words, text_slices
from akinita.session import materialize, new_work_dir, table_path

TOXIC_ROWS = 3000
UNLABELLED_ROWS = 6000
FEATURES = 4096
LEAST_EXAMPLES = 5
CHOOSING_PENALTY = 0.2  # divided by the root of the number of toxic examples
FITTING_PENALTY = 0.005
BEGINNINGS = (4, 5, 6, 7)
FREQUENT = np.uint64(0x9E3779B97F4A7C15)  # tells "has it often" from "has it"
FREQUENT_WORDS = 250
PREDICT_FROM = 0.3


def word_features(word: str) -> list[int]:
    """Hashes of a word and of its beginnings."""
    parts = [f"{word[:n]}-" for n in BEGINNINGS if len(word) > n]
    return [xxhash.xxh64_intdigest(p) for p in (word, *parts)]


def places(known: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each hash stands in the sorted ``known``, and whether it is there at all."""
    place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    return place, known[place] == hashes


def text_features(texts: pa.Array, known: np.ndarray | None = None):
    """Positions of texts and their features, each pair once. ``known`` (sorted hashes) leaves
    only those features and returns their places in it."""
    start = 0
    bases = None if known is None else np.unique(np.concatenate([known, known ^ FREQUENT]))
    for part in text_slices(texts):
        words = Words(part).cores()
        own = [word_features(w) for w in words.distinct]
        size = np.fromiter(map(len, own), np.int64, len(own))
        hashes = np.fromiter((h for f in own for h in f), np.uint64, int(size.sum()))
        word = np.repeat(np.arange(len(own)), size)
        if known is not None:
            hit = places(bases, hashes)[1]
            word, hashes = word[hit], hashes[hit]
        size = np.bincount(word, minlength=len(own))
        begins = np.cumsum(size) - size
        times = size[words.codes]
        text = np.repeat(words.text_ids(), times)
        within = np.arange(len(text)) - np.repeat(np.cumsum(times) - times, times)
        found = hashes[np.repeat(begins[words.codes], times) + within]
        order = np.lexsort((found, text))
        text, found = text[order], found[order]
        new = np.ones(len(text), bool)
        new[1:] = (text[1:] != text[:-1]) | (found[1:] != found[:-1])
        count = np.diff(np.append(np.flatnonzero(new), len(new)))
        text, found = text[new], found[new]
        often = (count >= 2) & (count * FREQUENT_WORDS >= words.counts()[text])
        text = np.concatenate([text, text[often]])
        found = np.concatenate([found, found[often] ^ FREQUENT])
        if known is not None:
            found, hit = places(known, found)
            text, found = text[hit], found[hit]
        yield text + start, found
        start += len(part)


@dataclass
class ToxicityModel:
    """Sorted feature hashes with their weights, and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        total = np.full(len(texts), self.intercept)
        for text, feature in text_features(texts, self.features):
            total += np.bincount(text, self.weights[feature], len(texts))
        return 1 / (1 + np.exp(-np.clip(total, -50, 50)))


def fit_positive_unlabelled(row: np.ndarray, column: np.ndarray, toxic: np.ndarray, width: int,
                            prior: float, least_excess: float, rounds: int = 600,
                            rate: float = 0.05) -> tuple[np.ndarray, float]:
    """Weights and intercept for the presence matrix given by ``row`` and ``column``; ``toxic``
    marks the confirmed rows, all others are unlabelled. Minimises the non-negative risk with
    logistic loss by Adam. A weight stays zero unless the share of toxic rows with the feature
    exceeds what the others explain by ``least_excess``."""
    theta = np.zeros(width + 1)
    theta[-1] = np.log(prior / (1 - prior))
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    n_toxic, n_rest = max(1, toxic.sum()), max(1, (~toxic).sum())
    for step in range(1, rounds + 1):
        score = np.bincount(row, theta[column], len(toxic)) + theta[-1]
        p = 1 / (1 + np.exp(-np.clip(score, -50, 50)))
        as_harmless = np.logaddexp(0, score)
        harmless_risk = (as_harmless[~toxic].sum() / n_rest
                         - prior * as_harmless[toxic].sum() / n_toxic)
        pull = np.where(toxic, -prior * p / n_toxic, p / n_rest)
        if harmless_risk >= 0:
            pull += np.where(toxic, prior * (p - 1) / n_toxic, 0)
        else:
            pull = -pull
        gradient = np.append(np.bincount(column, pull[row], width), pull.sum())
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient ** 2
        pace = rate / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-6)
        theta -= pace * first / (1 - 0.9 ** step)
        shrink = pace[:-1] * prior * least_excess
        theta[:-1] = np.sign(theta[:-1]) * np.maximum(np.abs(theta[:-1]) - shrink, 0)
    return theta[:-1], float(theta[-1])


def train_toxicity(docs: DataFrame, toxic_ids: DataFrame, prior: float) -> ToxicityModel:
    """Fit on at most ``TOXIC_ROWS`` documents named in ``toxic_ids`` (``doc_id``) and
    ``UNLABELLED_ROWS`` others of ``docs``, those with the smallest hash of their id.

    The features are counted on the executors; those most typical of the toxic examples,
    ``FEATURES`` at most, and the sampled texts' use of them reach the driver. Without a toxic
    example every text scores ``prior``."""
    order = F.xxhash64("doc_id"), "doc_id"
    toxic = toxic_ids.select("doc_id").distinct().orderBy(*order).limit(TOXIC_ROWS)
    rest = docs.select("doc_id").orderBy(*order).limit(UNLABELLED_ROWS)
    chosen = toxic.withColumn("toxic", F.lit(True)).union(rest.withColumn("toxic", F.lit(False)))
    sample = materialize(docs.select("doc_id", "text").join(chosen, "doc_id")
                         .select("toxic", "text"), new_work_dir(docs.sparkSession, "toxicity"))

    def count(batches):
        for batch in batches:
            marked = batch.column("toxic").to_numpy(zero_copy_only=False)
            for text, feature in text_features(batch.column("text")):
                found, place = np.unique(feature, return_inverse=True)
                hits = np.bincount(place, marked[text], len(found))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.view(np.int64)), pa.array(hits),
                     pa.array(np.bincount(place, ~marked[text], len(found)))],
                    ["feature", "toxic", "rest"])

    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if not sizes.get(True):
        return ToxicityModel(np.zeros(1, np.uint64), np.zeros(1), float(np.log(prior / (1 - prior))))
    share, other = F.col("toxic") / sizes[True], F.col("rest") / max(1, sizes.get(False, 0))
    typical = (sample.mapInArrow(count, "feature long, toxic double, rest double")
               .groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("rest").alias("rest"))
               .where(F.col("toxic") >= LEAST_EXAMPLES)
               .orderBy(F.desc((share - other) / F.sqrt(other + 1 / max(1, sizes.get(False, 0)))), "feature")
               .limit(FEATURES).select("feature").toArrow())
    known = np.sort(typical.column("feature").to_numpy().view(np.uint64))
    if not len(known):
        known = np.zeros(1, np.uint64)

    def describe(batches):
        for batch in batches:
            held: list[list[int]] = [[] for _ in range(len(batch))]
            for text, feature in text_features(batch.column("text"), known):
                for t, f in zip(text.tolist(), feature.tolist()):
                    held[t].append(f)
            yield pa.RecordBatch.from_arrays(
                [batch.column("toxic"), pa.array(held, pa.list_(pa.int32()))], ["toxic", "held"])

    found = sample.mapInArrow(describe, "toxic boolean, held array<int>").toArrow()
    held = found.column("held").combine_chunks()
    row = np.repeat(np.arange(len(held)), np.diff(held.offsets.to_numpy()))
    column, marked = held.flatten().to_numpy(), found.column("toxic").to_numpy().astype(bool)
    weights, _ = fit_positive_unlabelled(row, column, marked, len(known), prior,
                                         CHOOSING_PENALTY / np.sqrt(max(1, marked.sum())))
    used = weights > 0
    used[0] = True
    # The penalty has chosen the features; their weights are fitted again with little of it.
    kept = used[column]
    weights, intercept = fit_positive_unlabelled(
        row[kept], (np.cumsum(used) - 1)[column[kept]], marked, int(used.sum()), prior,
        FITTING_PENALTY)
    return ToxicityModel(known[used], weights, intercept)


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Score from 0 to 1; higher is more likely toxic."""

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts))

    return scored(text)


def corpus_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document. A quarter of the documents, by a checksum of their id, is held
    out: neither their labels nor their texts are learned from."""
    docs = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(folder, "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    rated = labels.where(~held_out & F.col("toxic").isNotNull())
    share = rated.agg(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.0
    model = train_toxicity(docs.where(~held_out), rated.where("toxic = 1"),
                           prior=min(max(share, 0.001), 0.999))
    score = toxicity(F.col("text"), model)
    return (docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= PREDICT_FROM).cast("int")))
