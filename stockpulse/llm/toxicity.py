"""Toxicity scores by a factorization machine over hashed words and word stems.

Besides a weight for each term, the machine learns a short vector per term; the products of two terms' vectors weigh
pairs, such as an insult next to the name of a group, that are worse together than apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.llm.language import held_out
from stockpulse.llm.storage import table
from stockpulse.llm.words import prefix_hashes, text_blocks, words

#: Hash buckets of terms, and how many of them the machine keeps: those that tell most about the label.
BUCKETS = 1 << 20
KEPT = 512
#: Labelled texts of each class that the machine is fitted on.
SAMPLE = 3000
FACTORS = 4
STEM_BYTES = (4, 5)
_SHIFT = np.uint64(44)


def text_terms(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, rows, row, bucket): the distinct hashed words and stems of each text, by row."""
    for row, data, offsets in text_blocks(texts):
        found = words(data, offsets)
        hashes = [found.hashes, *(prefix_hashes(data, found, size) for size in STEM_BYTES)]
        buckets = np.concatenate([(h >> _SHIFT).astype(np.int64) for h in hashes])
        keys = np.unique(np.tile(found.rows, len(hashes)) * BUCKETS + buckets)
        yield row, len(offsets) - 1, keys // BUCKETS, keys % BUCKETS


def _sums(values: np.ndarray, rows: np.ndarray, count: int) -> np.ndarray:
    return np.array([np.bincount(rows, weights=column, minlength=count) for column in values.T]).T


@dataclass
class ToxicityModel:
    """``place`` maps a bucket to its line of ``weights`` (a weight, then the factors), or to -1."""

    place: np.ndarray
    weights: np.ndarray
    bias: float

    def margins(self, rows: np.ndarray, buckets: np.ndarray, count: int) -> np.ndarray:
        at = self.place[buckets]
        rows, at = rows[at >= 0], at[at >= 0]
        terms = self.weights[at]
        sums, squares = _sums(terms, rows, count), _sums(terms[:, 1:] ** 2, rows, count)
        return self.bias + sums[:, 0] + 0.5 * (sums[:, 1:] ** 2 - squares).sum(axis=1)


def _fit(rows: np.ndarray, buckets: np.ndarray, labels: np.ndarray, steps: int = 150, rate: float = 0.05, decay: float = 1e-3):
    """Adam on the logistic loss, all texts at once, classes weighted alike."""
    toxic = np.bincount(buckets, weights=labels[rows], minlength=BUCKETS)
    clean = np.bincount(buckets, weights=1 - labels[rows], minlength=BUCKETS)
    odds = np.log((toxic + 1) / (labels.sum() + 2)) - np.log((clean + 1) / ((1 - labels).sum() + 2))
    gain = np.abs(odds) * np.sqrt(toxic + clean) * (toxic + clean >= 5)
    kept = np.sort(np.argsort(-gain, kind="stable")[:KEPT])
    place = np.full(BUCKETS, -1, dtype=np.int32)
    place[kept] = np.arange(len(kept))
    at = place[buckets]
    rows, at = rows[at >= 0], at[at >= 0]
    weights = np.random.default_rng(1).normal(0, 0.01, (len(kept), 1 + FACTORS))
    bias, first, second = np.zeros(1), np.zeros(weights.size + 1), np.zeros(weights.size + 1)
    share = np.where(labels == 1, 0.5 / max(1, labels.sum()), 0.5 / max(1, (1 - labels).sum()))
    for step in range(1, steps + 1):
        terms = weights[at]
        sums = _sums(terms, rows, len(labels))
        margin = bias[0] + sums[:, 0] + 0.5 * ((sums[:, 1:] ** 2).sum(axis=1) - _sums(terms[:, 1:] ** 2, rows, len(labels)).sum(axis=1))
        error = share * (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels)
        slope = np.concatenate((np.ones((len(rows), 1)), sums[rows, 1:] - terms[:, 1:]), axis=1) * error[rows, None]
        slope = np.append(_sums(slope, at, len(kept)).ravel() + decay * weights.ravel() / len(kept), error.sum())
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        move = rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        weights -= move[:-1].reshape(weights.shape)
        bias -= move[-1]
    return ToxicityModel(place, weights, float(bias[0]))


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel | None:
    """Fit on ``docs`` (doc_id, text) with a 0 or 1 in ``labels`` (doc_id, toxic); None unless both classes occur.

    About ``SAMPLE`` texts of each class are used, chosen by a hash of doc_id.
    """
    labels = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sizes = {r.toxic: r["count"] for r in labels.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return None
    part = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    chosen = F.when(F.col("toxic") == 1, F.lit(SAMPLE / sizes[1])).otherwise(F.lit(SAMPLE / sizes[0])) * 1_000_000
    docs = docs.select("doc_id", "text").where("text is not null").where(part < SAMPLE / min(sizes.values()) * 1_000_000)

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, count, rows, buckets in text_terms(batch.column(0)):
                cuts = np.searchsorted(rows, np.arange(count + 1))
                packed = [buckets[a:b].astype(np.int32).tobytes() for a, b in zip(cuts, cuts[1:])]
                yield pa.record_batch([batch.column(1).slice(row, count), pa.array(packed, pa.binary())], names=["toxic", "terms"])

    sample = docs.join(labels.where(part < chosen), "doc_id").select("text", F.col("toxic").cast("int").alias("toxic"))
    found = sorted((r.toxic, bytes(r.terms)) for r in sample.mapInArrow(terms, "toxic int, terms binary").collect())
    marks = np.array([toxic for toxic, _ in found], dtype=float)
    if len(set(marks)) < 2:
        return None
    lists = [np.frombuffer(t, dtype=np.int32) for _, t in found]
    return _fit(np.repeat(np.arange(len(lists)), [len(x) for x in lists]), np.concatenate(lists), marks)


def toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """doc_id, score (0 to 1) and predicted (1 from 0.5 on) for every row of ``docs`` (doc_id, text).

    Null and empty texts, and texts of unknown terms only, get the score of a text without any term. Without a model,
    which needs labels of both classes, every score is 0.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, count, rows, buckets in text_terms(batch.column(1)):
                margin = np.full(count, -np.inf) if model is None else model.margins(rows, buckets, count)
                found = 1 / (1 + np.exp(-np.clip(margin, -700, 700)))
                yield pa.record_batch([batch.column(0).slice(row, count), pa.array(found)], names=["doc_id", "score"])

    scored = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled documents that are not held out."""
    docs = table(spark, data_dir, "documents")
    model = fit_toxicity(docs.where(~held_out()), table(spark, data_dir, "labels").where(~held_out()))
    return toxicity(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")
