"""Language identification: the nearest of several centroids per language, over character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.llm.storage import table
from stockpulse.llm.words import folded, text_blocks

#: Hashed n-gram features, centroids per language, and texts per language that the centroids are fitted on.
FEATURES = 4096
CENTROIDS = 4
SAMPLE = 500
#: A text is rejected if its cosine to the nearest centroid is below this share of what texts of its length reach.
REJECT_BELOW = 0.1
UNKNOWN = "und"

_ROWS = 256
_LETTER = np.full(256, 32, dtype=np.uint8)
for _span in ((97, 123), (128, 256)):
    _LETTER[slice(*_span)] = np.arange(*_span)


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Every fifth document by the CRC of its number is kept for measuring accuracy; so is a row without number."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(True))


def gram_counts(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """(first row, rows x features) counts of two and three letter grams, word borders included.

    Every sign beyond ASCII counts as a letter here, but a text of such signs and no real letter has no grams.
    """
    spelled = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
    for row, data, offsets in text_blocks(texts):
        low = np.concatenate((_LETTER[folded(data)], [32, 32])).astype(np.uint32)
        pair = low[:-2] << 8 | low[1:-1]
        grams = ((pair * np.uint32(2654435761)) >> np.uint32(20), ((pair << 8 | low[2:]) * np.uint32(2246822519)) >> np.uint32(20))
        for first in range(0, len(offsets) - 1, _ROWS):
            last = min(first + _ROWS, len(offsets) - 1)
            part = slice(offsets[first], offsets[last])
            owner = np.repeat(np.arange(last - first) * FEATURES, np.diff(offsets[first : last + 1]))
            letters = low[part] != 32
            counts = np.zeros((last - first) * FEATURES)
            for gram in grams:
                counts += np.bincount((owner + gram[part])[letters], minlength=len(counts))
            yield row + first, counts.reshape(last - first, FEATURES) * spelled[row + first : row + last, None]


def _vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    weighted = np.log1p(counts).astype(np.float32) * idf
    return weighted / np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-9)


def _clusters(vectors: np.ndarray, k: int) -> np.ndarray:
    """Unit centroids of ``vectors`` by cosine k-means, started from the texts farthest apart."""
    chosen = [vectors.mean(axis=0)]
    for _ in range(min(k, len(vectors)) - 1):
        chosen.append(vectors[(vectors @ np.array(chosen).T).max(axis=1).argmin()])
    centres = np.array(chosen)
    for _ in range(10):
        near = (vectors @ centres.T).argmax(axis=1)
        centres = np.array([vectors[near == c].mean(axis=0) if (near == c).any() else centres[c] for c in range(len(centres))])
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-9)
    return centres


@dataclass
class LanguageModel:
    """Inverse document frequencies, unit centroids with their languages, and usual cosines by text length."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    usual: np.ndarray


def _length_class(counts: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(1 + counts.sum(axis=1)).astype(int), 15)


def fit_languages(docs: DataFrame) -> LanguageModel | None:
    """Fit on ``docs`` (doc_id, text, lang); None if no text has a language.

    Document frequencies count every text. The centroids come from about ``SAMPLE`` texts of each language, chosen by
    a hash of doc_id.
    """
    docs = docs.where("text is not null and lang is not null").select("doc_id", "text", "lang")

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros(FEATURES, dtype=np.int64), 0
        for batch in batches:
            rows += batch.num_rows
            for _, counts in gram_counts(batch.column(0)):
                total += (counts > 0).sum(axis=0)
        yield pa.record_batch([pa.array(np.arange(FEATURES + 1)), pa.array(np.append(total, rows))], names=["feature", "n"])

    found = docs.select("text").mapInArrow(frequencies, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n"))
    found = {r.feature: r.n for r in found.collect()}
    sizes = {r.lang: r["count"] for r in docs.groupBy("lang").count().collect()}
    if not sizes:
        return None
    idf = np.log((1 + found[FEATURES]) / (1 + np.array([found[k] for k in range(FEATURES)]))).astype(np.float32) + 0.1
    part = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    shares = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, int(min(1.0, SAMPLE / n) * 1_000_000))])

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, counts in gram_counts(batch.column(0)):
                langs = batch.column(1).slice(row, len(counts))
                yield pa.record_batch(
                    [langs, pa.array([c.astype(np.uint16).tobytes() for c in np.minimum(counts, 65535)], pa.binary())],
                    names=["lang", "counts"],
                )

    sample = docs.where(part < shares[F.col("lang")]).select("text", "lang").mapInArrow(vectors, "lang string, counts binary")
    rows = sorted((r.lang, bytes(r.counts)) for r in sample.collect())
    counts = np.array([np.frombuffer(c, dtype=np.uint16) for _, c in rows], dtype=np.float32)
    langs = np.array([lang for lang, _ in rows])
    spelled = counts.sum(axis=1) > 0
    counts, langs = counts[spelled], langs[spelled]
    if not len(langs):
        return None
    all_vectors = _vectors(counts, idf)
    by_lang = [(lang, _clusters(all_vectors[langs == lang], CENTROIDS)) for lang in sorted(set(langs))]
    centroids = np.concatenate([c for _, c in by_lang])
    best, size = (all_vectors @ centroids.T).max(axis=1), _length_class(counts)
    line = np.polyfit(size, np.log(np.maximum(best, 1e-3)), 1) if len(set(size)) > 1 else (0, np.log(np.median(best)))
    usual = np.minimum(np.exp(np.polyval(line, np.arange(16))), 1)
    return LanguageModel(idf, centroids, [str(lang) for lang, c in by_lang for _ in c], usual)


def _nearest(counts: np.ndarray, model: LanguageModel | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Language, score and whether it is rejected, for each text."""
    spelled = counts.sum(axis=1) > 0
    if model is None:
        return np.full(len(counts), UNKNOWN), np.zeros(len(counts)), np.full(len(counts), True)
    cosine = _vectors(counts, model.idf) @ model.centroids.T
    names = np.where(spelled, np.array(model.languages)[cosine.argmax(axis=1)], UNKNOWN)
    score = np.where(spelled, np.clip(cosine.max(axis=1), 0, 1), 0).astype(float)
    return names, score, ~spelled | (score < REJECT_BELOW * model.usual[_length_class(counts)])


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """doc_id, lang_pred, score and rejected for every row of ``docs`` (doc_id, text).

    ``lang_pred`` is the language of the nearest centroid and ``score`` its cosine, from 0 to 1. A null text or one
    without letters has language "und" and score 0 and is rejected, as is one that lies far from every centroid for
    its length. Without a model every text is "und". Equal cosines go to the first language by name.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, counts in gram_counts(batch.column(1)):
                found = [pa.array(x) for x in _nearest(counts, model)]
                yield pa.record_batch(
                    [batch.column(0).slice(row, len(counts)), *found], names=["doc_id", "lang_pred", "score", "rejected"]
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        predict, "doc_id long, lang_pred string, score double, rejected boolean"
    )


def without_rejected(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """The rows of ``docs`` whose text is near a language of ``model``, with all their columns."""
    at = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            far = [_nearest(counts, model)[2] for _, counts in gram_counts(batch.column(at))]
            yield batch.filter(pa.array(~np.concatenate(far))) if far else batch

    return docs.mapInArrow(keep, docs.schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the documents that are not held out."""
    docs = table(spark, data_dir, "documents")
    found = identify(docs, fit_languages(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")
