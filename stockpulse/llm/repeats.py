"""Exact removal of long strings that occur more than once, by hashes of windows of growing length.

Spark groups places of the corpus by the rank, a hash, of the string that starts there; a rank that is unique cannot belong to a
repeated string and leaves, and the others are ranked again at a greater length until they are unique or reach the
full length. To keep the first rounds small, a place stands for its neighbours: all full-length strings whose least
rank lies at the same place share one row, a run. Equal strings have their least rank at the same place, so no
repeated string is missed. If a whole run recurs, all its strings do; otherwise one copy of each different run goes on
to the next length, where runs are shorter. At the full length a run is a single place.

Ranks are 64-bit hashes, and a run is known by two of them, so a false match is as likely as a collision of a run's hash
among runs that share a string of ``LENGTHS[0]`` bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.llm.storage import stored, table
from stockpulse.llm.words import BYTE_VALUES, span_hashes, text_blocks

LEAST_BYTES = 400
#: Lengths in bytes at which places are ranked; the last must be ``LEAST_BYTES``.
LENGTHS = (200, 384, LEAST_BYTES)

KEPT_TYPES = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
RUNS = "doc long, first int, last int, rank long, run long"


def _least_places(ranks: np.ndarray, window: int) -> np.ndarray:
    """For each place the leftmost least rank among it and the ``window`` - 1 places behind it."""
    least = (ranks & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(ranks), dtype=np.uint64)
    width = 1
    while 2 * width <= window:
        least = np.minimum(least[: len(least) - width], least[width:])
        width *= 2
    rest = window - width
    if rest:
        least = np.minimum(least[: len(least) - rest], least[rest:])
    return (least & np.uint64(0xFFFFFFFF)).astype(np.int64)


def _runs(data: np.ndarray, places: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First and last place, rank and hash of each run among ``places``, where full-length strings start."""
    every = np.arange(len(data) - size + 1)
    values = BYTE_VALUES[data]
    ranks = span_hashes(values, every, every + size)
    least = _least_places(ranks, LEAST_BYTES - size + 1)[places]
    new = np.flatnonzero((np.diff(least, prepend=-1) != 0) | (np.diff(places, prepend=-2) != 1))
    first, last = places[new], places[np.append(new[1:], len(places)) - 1]
    return first, last, ranks[least[new]], span_hashes(values, first, last + LEAST_BYTES)


def _batch(docs: pa.Array, first, last, rank, run, start) -> pa.RecordBatch:
    ints = [pa.array(x - start, pa.int32()) for x in (first, last)]
    return pa.record_batch([docs, *ints, pa.array(rank.view(np.int64)), pa.array(run.view(np.int64))], names=["doc", "first", "last", "rank", "run"])


def _all_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in text_blocks(batch.column(1)):
            room = np.maximum(np.diff(offsets) - LEAST_BYTES + 1, 0)
            if not room.any():
                continue
            inside = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
            places = np.flatnonzero(inside < np.repeat(room, np.diff(offsets)))
            first, last, rank, run = _runs(data, places, LENGTHS[0])
            owner = np.searchsorted(offsets, first, "right") - 1
            # Places of two texts never follow each other: the last 399 bytes of a text start no string.
            yield _batch(batch.column(0).take(pa.array(row + owner)), first, last, rank, run, offsets[owner])


def _runs_within(size: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, spans in zip(batch.column(0), batch.column(1), batch.column(2), strict=True):
                data = np.frombuffer(text.as_py().encode(), dtype=np.uint8)
                places = np.unique(np.concatenate([np.arange(s["first"], s["last"] + 1) for s in spans.as_py()]))
                first, last, rank, run = _runs(data, places, size)
                yield _batch(pa.array([doc.as_py()] * len(first), pa.int64()), first, last, rank, run, 0)

    return find


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(doc, start, end): bytes of ``docs`` (doc, text) under a string of ``LEAST_BYTES`` that also starts elsewhere.

    Spans may overlap. Rows of equal ``doc`` must have equal texts and count as copies of each other.
    """
    found, left = [], docs
    for size in LENGTHS:
        if size == LENGTHS[0]:
            runs = left.mapInArrow(_all_runs, RUNS)
        else:
            runs = left.select("doc", "text", "spans").mapInArrow(_runs_within(size), RUNS)
        runs = stored(runs)
        ranks = stored(runs.groupBy("rank").count().where("count > 1").select("rank"))
        runs = stored(runs.join(ranks, "rank"))
        kinds = runs.groupBy("rank", "run").agg(F.count("*").alias("n"), F.min(F.struct("doc", "first", "last")).alias("one"))
        kinds = stored(kinds)
        again = runs.join(kinds.where("n > 1").select("rank", "run"), ["rank", "run"])
        found.append(again.select("doc", F.col("first").alias("start"), (F.col("last") + LEAST_BYTES).alias("end")))
        if size < LEAST_BYTES:
            several = stored(kinds.groupBy("rank").count().where("count > 1").select("rank"))
            spans = kinds.join(several, "rank").select("one.*").groupBy("doc").agg(F.collect_list(F.struct("first", "last")).alias("spans"))
            left = stored(left.select("doc", "text").join(spans, "doc"))
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    return out


def without_repeats(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_bytes, n_removed, n_spans and kept (binary).

    A byte is removed if a string of ``LEAST_BYTES`` bytes over it also starts at another place of any text, the same one
    included; all strings are judged on the whole input. ``n_spans`` counts the longest removed runs and ``kept`` holds
    the other bytes. A null text counts as empty, and shorter texts stay whole. Repeated rows are copies of each other.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("doc", F.xxhash64("doc_id", "text"))
    spans = repeated_spans(docs.select("doc", "text").where(F.octet_length("text") >= LEAST_BYTES))
    spans = stored(spans.groupBy("doc").agg(F.collect_set(F.struct("start", "end")).alias("spans")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column(1), batch.column(2), strict=True):
                data, kept, at, count = text.as_py().encode(), [], 0, 0
                for start, end in sorted((s["start"], s["end"]) for s in spans.as_py() or ()):
                    if start > at or not count:
                        kept.append(data[at:start])
                        count += 1
                    at = max(at, end)
                kept = b"".join([*kept, data[at:]])
                rows.append((len(data), len(data) - len(kept), count, kept))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), KEPT_TYPES, strict=True)] if rows else []
            if rows:
                yield pa.record_batch([batch.column(0), *columns], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    joined = docs.join(spans, "doc", "left").select(F.col("doc_id").cast("long"), "text", "spans")
    return joined.mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def corpus_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document of the ``documents`` table, by size and digest."""
    kept = without_repeats(table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
