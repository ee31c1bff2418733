"""Periodic runs: stretches of a text in which the same words return at least four times in a row.

A run whose words repeat after ``q`` places holds three periods of places that equal the one ``q`` further on, so a grid
with that spacing meets every run. The words at each place of the grid and ``q`` further on are compared forwards and
backwards in a grammar of all texts of a chunk (:mod:`stockpulse.llm.recompression`), which gives the exact ends of the run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stockpulse.llm.recompression import common_length, grammar

#: Least length of a run in words and in periods.
LEAST_WORDS, LEAST_PERIODS = 6, 4
#: Words that share a grammar and places that are compared at a time. A longer text has a grammar to itself.
CHUNK_WORDS, CHUNK_PLACES = 1 << 16, 1 << 21

#: (start, length, period) in words.
Run = tuple[int, int, int]


def _candidates(sizes: np.ndarray, begins: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods to compare in texts of ``sizes`` words that begin at ``begins``, some at a time."""
    most = sizes // LEAST_PERIODS
    text = np.repeat(np.arange(len(sizes)), most)
    period = np.arange(len(text)) - np.repeat(np.cumsum(most) - most, most) + 1
    spacing = np.maximum((LEAST_PERIODS - 1) * period, LEAST_WORDS - period)
    count = -(-(sizes[text] - period) // spacing)
    total = np.cumsum(count)
    start = 0
    while start < len(text):
        done = total[start] - count[start]
        end = max(start + 1, int(np.searchsorted(total, done + CHUNK_PLACES, "right")))
        part = slice(start, end)
        which = np.repeat(np.arange(start, end), count[part])
        step = np.arange(len(which)) - np.repeat(total[part] - count[part] - done, count[part])
        yield begins[text[which]] + step * spacing[which], period[which]
        start = end


def find_runs(texts: list[list[bytes]]) -> list[list[Run]]:
    """The runs of each text, a list of words, by start and then period."""
    sizes = np.array([len(words) for words in texts], dtype=np.int64)
    begins = np.cumsum(sizes + 1) - sizes
    words = pa.array([w for text in texts for w in text], pa.binary()).dictionary_encode()
    # A symbol like no other stands before, between and after the texts, so that no comparison leaves one.
    sequence = len(words.dictionary) + np.arange(begins[-1] + sizes[-1] + 1)
    inside = np.ones(len(sequence), dtype=bool)
    inside[np.append(0, begins + sizes)] = False
    sequence[inside] = words.indices.to_numpy()
    levels = grammar(sequence)
    mirrored = [level.mirrored() for level in levels]

    found = []
    for place, period in _candidates(sizes, begins):
        alike = sequence[place] == sequence[place + period]
        place, period = place[alike], period[alike]
        after = common_length(levels, place, place + period)
        last = len(sequence) - 1
        before = common_length(mirrored, last - place, last - place - period) - 1
        length = before + after + period
        long = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
        found.append(np.stack([(place - before)[long], length[long], period[long]], axis=1))
    runs: list[list[Run]] = [[] for _ in texts]
    if not found:
        return runs
    # A run is found at several places, and also at multiples of its period: the least one counts.
    rows = np.unique(np.concatenate(found), axis=0)
    rows = rows[np.append(True, (rows[1:, :2] != rows[:-1, :2]).any(axis=1))[: len(rows)]]
    rows = rows[np.lexsort((rows[:, 2], rows[:, 0]))]
    for text, (start, length, period) in zip(np.searchsorted(begins, rows[:, 0], "right") - 1, rows.tolist()):
        runs[text].append((start - int(begins[text]), length, period))
    return runs


def collapsed(words: list[bytes], runs: list[Run]) -> bytes:
    """The text with only the first period of each run, its words joined by one space."""
    if not runs:
        return b" ".join(words)
    kept = np.ones(len(words), dtype=bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return b" ".join([words[i] for i in np.flatnonzero(kept)])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """doc_id, ``runs`` and ``collapsed`` for every row of ``docs`` (doc_id, text).

    Words are what ASCII white space separates. ``runs`` lists (start, length, period), in words, of every longest stretch
    of at least ``LEAST_WORDS`` words and ``LEAST_PERIODS`` of its smallest period, by start and then period. ``collapsed``
    is the text without the words that repeat a run's first period; a word goes if any run repeats it. Null and empty texts
    have no runs and collapse to an empty text. Repeated rows are read each.
    """
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def results(ids: list[int | None], texts: list[list[bytes]]) -> pa.RecordBatch:
        found = find_runs(texts)
        rows = [[dict(zip(run.names, r)) for r in runs] for runs in found]
        rest = pa.array([collapsed(*pair) for pair in zip(texts, found)], pa.binary()).cast(pa.string())
        return pa.record_batch([pa.array(ids, pa.int64()), pa.array(rows, pa.list_(run)), rest], names=["doc_id", "runs", "collapsed"])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, size = [], [], 0
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                words = (text.as_py() or "").encode().split()
                if ids and size + len(words) > CHUNK_WORDS:
                    yield results(ids, texts)
                    ids, texts, size = [], [], 0
                ids.append(doc_id.as_py())
                texts.append(words)
                size += len(words)
            if ids:
                yield results(ids, texts)

    rows = docs.selectExpr("cast(doc_id as long) doc_id", "text")
    return rows.mapInArrow(find, "doc_id long, runs array<struct<start long, length long, period long>>, collapsed string")


def run_figures(found: DataFrame) -> DataFrame:
    """One row per row of :func:`periodic_runs`: the number of runs, the longest one, and digests of all runs and of the text."""
    longest = "array_min(transform(runs, r -> struct(-r.length as length, r.start as start, r.period as period)))"
    listed = "array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')"
    return found.selectExpr("*", f"{longest} as longest").selectExpr(
        "doc_id",
        "cast(size(runs) as long) n_runs",
        "longest.start",
        "-longest.length as length",
        "longest.period",
        "-longest.length * 1000 div longest.period as exponent_milli",
        f"sha2({listed}, 256) runs_sha256",
        "sha2(collapsed, 256) collapsed_sha256",
    )
