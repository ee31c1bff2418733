"""Packing of documents into training sequences, each filled with texts that resemble its first one.

Documents are sorted by their most telling terms, so that related ones meet in a shard, and each shard gets a BM25 index
over token ids. Each sequence starts with an unused document; the index returns the unused documents nearest to it, which
fill the sequence, and what does not fit starts the next one.
"""

from __future__ import annotations

import functools
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.llm.storage import stored, table

WINDOW = 2048
#: Written behind every document.
END_ID = 1
#: A shard ends at this many documents or tokens, so that its index fits a task.
SHARD_DOCS, SHARD_TOKENS = 2048, 4_000_000
#: Documents of one topic that are kept together.
TOPIC_DOCS = 8 * SHARD_DOCS
#: Terms in more than this share of a shard's documents have their weights stored for all of them.
_DENSE = 1 / 16
K1, B = 1.2, 0.75
#: Words whose ids a Python worker keeps for later texts. It holds them through all later steps as well.
_CACHED_WORDS = 400_000
#: Text that is split into words at a time, on average.
ENCODED_BYTES = 4_000_000

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


@functools.cache
def encoder(path: str):
    """A function from texts to their ids and ``END_ID``, as bytes, by the ``tokenizers`` file at ``path``.

    The tokenizer joins no text across a blank, nor letters with the stops behind them, and takes no note of case. So each
    different word is encoded once, without its last stops, and kept for all tasks of a Python worker. Words of letters
    only are encoded many at a time: the last id of each has the tokenizer's mark for the end of a word.
    """
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    vocabulary = tokenizer.get_vocab()
    ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
    ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
    known: dict[str, bytes] = {}

    def learn(words: list[str]) -> None:
        for first in range(0, len(words), 2000):  # an encoding takes far more memory than its ids
            some = words[first : first + 2000]
            found = tokenizer.encode_batch_fast(some, add_special_tokens=False)
            known.update((w, np.array(e.ids, dtype="<u4").tobytes()) for w, e in zip(some, found, strict=True))

    def learn_letters(words: list[str]) -> None:
        for first in range(0, len(words), 500):
            some = words[first : first + 500]
            ids = np.array(tokenizer.encode_batch_fast([" ".join(some)], add_special_tokens=False)[0].ids, dtype="<u4")
            ends = (4 * (np.flatnonzero(ends_word[ids]) + 1)).tolist()
            if len(ends) == len(some):
                data = ids.tobytes()
                known.update((w, data[i:j]) for w, i, j in zip(some, [0, *ends], ends))
            else:  # the tokenizer sees other signs among the letters
                learn(some)

    def learn_all(words: list[str]) -> None:
        if len(known) > _CACHED_WORDS:
            frequent = {w: known[w] for w in words if w in known}
            known.clear()
            known.update(frequent)
        known["\n"] = np.array([END_ID], dtype="<u4").tobytes()
        new = set(words).difference(known)
        # A letter that becomes two signs in small letters may leave its second one to the stops.
        letters = {w: bare for w in new if (bare := w.rstrip(".,!?")).isalpha() and len(bare.lower()) == len(bare)}
        learn_letters(list(set(letters.values()).difference(known)))
        stops = {w: w[len(bare) :] for w, bare in letters.items() if len(bare) < len(w)}
        learn(list(new.difference(letters).union(stops.values()).difference(known)))
        known.update((w, known[letters[w]] + known[end]) for w, end in stops.items())

    def encode(texts: pa.Array) -> pa.Array:
        plain = pc.replace_substring(pc.ascii_lower(texts.fill_null("")), "\n", " ")
        # The line break behind each text stands for its end mark; no other is left.
        words = pc.split_pattern(pc.binary_join_element_wise(plain, "\n", " "), " ")
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        learn_all(distinct)
        ids = pa.array([known[w] for w in distinct], pa.large_binary()).take(coded.indices)
        ends = np.frombuffer(ids.buffers()[1], dtype=np.int64)[words.offsets.to_numpy()]
        found = pa.Array.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(ends), ids.buffers()[2]])
        return found.cast(pa.binary())

    return encode


def token_ids(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """(doc_id, ids) with the ids of each text and ``END_ID`` as little-endian 32-bit numbers; null counts as empty."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = encoder(tokenizer_path)
        for batch in batches:
            rows = max(1, ENCODED_BYTES * batch.num_rows // max(1, batch.nbytes))
            for first in range(0, batch.num_rows, rows):
                part = batch.slice(first, rows)
                yield pa.record_batch([part.column(0), ids(part.column(1))], names=["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids binary")


def document_frequencies(encoded: DataFrame) -> tuple[np.ndarray, int, float]:
    """How many documents hold each id, the number of documents and their mean length, over all of ``encoded``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, docs, length = np.zeros(1 << 16, dtype=np.int64), 0, 0
        for batch in batches:
            for value in batch.column(0):
                ids = np.frombuffer(value.as_buffer(), dtype="<u4")
                if ids.max() >= len(seen):
                    seen = np.concatenate((seen, np.zeros(int(ids.max()) + 1 - len(seen), dtype=np.int64)))
                seen[ids] += 1  # once for each different id
                docs, length = docs + 1, length + len(ids)
        kept = np.flatnonzero(seen)
        yield pa.record_batch(
            [pa.array(np.append(kept, (-1, -2))), pa.array(np.append(seen[kept], (docs, length)))], names=["id", "n"]
        )

    rows = encoded.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect()
    found = {r.id: r.n for r in rows}
    out = np.zeros(max([0, *found]) + 1, dtype=np.int64)
    for k, n in found.items():
        if k >= 0:
            out[k] = n
    docs = found.get(-1, 0)
    return out, docs, found.get(-2, 0) / max(1, docs)


def _by_topic(encoded: DataFrame, seen: np.ndarray, docs: int, idf: np.ndarray) -> DataFrame:
    """``encoded`` with documents of the same most telling term side by side, sorted by the second one.

    Only terms that many documents hold count, so that a topic fills a shard. A term in many documents has its topic dealt
    over several parts by a hash of doc_id, each of ``TOPIC_DOCS`` documents at most on average.
    """
    told = np.where(seen >= min(SHARD_DOCS, max(2, docs**0.5)), idf, 0)

    def topics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best = np.zeros((batch.num_rows, 2), dtype=np.int64)
            for row, value in zip(best, batch.column(1), strict=True):
                terms, often = np.unique(np.frombuffer(value.as_buffer(), dtype="<u4"), return_counts=True)
                if len(terms) > 1:
                    row[:] = terms[np.argsort(-told[terms] * often / (often + K1), kind="stable")[:2]]
            parts = 1 + seen[best[:, 0]] // TOPIC_DOCS
            yield pa.record_batch([*batch.columns, *map(pa.array, (*best.T, parts))], names=["doc_id", "ids", "first", "second", "parts"])

    rows = encoded.select("doc_id", "ids").mapInArrow(topics, "doc_id long, ids binary, first long, second long, parts long")
    rows = rows.withColumn("part", F.pmod(F.xxhash64("doc_id"), "parts")).drop("parts")
    return rows.repartition("first", "part").sortWithinPartitions("first", "part", "second", "doc_id")


class _Shard:
    """BM25 index of some documents, asked for the unused ones nearest to one of them."""

    def __init__(self, texts: list[np.ndarray], idf: np.ndarray, mean: float):
        counts = [np.unique(ids, return_counts=True) for ids in texts]
        self.terms = [t for t, _ in counts]
        size = np.array([len(t) for t in self.terms])
        term, often = np.concatenate(self.terms), np.concatenate([c for _, c in counts]).astype(np.float32)
        owner = np.repeat(np.arange(len(texts)), size)
        length = np.array([len(ids) for ids in texts], dtype=np.float32)[owner]
        weight = idf[term] * often * (K1 + 1) / (often + K1 * (1 - B + B * length / mean))
        order = np.argsort(term, kind="stable")
        term, self.owner, self.weight = term[order], owner[order], weight[order]
        self.first = np.searchsorted(term, np.arange(len(idf) + 1))
        often = np.diff(self.first)
        self.shared = often > 1
        common = np.flatnonzero(often > max(1, _DENSE * len(texts)))
        self.line = np.full(len(idf), -1)
        self.line[common] = np.arange(len(common))
        at = self.line[term]
        self.common = np.zeros((len(common), len(texts)), dtype=np.float32)
        self.common[at[at >= 0], self.owner[at >= 0]] = self.weight[at >= 0]

    def nearest(self, seed: int, unused: np.ndarray) -> np.ndarray:
        """Unused documents, best first by all terms of ``seed``; those that share none come last, in order."""
        terms = self.terms[seed]
        terms = terms[self.shared[terms]]
        line = self.line[terms]
        score = self.common[line[line >= 0]].sum(axis=0)
        rare = terms[line < 0]
        size = self.first[rare + 1] - self.first[rare]
        at = np.repeat(self.first[rare] - np.cumsum(size) + size, size) + np.arange(size.sum())
        score += np.bincount(self.owner[at], self.weight[at], len(unused))
        found = np.flatnonzero(unused)
        return found[np.argsort(-score[found], kind="stable")]


def _packed(texts: list[np.ndarray], shard: _Shard) -> Iterator[tuple[int, int, int, int, int]]:
    """(document, start, length, sequence, offset) of every piece; only the last tokens are cut to powers of two."""
    unused = np.ones(len(texts), dtype=bool)
    left = sum(map(len, texts))
    room = full = min(WINDOW, 1 << left.bit_length() - 1)
    sequence, following, waiting = 0, 0, iter(())
    while left:
        doc = next((d for d in waiting if unused[d]), None)
        if doc is None:
            while not unused[following]:
                following += 1
            doc = following
        unused[doc] = False
        start, size = 0, len(texts[doc])
        while start < size:
            fresh = room == full
            part = min(room, size - start)
            yield doc, start, part, sequence, full - room
            start, room, left = start + part, room - part, left - part
            if not room:
                sequence += 1
                room = full = min(WINDOW, 1 << max(0, left.bit_length() - 1))
            elif fresh and start == size and left:
                waiting = iter(shard.nearest(doc, unused))


def packed_sequences(encoded: DataFrame) -> DataFrame:
    """Pieces of the documents of ``encoded`` (doc_id, ids), as :func:`token_ids` gives them.

    Per piece: doc_id, start and length in its document's ids, the CRC-32 of its ids, the ids of the whole document,
    and its sequence and place there. Sequences have ``WINDOW`` ids, but for the last ones of a shard, whose lengths
    are smaller powers of two; none needs padding. Every row is packed, rows of equal or null doc_id each by
    themselves; a text without ids is its end mark. Without rows there are no sequences.
    """
    seen, docs, mean = document_frequencies(encoded)
    idf = np.log(1 + (docs - seen + 0.5) / (seen + 0.5)).astype(np.float32)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context = TaskContext.get()
        sequence = (context.partitionId() if context else 0) << 36
        names, texts, held = [], [], 0

        def finished() -> pa.RecordBatch:
            nonlocal sequence
            rows = []
            for doc, start, size, number, offset in _packed(texts, _Shard(texts, idf, mean)):
                ids = texts[doc]
                rows.append((names[doc], start, size, zlib.crc32(ids[start : start + size]), len(ids), sequence + number, offset))
            sequence = rows[-1][5] + 1
            columns = [pa.array(c, pa.int64()) for c in zip(*rows, strict=True)]
            return pa.record_batch(columns, names=[c.split()[0] for c in PIECES.split(", ")])

        for batch in batches:
            for name, value in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                names.append(name)
                texts.append(np.frombuffer(value.as_py(), dtype="<u4"))
                held += len(texts[-1])
                if len(texts) >= SHARD_DOCS or held >= SHARD_TOKENS:
                    yield finished()
                    names, texts, held = [], [], 0
        if texts:
            yield finished()

    return _by_topic(encoded, seen, docs, idf).select("doc_id", "ids").mapInArrow(pack, PIECES)


def pack_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Training sequences from the texts of ``docs`` (doc_id, text)."""
    return packed_sequences(stored(token_ids(docs, tokenizer_path)))


def word_tokenizer() -> str:
    """The word-level BPE file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training sequences from the ``documents`` table."""
    return pack_documents(table(spark, data_dir, "documents"), word_tokenizer())
