import os
import zlib

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

import corpus_pipeline
from stockpulse.llm import packing


def check_pieces(found, docs):
    """Every id of every text lies in one piece, and the pieces fill their sequences without gap or padding."""
    tokenizer = Tokenizer.from_file(packing.word_tokenizer())
    ids = {i: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, packing.END_ID], "<u4") for i, t in docs}
    done = dict.fromkeys(ids, 0)
    for r in sorted(found, key=lambda r: (r.doc_id, r.start)):
        assert (r.start, r.doc_tokens) == (done[r.doc_id], len(ids[r.doc_id]))
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes())
        done[r.doc_id] += r.length
    assert done == {i: len(x) for i, x in ids.items()}
    filled = {}
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert all(n <= packing.WINDOW and n & (n - 1) == 0 for n in filled.values())


def test_every_token_is_packed_once(spark, tiny):
    docs = spark.read.parquet(os.path.join(tiny, "documents.parquet")).select("doc_id", "text")
    check_pieces(packing.document_sequences(spark, tiny).collect(), docs.collect())


def test_new_words_are_encoded_few_at_a_time(monkeypatch):
    """The encodings of many new words don't fill a worker's memory, and frequent words stay known when others are dropped."""
    real, asked = Tokenizer.from_file(packing.word_tokenizer()), []

    class Watched:
        @classmethod
        def from_file(cls, path):
            return cls()

        def get_vocab(self):
            return real.get_vocab()

        def encode_batch_fast(self, words, **options):
            asked.append(list(words))
            return real.encode_batch_fast(words, **options)

    monkeypatch.setattr("tokenizers.Tokenizer", Watched)
    monkeypatch.setattr(packing, "_CACHED_WORDS", 5000)
    encode = packing.encoder.__wrapped__(packing.word_tokenizer())
    for first in (0, 6000, 12000):
        text = " ".join(["x-1", *(f"n{k}" for k in range(first, first + 6000))])
        ids = [*real.encode(text, add_special_tokens=False).ids, packing.END_ID]
        assert encode(pa.array([text]))[0].as_py() == np.array(ids, "<u4").tobytes()
    assert max(map(len, asked)) <= 2000
    assert sum("x-1" in words for words in asked) == 1


def test_similar_texts_share_sequences(spark):
    topics = ["copper mine shaft ore", "violin sonata tempo choir", "goal keeper penalty league", "yeast flour oven crust"]
    rows = [(i, " ".join([topics[i % 4]] * 60)) for i in range(64)]
    found = packing.pack_documents(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), packing.word_tokenizer())
    by = {}
    for r in found.collect():
        by.setdefault(r.sequence_id, []).append(r.doc_id % 4)
    mixed = sum(len(set(v)) > 1 for v in by.values())
    assert mixed <= len(by) / 2


def test_related_texts_meet_from_distant_partitions(spark):
    """Each of many topics is spread over the whole table, with more texts between its own than a shard holds."""
    letters = "bcdfghklmnprstvz"
    names = [a + "a" + b + "o" + a + "i" for a in letters for b in letters][:120]
    rows = [(i, " ".join([names[i % 120], "and", names[i % 120], "again"] * 20)) for i in range(4800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(16, "doc_id")
    by = {}
    for r in packing.pack_documents(docs, packing.word_tokenizer()).collect():
        by.setdefault(r.sequence_id, set()).add(r.doc_id % 120)
    assert sum(map(len, by.values())) <= 3 * len(by)


def test_ranking_is_that_of_all_shared_terms():
    rng = np.random.default_rng(5)
    texts = [rng.zipf(1.3, rng.integers(1, 300)).clip(max=999).astype("<u4") for _ in range(90)]
    idf, mean = rng.random(1000).astype(np.float32), np.mean([len(t) for t in texts])
    shard, unused = packing._Shard(texts, idf, mean), np.ones(90, dtype=bool)
    for seed in range(0, 90, 9):
        scores = []
        for text in texts:
            often = np.array([(text == t).sum() for t in np.unique(texts[seed])])
            norm = packing.K1 * (1 - packing.B + packing.B * len(text) / mean)
            scores.append((idf[np.unique(texts[seed])] * often * (packing.K1 + 1) / (often + norm)).sum())
        ranked = np.array(scores)[shard.nearest(seed, unused)]
        alone = [t for t in np.unique(texts[seed]) if sum(t in text for text in texts) == 1]
        others = ranked[ranked != scores[seed]] if alone else ranked
        assert (np.diff(others) <= 1e-3).all()


def test_odd_documents(spark, odd_docs, no_docs):
    some = odd_docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    check_pieces(packing.pack_documents(some, packing.word_tokenizer()).collect(), some.select("doc_id", "text").collect())
    assert packing.pack_documents(odd_docs, packing.word_tokenizer()).where("start = 0").count() == odd_docs.count()
    assert packing.pack_documents(no_docs, packing.word_tokenizer()).count() == 0


def test_pipeline_stages(spark, tiny, odd_docs):
    docs = spark.read.parquet(os.path.join(tiny, "documents.parquet"))
    mixed = docs.unionByName(odd_docs.select(docs.columns))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.stored(stage(spark, mixed, tiny))
        assert kept.columns == docs.columns and 0 < kept.count() <= mixed.count()
        mixed = kept
    assert mixed.count() > 0.8 * docs.count()
    assert corpus_pipeline.run(spark, tiny).count() > 0


def test_words_are_encoded_as_in_their_text():
    texts = ["It's 3.5, No. 7!? (see a.b.) ÉTÉ, Été... x-. -.y 'S l'été's", "<|endoftext|>! a\tb\r\nc d  e", "", "ΣΑΣ ΣΑΣ. IT'LL!", "İ. Aİ, İz. İ", None]
    tokenizer, encode = Tokenizer.from_file(packing.word_tokenizer()), packing.encoder(packing.word_tokenizer())
    for text, ids in zip(texts, encode(pa.array(texts)).to_pylist(), strict=True):
        expected = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == [*expected, packing.END_ID]
