import random
from hashlib import sha256

import numpy as np

from stockpulse.llm import periodic
from stockpulse.llm.recompression import common_length, grammar


def all_runs(words):
    """Every run by comparing all places, for all periods."""
    found = {}
    for q in range(1, len(words) // periodic.LEAST_PERIODS + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j - i + q >= max(periodic.LEAST_WORDS, periodic.LEAST_PERIODS * q):
                found.setdefault((i, j - i + q), q)
            i = j + 1
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def repeating_texts(seed, count):
    rng = random.Random(seed)
    for _ in range(count):
        text = []
        while rng.random() < 0.8:
            text += [rng.choice(b"abc").to_bytes() for _ in range(rng.randint(1, 7))] * rng.choice([1, 2, 4, 5, 9])
        yield text


def test_common_length_against_plain_comparison():
    rng = random.Random(2)
    for alphabet in (1, 2, 5, 300):
        row = np.array([rng.randrange(alphabet) for _ in range(400)] * 2 + [alphabet])
        levels = grammar(row)
        i = np.array([rng.randrange(800) for _ in range(2000)])
        j = np.array([rng.randrange(800) for _ in range(2000)])
        i, j = i[i != j], j[i != j]
        for a, b, n in zip(i, j, common_length(levels, i, j)):
            assert (row[a : a + n] == row[b : b + n]).all() and row[a + n] != row[b + n]


def test_runs_against_plain_comparison(monkeypatch):
    texts = list(repeating_texts(3, 400))
    want = [all_runs(t) for t in texts]
    assert sum(len(w) > 1 for w in want) > 50
    assert periodic.find_runs(texts) == want
    monkeypatch.setattr(periodic, "CHUNK_PLACES", 5)  # a few places at a time
    assert periodic.find_runs(texts[:40]) == want[:40]


def test_one_word_for_ever():
    assert periodic.find_runs([[b"x"] * 50_000]) == [[(0, 50_000, 1)]]


def test_figures_of_odd_rows(spark, odd_docs, monkeypatch):
    monkeypatch.setattr(periodic, "CHUNK_WORDS", 50)
    rows = {(r.doc_id, r.n_runs, r.collapsed_sha256) for r in periodic.run_figures(periodic.periodic_runs(odd_docs)).collect()}
    assert (1, 0, sha256(b"").hexdigest()) in rows and (3, 0, sha256(b"").hexdigest()) in rows
    assert (None, 0, sha256(b"Some words without an id.").hexdigest()) in rows


def test_figures(spark, no_docs):
    text = "a\tb  c b c b c\nb c d" + " e" * 6 + "   f"  # white space beyond ASCII is a word
    [row] = periodic.run_figures(periodic.periodic_runs(spark.createDataFrame([(7, text)], "doc_id long, text string"))).collect()
    assert row.asDict() == {
        "doc_id": 7, "n_runs": 2, "start": 1, "length": 8, "period": 2, "exponent_milli": 4000,
        "runs_sha256": sha256(b"1,8,2\n10,6,1\n").hexdigest(),
        "collapsed_sha256": sha256("a b c d e   f".encode()).hexdigest(),
    }
    assert periodic.run_figures(periodic.periodic_runs(no_docs)).count() == 0
