import itertools
import random
import re

import pytest

from stockpulse.llm import ngram_join
from stockpulse.llm.components import connected_components
from stockpulse.llm.storage import stored

from .conftest import prose


def grams(text, n=5):
    words = re.findall(r"[^\W_]+", text.lower())
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))}


def test_components_of_chains_and_loops(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (103, 101), (200, 200), (None, 5)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long"))
    roots = {r.node: r.root for r in found.collect()}
    assert roots == {i: 0 for i in range(41)} | {100: 100, 101: 100, 103: 100, 200: 200}


def test_similar_documents_equal_brute_force(spark):
    rng, texts = random.Random(5), []
    for seed in range(12):
        words = prose(seed, 120).split()
        for changes in range(0, 14, 2):
            copy = list(words)
            for _ in range(changes):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    texts += [texts[0].upper(), texts[0]]
    sets = [grams(t) for t in texts]
    links = dict.fromkeys(range(len(texts)), 0)
    for a, b in itertools.combinations(links, 2):
        if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]) - 1e-9:
            links[a] += 1
            links[b] += 1
    found = ngram_join.similar_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.n_links for r in found.collect()} == links


def test_large_group_is_compared_in_blocks(spark):
    words = prose(3, 150).split()
    rows = [(i, " ".join([*words[:70], f"number{i}", *words[70:]])) for i in range(300)]
    found = ngram_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.class_id, r.n_links) for r in found} == {(0, 299)}


def test_links_of_repeated_rows(spark):
    words = prose(9, 150).split()
    near = " ".join([*words[:70], "other", *words[71:]])
    rows = [(1, " ".join(words)), (1, " ".join(words)), (2, near)]
    found = ngram_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r.class_id, r.n_links) for r in found] == [(1, 2)] * 3
