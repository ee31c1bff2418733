import numpy as np
from pyspark.sql import functions as F

from stockpulse.llm import decontaminate, nearest

from .conftest import prose


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 16))
    vectors = [(centres[i % 6] + 0.05 * rng.normal(size=16)).tolist() for i in range(600)]
    vectors[7] = vectors[19] = vectors[13]  # ties
    odd = [(900, None), (901, []), (902, [None] * 16), (903, [float("nan")] * 16), (904, [float("inf")] * 16), (None, vectors[0])]
    rows = spark.createDataFrame([*enumerate(vectors), *odd], "vec_id long, embedding array<float>")
    found = nearest.top_inner_products(rows.withColumn("cell", F.lit(1)), F.col("vec_id") % 20 == 0, 5)
    got = {}
    for r in found.orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    whole = np.floor(64 * np.array(vectors, dtype=np.float32).astype(float)).astype(int)
    for q in range(0, 600, 20):
        scores = whole @ whole[q]
        assert got[q] == [(i, scores[i]) for i in sorted(set(range(600)) - {q}, key=lambda i: (-scores[i], i))[:5]]
    assert set(got) == set(range(0, 600, 20))


def test_queries_of_a_large_cell_are_dealt_over_groups(spark, monkeypatch):
    assert nearest._groups({0: 4000, 1: 90, 2: 30_000, 3: 5, 4: 6}) == {0: (0, 1), 1: (0, 1), 2: (1, 8), 3: (9, 1), 4: (9, 1)}
    rng = np.random.default_rng(5)
    whole = rng.integers(-9, 9, (300, 4)) * (np.arange(300) % 3 > 0)[:, None]  # a third of the vectors are one and the same
    rows = spark.createDataFrame([(i, (v / 64).tolist()) for i, v in enumerate(whole)], "vec_id long, embedding array<double>")
    monkeypatch.setattr(nearest, "GROUP_QUERIES", 10)
    got = {}
    for r in nearest.top_inner_products(rows, F.col("vec_id") % 2 == 0, 3).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    for q in range(0, 300, 2):
        scores = whole @ whole[q]
        assert got[q] == sorted(set(range(300)) - {q}, key=lambda i: (-scores[i], i))[:3]


def test_search_with_few_rows(spark):
    rows = spark.createDataFrame([(0, [1.0]), (1, [2.0]), (1, [2.0])], "vec_id long, embedding array<double>")
    found = nearest.top_inner_products(rows, F.col("vec_id") == 0, 5)
    assert [tuple(r) for r in found.collect()] == [(0, 1, 1, 64 * 128)]
    assert nearest.top_inner_products(rows.where("false"), F.col("vec_id") == 0).count() == 0


QUESTION = "A train leaves the station with {a} wagons and {n} adds {b} kg of coal to each wagon, so how much coal does {n} load onto the whole train of {a} wagons today?"


def test_questions_with_other_values_are_found(spark, odd_docs, no_docs):
    items = [(1, QUESTION.format(a="12", b="1,250.5", n="Maria")), (2, prose(9, 40)), (3, None), (None, "x"), (4, "")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    texts = [
        (10, f"{prose(1, 50)} {QUESTION.format(a='7', b='80', n='Peter')} {prose(2, 50)}"),
        (11, prose(3, 30) + " " + QUESTION.replace("{n} load", "Jonas load").format(a="7", b="80", n="Peter")),  # two names for one
        (12, f"{prose(4, 50)} {prose(9, 40).upper()}"),
        (13, prose(5, 300)),
    ]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.contaminated(docs, benchmark).collect()}
    assert found == {(10, 1), (12, 2)}
    assert sorted(r.doc_id for r in decontaminate.without_contaminated(docs, benchmark).collect()) == [11, 13]
    assert decontaminate.contaminated(odd_docs, benchmark).count() == 0
    assert decontaminate.contaminated(docs, benchmark.where("false")).count() == 0
    assert decontaminate.without_contaminated(odd_docs, benchmark).count() == odd_docs.count()
    assert decontaminate.contaminated(no_docs, benchmark).count() == 0


def leaks(spark, items, texts):
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {(r.doc_id, r.item_id) for r in decontaminate.contaminated(docs, benchmark).collect()}


def test_short_items_and_items_of_numbers_are_found(spark):
    items = ["What is the capital of France?", "What is 15 * 23 + 48?", "Add 1.5 kg, 20 g, 7 mg, 12 kg, 9 g and 31 mg."]
    texts = [f"{prose(k, 50)} {item} {prose(k + 10, 50)}" for k, item in enumerate(items)]
    others = ["Madrid is the capital of Spain, as we know.", "So what is 16 * 23 + 48?", "Add 5.1 kg, 20 g, 8 mg, 13 kg, 9 g and 30 mg."]
    assert leaks(spark, items, texts + others) == {(0, 0), (1, 1), (2, 2)}


def test_names_at_sentence_starts_and_beyond_ascii(spark):
    question = "{a} has 5 apples. {b} has 3 apples. How many apples do they have?"
    inside = "Yesterday the baker {a} sold seven loaves of bread to {b} and then {a} went home to sleep."
    items = [question.format(a="Tom", b="Anna"), inside.format(a="Peter", b="Maria")]
    names = [("Jürgen", "Élodie"), ("Łukasz", "Sébastien"), ("Eva", "Eva")]
    texts = [f"{prose(k, 50)} {q.format(a=a, b=b)}" for k, (a, b) in enumerate(names) for q in (question, inside)]
    assert {(0, 0), (1, 1), (2, 0), (3, 1)} <= leaks(spark, items, texts)


def test_items_of_few_words_are_whole_lines(spark):
    items = spark.createDataFrame([(1, "Yes."), (2, "Is it so?")], "item_id long, text string")
    texts = ["I said yes to the plan.", "Well\nYES!\nor no", "yes", "Tell me, is it so or not? We ask since we want to know.", "Is it so?\nWe ask since we want to know it all."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontaminate.contaminated(docs, items).collect()} == {(1, 1), (2, 1), (4, 2)}
