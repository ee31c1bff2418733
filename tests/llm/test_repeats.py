import random

from stockpulse.llm import repeats


def remains(texts):
    """Kept bytes by the definition: a place goes if a 400-byte string over it starts anywhere else too."""
    starts = {}
    for text in texts:
        for i in range(len(text) - 399):
            starts[text[i : i + 400]] = starts.get(text[i : i + 400], 0) + 1
    out = []
    for text in texts:
        gone = set()
        for i in range(len(text) - 399):
            if starts[text[i : i + 400]] > 1:
                gone.update(range(i, i + 400))
        out.append(bytes(b for i, b in enumerate(text) if i not in gone))
    return out


def test_equals_the_definition(spark):
    rng = random.Random(2)
    some = lambda n: "".join(rng.choice("abcdé \n") for _ in range(n))
    shared, other = some(700), some(450)
    texts = [some(300) + shared + some(100), shared, shared[:399], shared[:400] + "x", "z" * 900, "ab" * 500, other + other]
    texts += [some(20) + shared[100:650] + some(9) + other, "", some(2000), shared[:300] + "!" + shared[301:]]
    found = repeats.without_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [bytes(r.kept) for r in sorted(found)] == remains([t.encode() for t in texts])


def test_odd_documents(odd_docs, no_docs):
    found = {r.doc_id: r for r in repeats.without_repeats(odd_docs).collect()}
    assert found[1].n_bytes == found[2].n_bytes == 0 and found[7].n_bytes == 2
    assert found[4].n_removed == found[5].n_removed == found[4].n_bytes > 0 and found[4].n_spans == 1
    assert repeats.without_repeats(odd_docs).count() == odd_docs.count()
    assert repeats.without_repeats(no_docs).count() == 0
