import random
import re

from stockpulse.llm import personal_data as pd

SCHEMA = "doc_id long, text string"
# The same forms as plain patterns, with what a match must fulfil.
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text):
    out = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (
                kind == "email"
                or (kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")))
                or (kind == "card" and 13 <= len(digits) <= 19 and luhn(digits))
                or (kind == "phone" and 9 <= len(digits) <= 15)
            ):
                out.append((kind, m.start(), m.end()))
    return out


def spans(frame, seed=True):
    return {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans if s.seed == seed] for r in pd.personal_data(frame).collect()}


def test_seeds_equal_plain_patterns(spark):
    rng = random.Random(1)  # invented pieces of addresses and numbers
    pieces = ["a", "B_", "@", ".", "..", "-", " ", "+", "%", "(", ")", "7", "4929948385146306", "127", "300", "0", "é", "😀", "x.example", "\n", "4111 1111 1111 1111"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 25))) for _ in range(3000)]
    texts += ["a@b.cc_d@e.ff", "a" * 30_000, "1" * 30_000, "1.2." * 9_000, "é 4929-9483 8514 6306.", "+1 (017) 555-7713 " * 400]
    assert spans(spark.createDataFrame(list(enumerate(texts)), SCHEMA)) == {i: plain_spans(t) for i, t in enumerate(texts)}


def test_contexts_give_unseen_identifiers_away(spark):
    rows = [f"You may call me at +1 (202) 555-01{i:02}, thanks." for i in range(40)]  # invented numbers
    rows += [f"The room of {i} has desk 555-02{i:02} in it." for i in range(40)]
    unseen = "Please call me at 555-0199. Or was it 555-0188?"
    chained = [f"My new number: +1 (202) 555-03{i:02}." for i in range(3)] + ["My new number: 555-0199."]
    found = spans(spark.createDataFrame(list(enumerate([unseen, *rows, *chained])), SCHEMA), seed=False)
    at = unseen.index("555-0199")
    assert found.pop(0) == [("phone", at, at + 8)]
    last = len(rows) + len(chained)
    assert found.pop(last) == [("phone", 15, 23)]  # known by then, so it counts wherever it stands
    assert not any(found.values())


def test_odd_rows(spark, odd_docs, no_docs):
    assert pd.personal_data(no_docs).count() == 0
    rows = pd.personal_data(odd_docs).collect()
    assert sorted(str(r.doc_id) for r in rows) == sorted(str(r.doc_id) for r in odd_docs.collect())
    twice = spark.createDataFrame([(1, "me@here.example"), (1, "me@here.example"), (1, "none"), (None, "1.2.3.4")], SCHEMA)
    found = sorted((str(r.doc_id), [(s.start, s.end) for s in r.spans]) for r in pd.personal_data(twice).collect())
    assert found == [("1", []), ("1", [(0, 15)]), ("1", [(0, 15)]), ("None", [(0, 7)])]
