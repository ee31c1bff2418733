import random
import re
from hashlib import sha256
from itertools import product

from stockpulse.llm import conversations as cv

SCHEMA = "conv_id long, turn long, role string, text string"
WHOLE = re.compile(r"(s?(ua)+)?")


def cheapest(turns):
    """The cheapest edits of (role, text, fault) by trying all of them: cost, audit and the repaired lines."""
    best = None
    for edits in product("DKR", repeat=len(turns)):
        for gaps in product(range(3), repeat=len(turns) + 1):
            if sum(gaps) > 3:
                continue
            audit, cost, slots = "", 2 * sum(gaps), []
            for (role, text, fault), edit, gap in zip((*turns, (None, None, None)), (*edits, ""), gaps):
                audit += "I" * gap + edit
                slots += [("ua", None, "")] * gap
                if not edit:
                    continue
                if edit != "D" and fault in ("blank", "duplicate"):
                    break
                cost += {"D": 3, "K": 0, "R": 2}[edit] + (fault == "truncated" and edit != "D")
                slots += [] if edit == "D" else [(role[:1], role, text)] if edit == "K" else [("ua", None, text)]
            else:
                if best and (cost, audit) >= best[:2]:
                    continue
                for initials in product(*(s[0] or "-" for s in slots)):
                    if WHOLE.fullmatch("".join(initials)):
                        named = {"u": "user", "a": "assistant"}
                        best = cost, audit, [f"{r or named[i]}:{t}" for i, (_, r, t) in zip(initials, slots)]
    return best


def faults(turns):
    seen, out = set(), []
    for role, text in turns:
        bare = text.rstrip(cv.SPACE)
        out.append("blank" if not bare else "duplicate" if (role, text) in seen else None if bare[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def reports(frame):
    return {r.conv_id: r for r in cv.repair_reports(frame).collect()}


def test_repairs_are_the_cheapest_of_all(spark):
    rng = random.Random(5)  # invented turns, many of them broken on purpose
    texts = ["One.", "Two!", "Three?", "cut", "off", " ", ""]
    talks = {i: [(rng.choice(["user", "assistant", "system", "tool", ""]), rng.choice(texts)) for _ in range(rng.randint(0, 4))] for i in range(60)}
    rows = [(i, t, r, x) for i, talk in talks.items() for t, (r, x) in enumerate(talk)]
    rng.shuffle(rows)
    every = spark.createDataFrame([(i,) for i in talks], "conv_id long")
    found = reports(cv.repair(spark.createDataFrame(rows, SCHEMA), every))
    assert set(found) == set(talks)
    for i, talk in talks.items():
        kinds = faults(talk)
        cost, audit, lines = cheapest([(*t, f) for t, f in zip(talk, kinds)])
        r = found[i]
        assert (r.cost, r.audit) == (cost, audit), talk
        assert r.repaired_sha256 == sha256("\n".join(lines).encode()).hexdigest(), talk
        assert [r[k] for k in cv.FAULTS] == [kinds.count(k) for k in cv.FAULTS]
        pairs = zip((r[:1] for r, _ in talk), (r[:1] for r, _ in talk[1:]))
        assert r.illegal == sum(a + b not in ("su", "ua", "au") for a, b in pairs)


def test_turn_numbers_and_odd_rows(spark):
    rows = [
        (1, 2, "user", "Hi."), (1, 2, "user", "Hi."), (1, 7, "assistant", "Yes."),  # a repeated row and four missing turns
        (2, None, "user", "Late?"), (2, None, None, None),  # no turn number at all
        (None, 1, "user", "No name."),
    ]
    repaired = cv.repair(spark.createDataFrame(rows, SCHEMA)).cache()
    found = reports(repaired)
    assert (found[1].gaps, found[1].duplicate, found[1].audit) == (4, 1, "KDK")
    assert (found[2].gaps, found[2].blank, found[2].audit) == (0, 1, "DKI")
    assert found[None].audit == "KI"
    kept = [(r.role, r.text) for r in repaired.where("conv_id = 1 and report is null").collect()]
    assert kept == [("user", "Hi."), ("assistant", "Yes.")]


def test_long_conversation_uses_the_scratch_file(spark, monkeypatch):
    monkeypatch.setattr(cv, "IN_MEMORY", 4096)
    talk = cv._Conversation()
    for t in range(30_000):
        talk.add(t, "user" if t % 2 == 0 else "assistant", f"{t}.", None)
    *turns, (_, _, report) = talk.repaired()
    assert len(turns) == 30_000 and turns[-1][1] == "29999."
    assert report["audit"] == "K" * 30_000 and report["cost"] == 0


def test_no_rows_and_other_columns(spark):
    none = spark.createDataFrame([], SCHEMA + ", report string, fault string, copy int")
    assert cv.repair_reports(cv.repair(none)).count() == 0
    [row] = cv.repair_reports(cv.repair(none, spark.createDataFrame([(4,)], "conv_id long"))).collect()
    assert row.asDict() == dict.fromkeys(("gaps", "blank", "duplicate", "truncated", "illegal", "cost"), 0) | {
        "conv_id": 4, "audit": "", "repaired_sha256": sha256(b"").hexdigest()
    }
