import random

import pytest

ODD = "doc_id long, text string, lang string, source string, n_chars long, node long, spans string, class string, start int"


def prose(seed: int, size: int) -> str:
    """Invented sentences that no other seed shares."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdefghiklmnoprstuvw") for _ in range(rng.randint(2, 8)))
    return " ".join(" ".join(word() for _ in range(9)).capitalize() + "." for _ in range(size // 9 + 1))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Null ids and texts, empty and very long texts, repeated rows, and columns with names that operators use."""
    long = prose(1, 40_000)
    texts = [(1, None), (None, "Some words without an id."), (2, ""), (3, " \n\t"), (4, long), (5, long), (5, long), (6, "1 2 3 !?"), (7, "é")]
    return spark.createDataFrame([(i, t, "en", None, None, 1, "x", "y", 2) for i, t in texts], ODD)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")
