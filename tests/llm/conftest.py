import random

import pytest

WORDS = "river stone bridge lantern winter market silver garden window thunder basket mirror".split()


def some_prose(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n_words))


@pytest.fixture(scope="session")
def prose():
    """A function of a seed and a number of words that makes up text."""
    return some_prose


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up documents: nulls in every column, empty, blank and very long texts,
    copies, a near copy, repeated rows, and extra columns with common names."""
    base = some_prose(1, 300)
    rows = [
        (1, base, "en", "a", 5), (2, base, "en", "a", None), (3, base + " one more", None, None, 1),
        (4, None, "en", "b", 0), (5, "", None, "b", 0), (6, " \n\t ", "en", None, 3), (7, "éß漢", "de", "c", 3),
        (8, some_prose(2, 60_000), "en", "a", 9), (9, "x" * 30_000, "en", "a", 9), (10, "12 34 !!", "en", "a", 8),
        (11, some_prose(3, 90) + " " + base[:700], "en", "a", 2), (11, some_prose(3, 90) + " " + base[:700], "en", "a", 2),
        (None, base, "en", "a", 1), (None, None, None, None, None), (12, "word", "fr", "c", 4),
        (13, "word", "fr", "c", 4),
    ]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame(rows, schema)
    extra = {name: docs["doc_id"] % 2 for name in ("id", "n", "count", "key", "start", "node", "copies", "size")}
    return docs.withColumns(extra).checkpoint()


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.limit(0)
