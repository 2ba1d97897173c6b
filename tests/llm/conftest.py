import pytest

#: Made-up documents: copies, near copies, shared passages, nulls, white space, repeated rows and ids.
PASSAGE = " ".join(f"shared{i}" for i in range(25))
LONG = " ".join(f"w{i % 997}x{i}" for i in range(30_000))
TEXTS = [
    (1, "one two three four five six", "a"),
    (2, "one two three four five six", "b"),
    (3, f"before {PASSAGE} after", "a"),
    (4, f"{PASSAGE}\nother words, {PASSAGE} end", None),
    (5, None, "a"),
    (6, "", "b"),
    (7, " \t\n ", "c"),
    (8, "single", "c"),
    (8, "single", "c"),
    (9, "same id, first text", "a"),
    (9, f"same id {PASSAGE}", "a"),
    (None, "no id at all", "b"),
    (10, LONG, "b"),
    (11, "The the THE | the\n| x | y\n\nÄ ö ß  two  spaces \x0b tab", "c"),
]


@pytest.fixture(scope="session")
def docs(spark):
    """The documents with further columns whose names the operators use themselves."""
    rows = [(i, t, s, len(t or ""), 1, "x", 2.0, [3]) for i, t, s in TEXTS]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars int, size int, key string, hash double, doc array<int>").repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.where("false")
