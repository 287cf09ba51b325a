import pytest


@pytest.fixture(scope="session")
def texts() -> list[tuple]:
    """Documents made up for the tests: ids, texts and hosts, with nulls, ties, odd and long texts."""
    prose = "The quick brown fox jumps over the lazy dog and runs to the river with a friend of the hare. "
    return [
        (1, prose * 3, "a"), (2, prose * 3, "a"), (3, prose * 3 + "End of it.", "b"), (4, "", "b"), (5, None, None),
        (6, "  \n\t ", "b"), (7, "word", "c"), (8, "Grüße aus Köln, 你好 \U0001f600 é don't \x1f  x", "c"),
        (8, "Grüße aus Köln, 你好 \U0001f600 é don't \x1f  x", "c"), (None, "no id here at all", None),
        (10, "zzzz" * 3000 + " " * 50 + "tail  of   spaces \n\n end ", "a"), (11, "the river and the hare " * 900, "d"),
    ]


@pytest.fixture()
def docs(spark, texts):
    """The texts as a table with columns whose names the operators also use."""
    rows = [(i, t, h, "kept", 1.5) for i, t, h in texts]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, fingerprint string, score double")


@pytest.fixture()
def no_docs(docs):
    return docs.where("false")
