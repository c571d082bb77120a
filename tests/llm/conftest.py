import pytest

# Made-up texts: nulls, no words, copies that differ in case, special tokens, odd white space, one long word.
TEXTS = [
    None, "", " ", "\n\n \t", "The cat sat on the mat and looked at the moon.", "THE CAT sat on the mat and looked at the moon.",
    "été\n\nsecond line  with   gaps\r\n<|endoftext|>end", "ab" * 4000, "Ünï cödé 中文字 🙂 123's",
    "word " * 3000, "The cat sat on the mat and looked at the moon.", "x　y\x85z", "12 34 !?",
]


@pytest.fixture(scope="session")
def texts():
    return dict(enumerate(TEXTS))


@pytest.fixture(scope="session")
def documents(spark, texts):
    # Columns that the operators use as names of their own, too.
    rows = [(i, t, "en", 1, 0.5, "x") for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n long, score double, node string")


@pytest.fixture(scope="session")
def no_documents(documents):
    return documents.limit(0)
