import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names the folder with the public tokenizers")
    return folder


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents with missing values, repeated rows and ids, and columns named like results."""
    long_text = "every good document has something new to say about " + " ".join(f"topic{i}" for i in range(3000))
    rows = [
        (1, "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda", "a.example", 1.0),
        (2, "alpha  beta\tgamma delta epsilon\nzeta eta theta iota kappa lambda", "a.example", None),
        (3, None, "a.example", 2.0),
        (4, "", None, None),
        (None, "only here once and without any id at all, which is odd enough", "b.example", 3.0),
        (5, long_text, "b.example", 1.0),
        (5, long_text, "b.example", 1.0),
        (6, long_text + " end", "b.example", 1.0),
        (6, "another text under an id that is already taken by a longer one", "b.example", 1.0),
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, kept double")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
