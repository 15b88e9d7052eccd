import os

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def make_docs(spark):
    """Build a documents table from ``(doc_id, text)`` or longer tuples; missing values are null."""

    def build(rows):
        padded = [(*row, *[None] * (5 - len(row))) for row in rows]
        return spark.createDataFrame(padded, DOCUMENTS)

    return build


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]
