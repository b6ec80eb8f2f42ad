import os
from itertools import count

import pytest

from drivelake.llm.queries import vocabulary as named


@pytest.fixture(scope="session")
def vocabulary() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of vocabularies")
    return named()


@pytest.fixture
def documents(spark):
    """Makes a documents table from texts, with ids from 0 and an extra column named like a result."""
    def make(texts, ids=None, **columns):
        ids = ids or count()
        sources = columns.get("source", [None] * len(texts))
        rows = [(i, t, "en", s, "extra") for i, t, s in zip(ids, texts, sources)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, kept string")
    return make
