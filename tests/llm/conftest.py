"""Rows that the corpus tests share. All texts are made up for the tests."""

from __future__ import annotations

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score double, size int"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (doc_id, text) pairs, with extra columns whose names clash with results."""
    def make(rows, source="s"):
        return spark.createDataFrame([(i, t, "en", source, len(t or ""), 0.5, 3) for i, t in rows], DOCS)
    return make


@pytest.fixture(scope="session")
def odd_rows():
    """Null and empty texts, a null id, a repeated row, only white space and one very long text."""
    long_text = " ".join(f"w{i % 5003}" for i in range(400_000))
    return [(1, None), (2, ""), (3, " \t\n"), (None, "no id here"), (4, "same row"), (4, "same row"), (5, long_text)]
