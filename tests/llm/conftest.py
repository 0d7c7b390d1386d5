"""Shared tables of documents: stored ones, odd ones and none at all."""

from __future__ import annotations

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up rows: null, empty, blank, one very long, repeated, and a null id."""
    long = " ".join(f"word{i % 977}x{i % 31}" for i in range(60_000))
    texts = [None, "", " \n\t ", "one", "two words", long, "same text here now", "same text here now"]
    rows = [(i, t, "en", None if i % 3 == 0 else f"s{i % 2}", 0) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[-1], (None, "no id at all", None, "s1", None)], DOCUMENTS)


@pytest.fixture(scope="session")
def empty_docs(spark):
    return spark.createDataFrame([], DOCUMENTS)


@pytest.fixture(scope="session")
def docs(spark, small_dir):
    return spark.read.parquet(f"{small_dir}/documents.parquet").cache()
