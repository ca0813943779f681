"""The corpus operators' tests use the session and tables of the whole suite."""

import pytest

from tests.conftest import data_root, spark

DOCS = "doc_id long, text string, lang string, source string, n_chars long, component_id string"


@pytest.fixture
def odd_docs(spark):
    """Made-up documents: null, empty, blank, one-word, repeated and very long texts, with a column whose name clashes."""
    base = "the quick brown fox jumps over the lazy dog while seven wizards mix a potion of green leaves and old salt today"
    texts = [None, "", " \n\t ", "word", base, base, base.upper(), "long " * 60_000, "x" * 200_000, "naïve café 東京 \x00 ok"]
    rows = [(i, t, "en" if i % 2 else None, "a" if i % 3 else None, 0, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[4]], DOCS)


@pytest.fixture
def no_docs(spark):
    return spark.createDataFrame([], DOCS)
