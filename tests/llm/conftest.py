"""Helpers of the corpus operator tests: small tables of documents built by each test."""

from __future__ import annotations

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def documents(spark):
    """A function from texts, or (text, source) pairs, to a documents table with ids from 0."""

    def build(texts, ids=None):
        pairs = [t if isinstance(t, tuple) else (t, "web") for t in texts]
        return spark.createDataFrame(
            [(i, t, "en", s, None if t is None else len(t)) for i, (t, s) in zip(ids or range(len(pairs)), pairs)],
            DOCUMENTS).repartition(3)

    return build
