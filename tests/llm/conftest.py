"""Helpers for tests of the corpus operators."""

from __future__ import annotations

import pytest

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long, component_id string, ids string"


@pytest.fixture()
def documents(spark):
    """Build documents from texts, with extra columns whose names clash with those of results."""
    def build(texts: dict[int, str | None]):
        rows = [(i, text, "en", None, None if text is None else len(text), "x", "y") for i, text in texts.items()]
        return spark.createDataFrame(rows, DOCUMENT)

    return build
