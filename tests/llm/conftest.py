"""Small document tables that the tests of the corpus operators build."""

from __future__ import annotations

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture()
def documents(spark):
    """Makes documents of texts, numbered from 0, with a clashing extra column."""

    def make(texts, sources=("a",)):
        rows = [(i, t, None, sources[i % len(sources)], None) for i, t in enumerate(texts)]
        df = spark.createDataFrame(rows, DOCUMENTS)
        return df.selectExpr("*", "'x' as size", "'y' as key", "'z' as n", "1 as shard")

    return make
