import re

import pytest

WORD = re.compile("[^\\x20\\x09-\\x0D]+")


@pytest.fixture
def rows(spark):
    """Builds a documents-like table of (doc_id, text) rows."""
    def build(texts, ids=None):
        ids = range(len(texts)) if ids is None else ids
        return spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string")
    return build
