"""Fixtures for the corpus operators."""

import pytest
from pyspark.sql import functions as F

from tests.llm import corpus


@pytest.fixture(scope="session")
def odd_docs(table):
    """Return the edge-case documents plus extra columns covering name conflicts, special characters and a map type."""
    extra = {name: F.lit("extra") for name in corpus.CONFLICTING_COLUMNS} | {
        "a.b c": F.create_map(F.lit(1), F.lit(2))
    }
    return table(corpus.edge_case_rows(), corpus.DOCUMENT_SCHEMA).withColumns(extra)


@pytest.fixture(scope="session")
def no_docs(table):
    return table([], corpus.DOCUMENT_SCHEMA)


@pytest.fixture(scope="session")
def numbered(table):
    """Return a factory that builds a DataFrame of documents, using each text's index as its doc_id."""
    return lambda texts: table(list(enumerate(texts)), corpus.TEXT_SCHEMA)
