"""Edge-case and empty document fixtures shared by the corpus operator tests."""

from __future__ import annotations

import pytest
from hypothesis import settings
from pyspark.sql import DataFrame

from marketloom.session import checkpoint
from tests.llm.corpus import documents, make_edge_case_documents

settings.register_profile("repeatable", database=None, deadline=None, derandomize=True)
settings.load_profile("repeatable")


@pytest.fixture(scope="session")
def odd_docs(spark) -> DataFrame:
    return checkpoint(documents(spark, make_edge_case_documents()).coalesce(3))


@pytest.fixture(scope="session")
def no_docs(odd_docs) -> DataFrame:
    return checkpoint(odd_docs.filter("doc_id = 12345"))
