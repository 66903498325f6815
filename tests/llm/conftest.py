"""Shared tokenizer and edge-case document fixtures for the corpus tests."""

import pytest
from pyspark.sql import DataFrame

from parcelpace.llm.queries import BYTE_BPE_FILE, PIECE_MODEL_FILE
from parcelpace.llm.workers import tokenizer_path
from tests.llm.samples import EDGE_CASE_ROWS, documents


@pytest.fixture(scope="session")
def byte_bpe() -> str:
    return tokenizer_path(BYTE_BPE_FILE)


@pytest.fixture(scope="session")
def piece_model() -> str:
    return tokenizer_path(PIECE_MODEL_FILE)


@pytest.fixture(scope="session")
def odd_docs(spark) -> DataFrame:
    return documents(spark, EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def no_docs(spark) -> DataFrame:
    return documents(spark, [])
