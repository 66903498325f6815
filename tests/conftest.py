"""Shared fixtures for the Spark session and source table directories."""

import os
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import Row, SparkSession

from parcelpace import session_builder
from parcelpace.catalog import QUERIES
from tests.depot import SourceDataBuilder
from tests.messy import generate_messy_sources


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    # Use a DST time zone far from the carrier's to catch any dependence on the session time zone.
    session = (
        session_builder("parcelpace tests")
        .master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small() -> str:
    """Path to a realistic dataset with 18,000 parcels."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large() -> str:
    """Path to a realistic dataset with 180,000 parcels, enough to evaluate model accuracy."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def messy(tmp_path_factory) -> str:
    """Path to a dataset with nulls, duplicates, orphaned foreign keys and boundary timestamps."""
    return generate_messy_sources(tmp_path_factory.mktemp("messy")).write()


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Path to a dataset in which all twelve tables are empty."""
    return SourceDataBuilder(tmp_path_factory.mktemp("empty")).write()


@pytest.fixture
def depot(tmp_path_factory) -> SourceDataBuilder:
    """An empty source data builder for a test to populate."""
    return SourceDataBuilder(tmp_path_factory.mktemp("depot"))


@pytest.fixture(scope="module")
def result_of(spark, request) -> Iterator[Callable[[str, str], list[Row]]]:
    """Yield a result lookup for tests parametrized by query ``name`` and ``tables`` fixture.

    A small query leaves most cores idle, so all of a module's queries are submitted up front.
    """

    def run_query(name: str, data_dir: str) -> list[Row]:
        return QUERIES[name](spark, data_dir).collect()

    cases = [
        (test.callspec.params["name"], test.callspec.params["tables"])
        for test in request.session.items
        if test.module is request.module and "result_of" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    futures = {
        (name, tables): pool.submit(run_query, name, request.getfixturevalue(tables))
        for name, tables in cases
    }
    yield lambda name, tables: futures[name, tables].result()
    pool.shutdown(cancel_futures=True)
