"""Shared fixtures: one local Spark session for all tests, and the input table directories."""

import os
import sys
from concurrent.futures import ThreadPoolExecutor

import pytest

from spanlake.catalog import QUERIES
from spanlake.crosscheck import statement
from spanlake.operators.skew import HOT_KEY_ROWS
from spanlake.session import build_session
from spanlake.sources.tables import Lake
from tests.odd_tables import generate_edge_case_tables
from tests.support import records, run_sql, write_tables

_TEST_SETTINGS = {
    "spark.sql.shuffle.partitions": "4",
    "spark.driver.memory": "4g",
    "spark.ui.showConsoleProgress": "false",
    # Small inputs never run long enough for the optimising JIT compiler to pay off, and without its
    # native library Hadoop spawns a process for every file that it creates.
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC "
        + (
            "-Djdk.lang.Process.launchMechanism=VFORK"
            if sys.platform == "linux"
            else ""
        )
    ),
}

# The edge-case tables are read with settings that must not affect results: a time zone far from UTC,
# no automatic broadcast joins, and a very low hot-key threshold.
_EDGE_CASE_SETTINGS = {
    "spark.sql.session.timeZone": "Asia/Kathmandu",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    HOT_KEY_ROWS: "3",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("spanlake-tests", "local[*]", _TEST_SETTINGS)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    """Return an empty lake with no tables."""
    return Lake.at(spark, str(tmp_path / "lake"))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the sample table directory, or skip the test if TEST_DATA_DIR is not set."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder that holds sf0.01")
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def data_dirs(sample_dir, tmp_path_factory) -> dict[str, str]:
    """Return the directories of the `sample`, `odd` (edge-case) and `empty` input tables."""
    return {
        "sample": sample_dir,
        "odd": write_tables(
            tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="session")
def query_runs(request, spark, data_dirs):
    """Submit the named queries that the selected tests need and yield their futures.

    Small inputs leave most cores idle, so the queries run concurrently, each in its own session.
    """

    def run_query(query: str, tables: str, arguments: tuple) -> list[dict]:
        session = spark.newSession()
        for key, value in _EDGE_CASE_SETTINGS.items() if tables == "odd" else ():
            session.conf.set(key, value)
        return records(QUERIES[query](session, data_dirs[tables], *arguments))

    test_params = [
        item.callspec.params
        for item in request.session.items
        if "result" in item.fixturenames
    ]
    cases = dict.fromkeys(
        (params["query"], params["tables"], params.get("arguments", ()))
        for params in test_params
    )
    pool = ThreadPoolExecutor(min(os.cpu_count(), 6))
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def arguments() -> tuple:
    """Return the extra query arguments passed after the session and directory. Empty unless a test overrides it."""
    return ()


@pytest.fixture
def result(query_runs, query, tables, arguments) -> list[dict]:
    """Return the result rows of the test's `query` on its `tables`."""
    return query_runs[query, tables, arguments].result()


@pytest.fixture
def sql(data_dirs, tables):
    """Return a function that runs one of the library's DuckDB statements, by name, on the test's `tables`."""
    return lambda name: run_sql(data_dirs[tables], statement(name))
