"""Shared fixtures: the Spark session and the input directories."""

from __future__ import annotations

import os
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from tallyway import Network, build_session
from tallyway.jobs.database import build_traffic_database
from tallyway.sources.holidays import austrian_holidays
from tallyway.sources.schemas import SCHEMAS
from tests.hostile import write_edge_case_inputs
from tests.support import make_arrow_table


def pytest_addoption(parser):
    parser.addoption(
        "--scale", default="sf0.01", help="the subfolder of TEST_DATA_DIR to test on"
    )


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir(request) -> str:
    """Input directory with realistic sample data."""
    return str(Path(os.environ["TEST_DATA_DIR"], request.config.getoption("--scale")))


@pytest.fixture(scope="session")
def hostile_dir(tmp_path_factory) -> str:
    """Input directory with a small network of edge cases."""
    return write_edge_case_inputs(tmp_path_factory.mktemp("hostile"))


@pytest.fixture(scope="session", params=["sample_dir", "hostile_dir"])
def input_dir(request) -> str:
    """Input directory, parametrized over the sample and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def table(spark):
    """Factory that builds a DataFrame with the schema of the named input table."""
    return lambda name, rows=(): spark.createDataFrame(
        make_arrow_table(name, rows), SCHEMAS[name]
    )


@pytest.fixture(scope="session")
def austria(spark, tmp_path_factory) -> Network:
    """A network with Austrian public holidays, used only for its calendar."""
    return Network(
        spark,
        str(tmp_path_factory.mktemp("austria")),
        holiday_rules=austrian_holidays(spark),
    )


@pytest.fixture(scope="module")
def run_ahead(spark, request):
    """Yield a function that submits each `query` parameter of the module's selected tests and returns futures.

    On small inputs, planning dominates a query's run time, so running queries concurrently is much faster.
    """
    callspecs = [
        getattr(item, "callspec", None)
        for item in request.session.items
        if item.module is request.module
    ]
    queries = dict.fromkeys(
        spec.params["query"] for spec in callspecs if spec and "query" in spec.params
    )

    def run_query(query, input_dir: str):
        # The database's views are session-scoped, so use a new session to avoid name collisions.
        return query(
            spark.newSession() if query is build_traffic_database else spark, input_dir
        ).toArrow()

    def submit_queries(input_dir: str) -> dict[object, Future]:
        return {query: pool.submit(run_query, query, input_dir) for query in queries}

    with ThreadPoolExecutor(5) as pool:
        yield submit_queries
        pool.shutdown(cancel_futures=True)
