import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.java_gateway import ensure_callback_server_started

from linemill.session import build_session
from tests.awkward_tables import write_edge_case_tables
from tests.support import LARGE_SCALE_CONF, settings, write_tables

_CONCURRENT_QUERIES = 5


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*, 2]",
        {
            "spark.driver.memory": "6g",
            # Tests are too short to benefit from the optimising JIT compiler (C2).
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.leafNodeDefaultParallelism": "2",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # A time zone with DST and a half-hour offset exposes code that assumes UTC.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def as_if_huge(spark):
    """Force large-scale query plans on small tables: disable broadcasts and treat keys as hot."""
    with settings(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture(params=["small", "huge"])
def any_size(request):
    """Run a test with both small-scale and large-scale query plans."""
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")


@pytest.fixture(scope="session")
def folders(tmp_path_factory):
    """Dataset paths by name. ``huge`` is the edge-case data, for use with ``LARGE_SCALE_CONF``."""
    edge_case_dir = write_edge_case_tables(tmp_path_factory.mktemp("awkward"))
    return {
        "sample": str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"),
        "awkward": edge_case_dir,
        "huge": edge_case_dir,
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture
def data_dir(folders, tables):
    return folders[tables]


@pytest.fixture
def result(running_queries, query, tables):
    """The result of running a test's ``query`` on its ``tables``, as an Arrow table."""
    return running_queries[query, tables].result()


@pytest.fixture(scope="session", autouse=True)
def running_queries(request, spark, folders):
    """Compute every selected test's ``result`` in the background, to keep all cores busy."""
    default_session = spark.newSession()
    large_scale_session = spark.newSession()
    for setting in LARGE_SCALE_CONF.items():
        large_scale_session.conf.set(*setting)

    def run_query(query, tables):
        return query(
            large_scale_session if tables == "huge" else default_session,
            folders[tables],
        ).toArrow()

    # PySpark starts the callback server on the first foreachBatch, but that is not thread-safe.
    ensure_callback_server_started(spark.sparkContext._gateway)
    cases = dict.fromkeys(
        (test.callspec.params["query"], test.callspec.params["tables"])
        for test in filter(_uses_result_fixture, request.session.items)
    )
    pool = ThreadPoolExecutor(_CONCURRENT_QUERIES)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


def pytest_collection_modifyitems(items):
    """Order tests that use ``result`` last, so the others overlap with the background queries."""
    items.sort(key=_uses_result_fixture)


def _uses_result_fixture(test):
    return "result" in test.fixturenames
