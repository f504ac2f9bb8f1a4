import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from tallylake.session import get_session, settings
from tallylake.storage import materialize
from tests import made_up_data

# The test data is tiny, so JVM startup time matters more than throughput.
FAST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a non-UTC time zone with daylight saving, to expose time zone bugs."""
    folder = tmp_path_factory.mktemp("spark")
    session = get_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"{FAST_JVM_OPTIONS} -Dderby.system.home={folder}",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": f"{folder}/warehouse",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins to simulate tables that are too large to broadcast."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def dataset_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_data():
    return dataset_path("sf0.001")


@pytest.fixture(scope="session")
def sample_data():
    return dataset_path("sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    """Write an edge-case dataset with hot keys, nulls, duplicates and malformed records."""
    return made_up_data.write(
        tmp_path_factory.mktemp("awkward"), **made_up_data.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def ingestible_data(tmp_path_factory):
    """Write a dataset like ``awkward_data``, without the records that would fail a run."""
    tables = made_up_data.generate_edge_case_tables(faults=False)
    return made_up_data.write(tmp_path_factory.mktemp("ingestible"), **tables)


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return made_up_data.write(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def started_queries(request, spark):
    """Submit the queries for all of a module's tests that have ``query`` and ``folder`` parameters.

    Each query uses about one core on data this small, so they run concurrently. Automatic
    broadcast joins are disabled for ``awkward_data`` to exercise the salted joins.
    """
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def run_query(query, session, data_dir):
        return materialize(query(session, data_dir), "result")

    futures = {}
    pool = ThreadPoolExecutor(6)
    for item in request.session.items:
        if item.module is request.module and "result" in item.fixturenames:
            query, folder = (item.callspec.params[name] for name in ("query", "folder"))
            session = no_broadcast_session if folder == "awkward_data" else spark
            futures[item] = pool.submit(
                run_query, query, session, request.getfixturevalue(folder)
            )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(request, started_queries):
    """Return the result of running the test's ``query`` on its ``folder``."""
    return started_queries[request.node].result()


@pytest.fixture
def data_dir(request, folder):
    return request.getfixturevalue(folder)
