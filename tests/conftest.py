from concurrent.futures import ThreadPoolExecutor

import pytest

from bookchit.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.support import LARGE_DATA_SETTINGS, new_session_with_settings, write_tables


@pytest.fixture(scope="session")
def spark():
    # This time zone has a DST gap within the test data's date range, which exposes time-zone-dependent results.
    session = build_session(
        "local[*]", {"spark.sql.session.timeZone": "America/Santiago"}
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def cluster_like(spark):
    """Return a session that forces large-data code paths on small inputs: shuffle joins and multiple partitions."""
    return new_session_with_settings(spark, LARGE_DATA_SETTINGS)


@pytest.fixture(scope="session")
def awkward_rows():
    return generate_edge_case_tables(seed=1)


@pytest.fixture(scope="session")
def awkward_dir(spark, awkward_rows, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward_rows)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def started_cases():
    pool = ThreadPoolExecutor(max_workers=4)
    yield pool, {}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def side_by_side(request, started_cases):
    """Run a check concurrently for all selected cases of a parametrized test and return the current case's result.

    On tables this small, Spark planning and scheduling dominate the runtime, so several jobs can run in parallel.
    """
    pool, futures = started_cases
    test_key = request.node.parent, request.node.originalname

    def run(check):
        for item in request.session.items:
            if (item.parent, item.originalname) == test_key and item not in futures:
                futures[item] = pool.submit(check, **item.callspec.params)
        return futures[request.node].result()

    return run
