import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from contrail.jobs.locations import Locations
from contrail.operators.skew import MIN_HOT_ROWS_SETTING
from contrail.session import build_session, get_local_settings
from contrail.sources.selection import SMALL_TABLE_ROWS, SMALL_TABLE_SETTING
from tests.odd_tables import write_edge_case_tables
from tests.rows import session_setting


@pytest.fixture(scope="session")
def spark():
    # A time zone with DST and a half-hour offset exposes any computation that is not done in UTC.
    settings = get_local_settings(8) | {
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.driver.memory": "4g",
    }
    session = build_session("local[8]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def finished_cases():
    return {}


@pytest.fixture
def side_by_side(request, spark, finished_cases):
    """Provide a runner that returns `check(session, name)` for a test parametrized by `name`.

    Query planning dominates run time on small data, so the first case runs all selected cases of
    the test concurrently, each in its own session. Streaming cases run serially, because PySpark's
    callback setup is not thread-safe.
    """

    def run_case(check):
        test_fn = request.function
        if test_fn not in finished_cases:
            cases = [item for item in request.session.items if item.function is test_fn]
            with ThreadPoolExecutor(5) as batch_pool, ThreadPoolExecutor(
                1
            ) as stream_pool:
                finished_cases[test_fn] = {
                    name: (
                        stream_pool if name.startswith("stream_") else batch_pool
                    ).submit(check, spark.newSession(), name)
                    for name in (case.callspec.params["name"] for case in cases)
                }
        return finished_cases[test_fn][request.node.callspec.params["name"]].result()

    return run_case


@pytest.fixture
def zones(tmp_path):
    return Locations.under(str(tmp_path))


@pytest.fixture
def hot_keys(spark):
    """Treat every frequent key as a hot key, regardless of its absolute row count."""
    with session_setting(spark, MIN_HOT_ROWS_SETTING, "1"):
        with session_setting(
            spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
        ):
            yield


@pytest.fixture(params=[SMALL_TABLE_ROWS, 0], ids=["named", "joined"])
def either_plan(request, spark):
    """Run a test twice: with snapshot IDs inlined, and with the join plans for large selections."""
    with session_setting(spark, SMALL_TABLE_SETTING, str(request.param)):
        yield
