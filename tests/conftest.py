import os

import pytest

from tallyard.runtime import BROADCAST_SETTING
from tallyard.session import build_session
from tests.rough_tables import write_edge_case_tables
from tests.support import settings


@pytest.fixture(scope="session")
def spark():
    test_conf = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    session = build_session("local[*]", test_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def rough_dir(data_dir, tmp_path_factory):
    """Return a directory of sample tables with extra nulls, duplicates and hand-written edge cases."""
    output_dir = tmp_path_factory.mktemp("rough")
    write_edge_case_tables(data_dir, output_dir)
    return str(output_dir)


@pytest.fixture
def no_broadcast(spark):
    """Force operators onto the code path used when no input is small enough to broadcast."""
    with settings(spark, {BROADCAST_SETTING: "0"}):
        yield


@pytest.fixture(params=["broadcast", "partitioned"])
def either_way(request):
    if request.param == "partitioned":
        request.getfixturevalue("no_broadcast")
