import os

import pytest

from instalake import schemas
from instalake.session import build_session, configured
from instalake.sources.quarantine import Quarantine
from tests.awkward import make_edge_case_tables
from tests.support import LARGE_DATA_CONF, write_tables

# Tests run many small plans once each, so the optimising JIT compiler is not worth its overhead.
JAVA_OPTIONS = (
    "-XX:+UseParallelGC -Xms2g -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark():
    """Create a session in a time zone with daylight saving to expose unintended time zone conversions."""
    spark_conf = {
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": JAVA_OPTIONS,
    }
    session = build_session("instalake tests", "local[4]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(schemas.TABLES, ())
    )


@pytest.fixture
def as_if_huge(spark):
    with configured(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(params=["sample", "awkward"])
def any_dir(request):
    """Return the sample data directory, or the edge-case directory with the large-data code paths forced."""
    if request.param == "sample":
        return request.getfixturevalue("data_dir")
    request.getfixturevalue("as_if_huge")
    return request.getfixturevalue("awkward_dir")


@pytest.fixture
def quarantine(spark, tmp_path):
    return Quarantine(spark, f"{tmp_path}/quarantine")
