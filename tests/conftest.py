import os

import pytest

from ridetally.session import build_session
from ridetally.sources.storage import SHARED_FOLDER_SETTING
from tests.awkward_data import make_edge_case_tables
from tests.support import write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A SparkSession in a time zone with DST. Results must not depend on the session time zone."""
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "4g",
    }
    session = build_session("local[*]", conf)
    if not session.conf.get(SHARED_FOLDER_SETTING, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Realistic tables of about 70,000 hourly rows."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Small tables covering a wide range of edge cases and data quality issues."""
    return write_inputs(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Empty versions of all five input tables."""
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def out_dir(tmp_path):
    """An output directory that does not exist yet."""
    return str(tmp_path / "out")


@pytest.fixture(scope="session", params=["sample_dir", "awkward_dir"])
def data_dir(request):
    """An input directory, parametrized over the sample and edge-case tables."""
    return request.getfixturevalue(request.param)
