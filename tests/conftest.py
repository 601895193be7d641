import os
import tempfile

import pytest

from fleetpulse.session import build_session


@pytest.fixture(scope="session")
def spark():
    spark = build_session("local[*]", shuffle_partitions=8)
    spark.sparkContext.setLogLevel("ERROR")
    yield spark


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="fleetpulse-case-")
