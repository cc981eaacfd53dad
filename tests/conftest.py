import os
import tempfile

import pytest

from supplycast.session import build_session, ensure_shared_dir


def data_dir(scale: str) -> str:
    """Folder of the test tables at one scale (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", app_name="supplycast-tests", shuffle_partitions=8)
    ensure_shared_dir(session, tempfile.mkdtemp(prefix="supplycast-tests-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def small_dir():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def mid_dir():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    return data_dir("odd")
