import os

import pytest

from reelstats.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="reelstats-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    """The dirty copy of the tables (nulls, repeated rows and keys) beside sf0.01."""
    return os.path.join(data_root, "odd")
