import os
import tempfile

import pytest

from tidemark.session import build_session


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ["TEST_DATA_DIR"]
    assert os.path.isdir(os.path.join(root, "sf0.01")), root
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", app_name="tidemark-tests", shuffle_partitions=8,
                            checkpoint_dir=tempfile.mkdtemp(prefix="tidemark-test-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return os.path.join(data_root, "odd")
