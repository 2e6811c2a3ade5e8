import os
import tempfile

import pytest

from shelfwise.session import create_session


@pytest.fixture(scope="session")
def spark():
    session = create_session(
        master="local[*]",
        app_name="shelfwise-tests",
        shuffle_partitions=8,
        checkpoint_dir=tempfile.mkdtemp(prefix="run-"),
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def test_data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(test_data_root):
    return os.path.join(test_data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(test_data_root):
    """Small tables with NULLs, repeated rows and repeated keys."""
    return os.path.join(test_data_root, "odd")
