import os

import pytest

from vaultline.session import local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    ck = str(tmp_path_factory.mktemp("checkpoint"))
    s = local_session(cores=4, shuffle_partitions=4, app="vaultline-tests", checkpoint_dir=ck)
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_root():
    """Folder holding sf0.001, sf0.01 and sf0.1 (required environment setting)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")
