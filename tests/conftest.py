import os

import pytest

from triset.session import local_session


@pytest.fixture(scope="session")
def spark():
    # the folder holding sf0.001, sf0.01 and sf0.1 must be given explicitly
    os.environ["TEST_DATA_DIR"]
    return local_session(4, shuffle_partitions=8)


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)
