import os

import pytest

from fieldaudit.session import local_session


@pytest.fixture(scope="session")
def spark():
    return local_session("fieldaudit-tests", cores=8, shuffle_partitions=8)


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]
