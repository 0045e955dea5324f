import os

import pytest

from starload.session import local_session


@pytest.fixture(scope="session")
def spark():
    assert "TEST_DATA_DIR" in os.environ, "set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1"
    return local_session(cores=8, app_name="starload-tests")
