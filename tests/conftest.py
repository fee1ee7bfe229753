import os
import tempfile

import pytest

from pulcro.session import local_session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    s = local_session(cores=8, shuffle_partitions=8, app="pulcro-tests")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="pulcro-test-ckpt-"))
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session", params=["odd", "sf0.001"])
def base(request, data_dir):
    """The small copy with nulls and repeats, and the smallest scale."""
    return os.path.join(data_dir, request.param)
