import os

import pytest

from viewpulse.session import local_session


def data_root() -> str:
    """Folder holding the sample tables at several scales (sf0.001, sf0.01, sf0.1)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    shared = str(tmp_path_factory.mktemp("shared"))
    yield local_session(app="viewpulse-tests", cores="*", shuffle_partitions=8, checkpoint_dir=shared)


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")
