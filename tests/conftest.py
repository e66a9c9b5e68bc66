import os
import tempfile

import pytest

from basketlens.config import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="basketlens-test-")
    session = build_session("local[4]", "basketlens-tests", shuffle_partitions=8,
                            extra={"spark.basketlens.workDir": work})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")
