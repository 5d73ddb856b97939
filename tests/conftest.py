import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from ledgerflow.session import build_session

    s = build_session(
        "ledgerflow-tests",
        master="local[8]",
        **{"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "8g"},
    )
    s.sparkContext.setLogLevel("ERROR")
    from ledgerflow.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(s, tempfile.mkdtemp(prefix="ledgerflow-ckpt-"))
    yield s


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(os.path.dirname(data_root().rstrip("/")), "odd") if not os.path.isdir(
        os.path.join(data_root(), "odd")) else os.path.join(data_root(), "odd")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="ledgerflow-test-")
