import os
import tempfile

import pytest

from footfall.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="footfall-tests-")
    session = build_session(
        "local[4]", 4, "footfall-tests",
        extra={"spark.sql.warehouse.dir": f"{scratch}/warehouse",
               "spark.checkpoint.dir": f"{scratch}/checkpoints",
               "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(data_root(), "sf0.01")
