import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))
sys.path.insert(0, str(Path(__file__).resolve().parent))



def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from rectiflow.session import build_session

    session = build_session(app_name="rectiflow-tests", master="local[4]",
                            conf={"spark.sql.shuffle.partitions": "8",
                                  "spark.driver.memory": "8g"})
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="rectiflow-tests-")
        session.sparkContext.setCheckpointDir(folder)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_dir()}/sf0.01"


@pytest.fixture(scope="session")
def sf0001() -> str:
    return f"{data_dir()}/sf0.001"


@pytest.fixture(scope="session")
def odd() -> str:
    return f"{data_dir()}/odd"
