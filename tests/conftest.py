import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(DATA_ROOT, scale)


@pytest.fixture(scope="session")
def spark():
    from quarry.session import build_session

    scratch = tempfile.mkdtemp(prefix="quarry-test-")
    session = build_session(
        master="local[4]",
        app_name="quarry-tests",
        shuffle_partitions=8,
        conf={
            "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
            "spark.driver.memory": "4g",
            "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def tmp_out():
    return tempfile.mkdtemp(prefix="quarry-out-")
