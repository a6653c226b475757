from __future__ import annotations

import os
import tempfile
import time

import pytest

# Python renders collected timestamps in its own zone; pin it to UTC like the session.
os.environ["TZ"] = "UTC"
time.tzset()

from fleetflow.session import get_session


@pytest.fixture(scope="session")
def spark():
    conf = {"spark.ui.showConsoleProgress": "false"}
    session = get_session("local[4]", app_name="fleetflow-tests", shuffle_partitions=4, extra_conf=conf)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getConf().get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="fleetflow-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch(tmp_path) -> str:
    return str(tmp_path)
