"""The Spark session that all tests share."""

from __future__ import annotations

import tempfile

import pytest

from chillcast.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="chillcast-tests", shuffle_partitions=8,
                            extra={"spark.ui.showConsoleProgress": "false",
                                   "spark.driver.memory": "6g"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="chillcast-test-ckpt-"))
    yield session
