from __future__ import annotations

import tempfile

import pytest

from secmaster.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="llm-tests", conf={
        "spark.sql.shuffle.partitions": "4", "spark.checkpoint.dir": tempfile.mkdtemp(prefix="run-")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
