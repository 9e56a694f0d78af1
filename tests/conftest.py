import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(__file__))

from larder.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", conf={"spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="larder-test-"))
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch(spark):
    from larder.sources.storage import shared_work_dir
    return shared_work_dir(spark, "test")
