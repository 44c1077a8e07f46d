import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from storeledger.session import build_session
    warehouse = tmp_path_factory.mktemp("warehouse")
    extra = {"spark.sql.shuffle.partitions": "8", "spark.ui.enabled": "false",
             "spark.sql.warehouse.dir": str(warehouse)}
    session = build_session("local[*]", app_name="storeledger-tests", extra=extra)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session
