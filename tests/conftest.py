import os

import duckdb
import pytest

from aerobook.schema import SPECS
from aerobook.session import build_session


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("local[4]", "aerobook-tests", shuffle_partitions=4,
                            extra={"spark.driver.memory": "4g",
                                   "spark.eventLog.enabled": "true", "spark.eventLog.rolling.enabled": "false",
                                   "spark.eventLog.compress": "false", "spark.eventLog.buffer.kb": "1k",
                                   "spark.eventLog.dir": f"file://{tmp_path_factory.mktemp('events')}",
                                   "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse"))})
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def sf01():
    return data_dir("sf0.01")


def duck_over(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SPECS:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck01(sf01):
    return duck_over(sf01)
