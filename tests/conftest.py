import os
import tempfile

import pytest

from canicula.session import local_session

TABLES = ["tmax_daily", "precip_daily", "tmax_wide", "cube_chunks", "cube_axes",
          "threshold_archive", "job_history", "run_configs"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        if not session.conf.get("spark.checkpoint.dir", None):
            session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="canicula-ckpt-"))
    if not session.conf.get("canicula.output.dir", None):
        session.conf.set("canicula.output.dir", tempfile.mkdtemp(prefix="canicula-out-"))
    yield session


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def duck_sf001(sf001):
    import duckdb
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{sf001}/{t}.parquet'")
    yield con
    con.close()
