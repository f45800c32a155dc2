import os
import tempfile

import pytest

os.environ.setdefault("TZ", "UTC")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir():
    return data_root()


@pytest.fixture(scope="session")
def spark():
    from loadcurve.session import build_session
    work = tempfile.mkdtemp(prefix="loadcurve-tests-")
    session = build_session("local[4]", app_name="loadcurve-tests", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": work})
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(work)
    yield session
    session.stop()
