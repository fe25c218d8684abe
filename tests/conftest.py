import os
import tempfile

import pytest

from reelsense.session import build_session


def data_root() -> str:
    # The folder holding sf0.001, sf0.01, sf0.1 and odd; required, no default.
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    # Tests run without a cluster, so they name their own checkpoint folder.
    session = build_session("local[*]", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": tempfile.mkdtemp(prefix="reelsense-ckpt-")})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def root() -> str:
    return data_root()


@pytest.fixture()
def tmp_out(tmp_path) -> str:
    return str(tmp_path)
