import os
import tempfile

import pytest

from chargewise.session import build_session


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    extra = {"spark.sql.shuffle.partitions": "8", "spark.checkpoint.dir": tempfile.mkdtemp(prefix="chargewise-ckpt-")}
    session = build_session("local[*]", "chargewise-tests", extra)
    session.sparkContext.setLogLevel("ERROR")
    yield session
