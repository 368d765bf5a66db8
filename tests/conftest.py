import os
import tempfile

import pytest

from userpulse.session import build_session


def data_dir(scale: str) -> str:
    """Folder of the shared test tables at one scale (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", conf={"spark.sql.shuffle.partitions": "8",
                                              "spark.default.parallelism": "4"})
    if not (session.conf.get("spark.checkpoint.dir", None)
            or session.sparkContext.getCheckpointDir()):
        folder = tempfile.mkdtemp(prefix="userpulse-tests-")
        session.conf.set("spark.checkpoint.dir", folder)
        session.sparkContext.setCheckpointDir(folder)
    yield session


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="userpulse-run-")
