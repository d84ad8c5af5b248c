import os
import tempfile

import pytest

from edupulse.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("edupulse-tests", master="local[4]",
                            conf={"spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="edupulse-tests-"))
    yield session


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture()
def tables(spark, tmp_path):
    """Writes small hand-made tables into a folder laid out like the landed tables."""
    def make(**frames):
        for name, (rows, schema) in frames.items():
            spark.createDataFrame(rows, schema).coalesce(1).write.parquet(
                str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)
    return make
