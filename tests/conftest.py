import os
import tempfile

import pytest

from barsmith.session import build_session


@pytest.fixture(scope="session")
def spark():
    spark = build_session("local[4]", 4, app_name="barsmith-tests", extra={"spark.sql.maxMetadataStringLength": "1000"})
    if not spark.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="barsmith-tests-")
        spark.conf.set("spark.checkpoint.dir", folder)
        spark.sparkContext.setCheckpointDir(folder)
    yield spark


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir):
    return f"{data_dir}/sf0.01"
