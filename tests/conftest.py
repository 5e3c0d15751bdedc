import os
import sys
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

from leavescreen.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    folder = str(tmp_path_factory.mktemp("checkpoints"))
    extra = {"spark.checkpoint.dir": folder}
    s = build_session("local[4]", app_name="leavescreen-tests", shuffle_partitions=2, extra=extra)
    s.sparkContext.setCheckpointDir(folder)
    s.sparkContext.setLogLevel("ERROR")
    return s


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])
