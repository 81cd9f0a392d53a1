import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from retailbooks.session import configure


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def spark():
    # Tests give the session its own shared folder, as a cluster's settings would.
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    s = (configure(SparkSession.builder.master("local[8]"))
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.ui.enabled", "false")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.checkpoint.dir", work)
         .config("spark.sql.warehouse.dir", work + "/warehouse")
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    s.sparkContext.setCheckpointDir(work)
    yield s
