import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[*]")
               .appName("collocate-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.driver.memory", "6g")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        # Tests run on one machine, so a fresh local folder stands in for shared storage.
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="collocate-ckpt-"))
    yield session
    session.stop()


@pytest.fixture()
def work_dir(spark):
    return tempfile.mkdtemp(prefix="collocate-test-")


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")
