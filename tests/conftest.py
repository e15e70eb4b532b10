import os
import sys

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
TESTS = os.path.join(ROOT, "tests")
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)
# Python workers import the library and the stub queue by module name.
os.environ["PYTHONPATH"] = os.pathsep.join(
    [ROOT, TESTS] + [p for p in os.environ.get("PYTHONPATH", "").split(os.pathsep) if p])


def data_dir(sf: str = "sf0.01") -> str:
    """Folder of the tables at scale ``sf``, under ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from pyspark.sql import SparkSession

    checkpoints = tmp_path_factory.mktemp("checkpoints")
    session = (SparkSession.builder.master("local[8]")
               .appName("msgtally-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.checkpoint.dir", str(checkpoints))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(str(checkpoints))
    yield session
    session.stop()
