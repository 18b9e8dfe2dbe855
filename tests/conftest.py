import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

_REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
_TESTS = os.path.dirname(os.path.abspath(__file__))
sys.path.insert(0, _REPO)
sys.path.insert(0, _TESTS)
# Python workers start from the session's environment: let them import the
# library and the made-up transports defined in the tests.
os.environ["PYTHONPATH"] = os.pathsep.join(
    [_REPO, _TESTS] + [p for p in os.environ.get("PYTHONPATH", "").split(os.pathsep) if p]
)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="fxtide-tests-")
    s = (
        SparkSession.builder.master("local[4]")
        .appName("fxtide-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.checkpoint.dir", scratch + "/checkpoints")
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    s.sparkContext.setCheckpointDir(scratch + "/checkpoints")
    yield s
    s.stop()


def _root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir() -> str:
    return f"{_root()}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return f"{_root()}/odd"


@pytest.fixture(params=["sf0.001", "odd"], scope="session")
def data_dir(request) -> str:
    return f"{_root()}/{request.param}"


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="fxtide-case-")
