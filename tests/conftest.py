import pytest
from pyspark.sql import SparkSession

from tests import odd_tables
from tests.support import sample_dir, write_tables
from toolscape.limits import MAX_TASK_ROWS_KEY, SMALL_TABLE_BYTES_KEY
from toolscape.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def distributed(spark) -> SparkSession:
    """Return a session that forces distributed plans on tiny tables and uses a time zone far from UTC."""
    session = spark.newSession()
    settings = {
        SMALL_TABLE_BYTES_KEY: -1,
        MAX_TASK_ROWS_KEY: 5,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(scope="session")
def cramped(spark) -> SparkSession:
    """Return a session whose broadcast threshold allows only a few dozen rows."""
    session = spark.newSession()
    session.conf.set(SMALL_TABLE_BYTES_KEY, 4000)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


@pytest.fixture(params=["spark", "distributed"])
def either(request) -> SparkSession:
    """Parametrize over both sessions to cover operators that have a direct and a distributed plan."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_tables.everything())


@pytest.fixture(params=["sf0.001", "sf0.01", "odd"])
def data_dir(request, odd_dir) -> str:
    """Parametrize over the sample tables at two scale factors and the edge-case tables."""
    return odd_dir if request.param == "odd" else sample_dir(request.param)
