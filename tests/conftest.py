import pytest

from brinkwatch.session import BROADCAST_BYTES_KEY, TASK_ROWS_KEY, build_session
from tests.support import configured


@pytest.fixture(scope="session")
def spark():
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", config)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_large(spark):
    """Force the large-data code paths on small inputs: no broadcast joins, hot keys and many partitions."""
    overrides = {
        BROADCAST_BYTES_KEY: "0",
        TASK_ROWS_KEY: "40",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(spark, overrides):
        yield


@pytest.fixture(params=["small", "large"])
def any_size(request):
    """Run a test on both the small-data and the large-data code paths."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")
