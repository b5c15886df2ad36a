import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from grantbook import build_session
from tests.fleets import Fleet


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.buffer.pageSize": "1m",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.ui.retainedExecutions": "5",
            "spark.ui.retainedJobs": "20",
            "spark.ui.retainedStages": "20",
            "spark.ui.showConsoleProgress": "false",
            # Results must not depend on the time zone. This one has a DST gap in the middle of the test data.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Yield a function that sets a Spark config value until the end of the test."""
    with ExitStack() as cleanup:

        def set_conf(key, value):
            spark.conf.set(key, value)
            cleanup.callback(spark.conf.unset, key)

        yield set_conf


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def fleet(tmp_path) -> Fleet:
    return Fleet(tmp_path / "data")
