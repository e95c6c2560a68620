import os
from pathlib import Path

import pytest

from firmwatch.operators.skew import BROADCAST_BYTES_CONF, ROWS_PER_SALT_CONF
from firmwatch.session import build_session
from tests.support import PipelineEnv


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def strained(spark):
    """Return a session that forces large-data code paths: no broadcast joins, and a four-row key counts as skewed."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set(BROADCAST_BYTES_CONF, "0")
    session.conf.set(ROWS_PER_SALT_CONF, "3")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def site(spark, tmp_path) -> PipelineEnv:
    return PipelineEnv(spark, tmp_path)
