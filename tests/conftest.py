"""Shared fixtures for the Spark session and test data directories."""

import os
import uuid
from contextlib import ExitStack
from pathlib import Path

import pytest

from meterlake.session import build_session, setting
from tests.support import SKEW_JOIN_CONF


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a zone with a half-hour offset and DST: results must not depend on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample():
    """Return the path of a sample dataset with about 100 meters."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def mounted(spark, tmp_path):
    """Mount ``tmp_path`` at a ViewFS URI that only resolves through this session's Hadoop configuration."""
    mount_table = f"test{uuid.uuid4().hex}"
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./data", tmp_path.as_uri()
    )
    return f"viewfs://{mount_table}/data"


@pytest.fixture
def crowded(spark):
    with ExitStack() as stack:
        for key, value in SKEW_JOIN_CONF.items():
            stack.enter_context(setting(spark, key, value))
        yield


@pytest.fixture(params=["roomy", "crowded"])
def either_scale(request):
    """Run a test with the default settings and again with the skew join settings from :func:`crowded`."""
    if request.param == "crowded":
        request.getfixturevalue("crowded")
