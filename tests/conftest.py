import os
from pathlib import Path

import pytest

from lapsewise.session import create_session, session_setting
from tests.odd_tables import write_edge_case_tables
from tests.skewed_tables import write_skewed_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A session in a time zone with DST gaps at midnight, to expose time zone dependencies."""
    session = create_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Havana",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def shop_dir():
    """The directory of generated shop tables at the smallest scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """A directory of small edge-case tables with ties, boundary values, nulls and duplicates."""
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def skewed_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("skewed")
    write_skewed_tables(spark, data_dir)
    return str(data_dir)


@pytest.fixture
def nothing_is_small(spark):
    """Disable automatic broadcast joins and partition coalescing to mimic large-cluster plans."""
    with (
        session_setting(spark, "spark.sql.files.minPartitionNum", "8"),
        session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        session_setting(
            spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
        ),
    ):
        yield
