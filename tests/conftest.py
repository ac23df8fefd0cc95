import os
import uuid
from pathlib import Path

import pytest

from tests.building import SMALL_DIMENSIONS, write_tables
from tests.odd_tables import odd_tables
from tillbook.operators.crowding import SKEW_THRESHOLD_CONF
from tillbook.session import build_session
from tillbook.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_dir = tmp_path_factory.mktemp("spark")
    conf = {
        "spark.checkpoint.dir": str(spark_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(spark_dir / "warehouse"),
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained(spark):
    """Return a session that exercises large-table code paths on small data, in a time zone with daylight saving.

    Automatic broadcast joins and AQE partition coalescing are disabled, and the skew threshold is five rows per key.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    session.conf.set(SKEW_THRESHOLD_CONF, "5")
    return session


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory containing the sample tables at three scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), odd_tables())


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), {table: [] for table in odd_tables()}
    )


@pytest.fixture
def root(tmp_path) -> Path:
    """Return the test warehouse's root directory. Its name contains a space to exercise path and URI handling."""
    return tmp_path / "the warehouse"


@pytest.fixture
def reopen(spark, root):
    """Return a factory that opens the test warehouse as if from a new session with no persistent catalog."""
    return lambda: Warehouse(
        spark, str(root), f"test_{uuid.uuid4().hex}", retry_seconds=0
    )


@pytest.fixture
def warehouse(root, reopen) -> Warehouse:
    """Return a warehouse seeded with only ``SMALL_DIMENSIONS``."""
    write_tables(root, SMALL_DIMENSIONS)
    return reopen()
