import os
from pathlib import Path

import pytest

from signalmill.session import build_session, settings
from tests.rough_tables import write_dirty_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a SparkSession whose time zone has DST and a half-hour offset, to expose time zone dependencies."""
    base_dir = tmp_path_factory.mktemp("spark")
    overrides = {
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.driver.memory": "4g",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("signalmill-tests", "local[*,2]", overrides)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def rough_dir(tmp_path_factory):
    return write_dirty_tables(tmp_path_factory.mktemp("rough"))


@pytest.fixture(params=["data_dir", "rough_dir"])
def tables(request):
    """Parametrize a test over the sample and dirty table directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def many_blocks(spark):
    """Disable AQE partition coalescing so that small shuffles span multiple partitions, like large ones."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield
