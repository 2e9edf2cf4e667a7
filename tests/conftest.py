import os
from pathlib import Path

import pytest

from outlay import Lake
from outlay.session import get_local_session
from tests import odd_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.ui.retainedExecutions": "10",
        # One test simulates shuffle output loss far more often than it would occur on a real cluster.
        "spark.stage.maxConsecutiveAttempts": "100",
    }
    session = get_local_session(settings=settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def lake(spark):
    return Lake.scratch(spark)


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory):
    """Map each dataset name to a directory containing all the input tables."""
    samples_dir = Path(os.environ["TEST_DATA_DIR"])
    return {
        "sample": str(samples_dir / "sf0.001"),
        "larger": str(samples_dir / "sf0.01"),
        "odd": odd_tables.write(
            tmp_path_factory.mktemp("odd"), odd_tables.build_tables()
        ),
        "empty": odd_tables.write(tmp_path_factory.mktemp("empty"), {}),
    }
