import os

import pytest

from repotide.session import build_session
from tests.support import get_executed_plan


@pytest.fixture(scope="session")
def checkpoints(tmp_path_factory):
    return tmp_path_factory.mktemp("checkpoints")


@pytest.fixture(scope="session")
def spark(checkpoints, tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.log.level": "ERROR",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(checkpoints),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Results must not depend on the time zone, so use a large, fractional offset with DST.
            "spark.sql.session.timeZone": "Pacific/Chatham",
        }
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def written_plans(spark, monkeypatch):
    """Capture the physical plan of every DataFrame written during a test."""
    plans, df_class = [], type(spark.range(0))
    original_write = df_class.write.fget

    def capture_write(df):
        plans.append(get_executed_plan(df))
        return original_write(df)

    monkeypatch.setattr(df_class, "write", property(capture_write))
    return plans
