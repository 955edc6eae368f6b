import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward import write_edge_case_copy
from towerline import scratch
from towerline.operators.groups import MAX_GROUP_ROWS_SETTING
from towerline.session import build_session
from towerline.sinks.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    spark_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": f"-XX:+UseParallelGC -Dderby.system.home={spark_dir}",
        # Lets planning and tasks share compiled code, which matters for many small queries.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.warehouse.dir": str(spark_dir),
        # Unusual UTC offsets and DST expose any result that depends on the session time zone.
        "spark.sql.session.timeZone": "Australia/Lord_Howe",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small() -> str:
    """Path to the smallest sample dataset, which covers all feeds."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward(medium, tmp_path_factory) -> str:
    """Path to a copy of the medium sample with duplicates, nulls and edge-case values added."""
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_copy(Path(medium), data_dir)
    return str(data_dir)


@pytest.fixture
def warehouse(tmp_path) -> Warehouse:
    return Warehouse(str(tmp_path / "warehouse"))


@pytest.fixture
def hot_above(spark) -> Iterator[Callable[[int], None]]:
    """Yield a setter for the hot-key threshold, so small inputs can exercise skew handling."""
    yield lambda max_rows: spark.conf.set(MAX_GROUP_ROWS_SETTING, str(max_rows))
    spark.conf.unset(MAX_GROUP_ROWS_SETTING)


@pytest.fixture
def no_broadcasts(monkeypatch) -> None:
    """Treat every lookup table as too large to broadcast."""
    monkeypatch.setattr(scratch, "BROADCAST_BYTES", 0)
