import os
from pathlib import Path

import pytest

from tests.builders import FileStreamSource
from tests.datasets import make_edge_case_tables, write_tables
from tillroll.session import build_session


@pytest.fixture(scope="session")
def spark():
    """Provide a SparkSession in a non-UTC time zone with DST. Results must not depend on the zone.

    Failed tasks are retried, as on a cluster.
    """
    spark_conf = {
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.shuffle.partitions": "3",
        # Test jobs are too short to benefit from the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.driver.memory": "3g",
    }
    session = build_session("local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def shop_dir() -> str:
    """Return the path to a dataset with three months of payments for a small shop."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_shop_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def awkward() -> dict[str, list[dict]]:
    return make_edge_case_tables()


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, awkward) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def staged_folders(tmp_path, monkeypatch):
    """Isolate staging from other sessions and return a function that lists the staged directories."""
    monkeypatch.setattr("tillroll.session.shared_folder", lambda spark: str(tmp_path))
    return lambda: set(tmp_path.glob("stage-*"))


@pytest.fixture
def topic(spark, tmp_path) -> FileStreamSource:
    return FileStreamSource(spark, tmp_path / "topic")
