import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from starload.session import local_session
from starload.sources.folders import Folder
from tests.support import LARGE_DATA_CONF, create_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    conf = {
        "spark.driver.memory": "6g",
        # Disable the optimising JIT compiler: it is not worth the overhead for thousands of tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = local_session(os.cpu_count(), conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def large_spark(spark: SparkSession) -> SparkSession:
    """Return a session that uses the query plans for large, skewed data even on small inputs."""
    return create_session(spark, LARGE_DATA_CONF)


@pytest.fixture(
    params=["spark", "large_spark"], ids=["small-data-plans", "large-data-plans"]
)
def any_spark(request: pytest.FixtureRequest) -> SparkSession:
    return request.getfixturevalue(request.param)


def _input_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def small_data() -> str:
    return _input_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return _input_folder("sf0.01")


@pytest.fixture
def folder(spark: SparkSession, tmp_path: Path) -> Folder:
    return Folder(spark, str(tmp_path / "tables"))
