import os
from pathlib import Path

import pytest

import clinlake
from clinlake.session import build_session, temporary_settings
from clinlake.sources.lakehouse import Lakehouse
from tests.compare import CLUSTER_SETTINGS
from tests.made_up import DirtyTableGenerator, write_exports


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a non-UTC Spark session, since results must not depend on the session time zone."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.leafNodeDefaultParallelism": "2",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.executorEnv.PYTHONPATH": str(Path(clinlake.__file__).parents[1]),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def dirty_tables() -> dict[str, list[dict]]:
    return DirtyTableGenerator(seed=1).tables()


@pytest.fixture(scope="session")
def dirty_dir(tmp_path_factory, dirty_tables) -> Path:
    return write_exports(tmp_path_factory.mktemp("dirty"), dirty_tables)


@pytest.fixture
def dirty_lake(spark, dirty_dir) -> Lakehouse:
    return Lakehouse(spark, str(dirty_dir)).copy()


@pytest.fixture
def lake(spark, tmp_path) -> Lakehouse:
    return Lakehouse(spark, str(tmp_path / "lake"))


@pytest.fixture
def as_on_a_cluster(spark):
    with temporary_settings(spark, CLUSTER_SETTINGS):
        yield


@pytest.fixture(params=["small", "cluster"])
def any_size(request):
    """Run a test twice: with query plans for small tables, then for large, skewed tables."""
    if request.param == "cluster":
        request.getfixturevalue("as_on_a_cluster")
