import pytest

from jobledger.session import start_session
from jobledger.storage import Warehouse
from tests import messy
from tests.support import with_hot_keys, write_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Spark session with task retries and a DST time zone, which must not affect any result."""
    session = start_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def hot_keys(spark):
    with with_hot_keys(spark):
        yield


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("messy"), **messy.tables(seed=7))
