import pytest
from pyspark.sql import SparkSession

from kelpline.session import get_session
from tests.messy_tables import generate_messy_tables
from tests.support import get_shared_data_dir, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.buffer.pageSize": "2m",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = get_session("local[4]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def generated() -> str:
    """Return a data directory with realistic volume and data quality issues."""
    return get_shared_data_dir("sf0.01")


@pytest.fixture(scope="session")
def messy(tmp_path_factory) -> str:
    """Return a small data directory in which every type of data quality issue is frequent."""
    return write_tables(tmp_path_factory.mktemp("messy"), **generate_messy_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Return a data directory of empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["generated", "messy"])
def data_dir(request) -> str:
    """Parametrize a test over the non-empty data directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def tables(tmp_path_factory):
    """Return a factory that writes rows, keyed by table name, to a new data directory."""
    return lambda **rows_by_table: write_tables(
        tmp_path_factory.mktemp("tables"), **rows_by_table
    )


@pytest.fixture
def output(tmp_path) -> str:
    """Return the path of an output directory that does not exist yet."""
    return str(tmp_path / "output")
