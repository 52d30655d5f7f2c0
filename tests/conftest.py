import os
from pathlib import Path

import duckdb
import pytest

from tabwright.runtime.session import build_session
from tabwright.runtime.small import create_local_df


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        # Tests are too short to benefit from the JVM's slower, optimising C2 compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tabwright-tests", "local[4]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def table(spark):
    """Return a factory that builds a small DataFrame from a schema and rows."""
    return lambda schema, rows: create_local_df(spark, rows, schema)


@pytest.fixture(scope="session")
def data_dir():
    """Return the dataset directory for query tests. `TEST_DATA_SET` overrides the default."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(
        Path(os.environ["TEST_DATA_DIR"]) / os.environ.get("TEST_DATA_SET", "sf0.01")
    )


@pytest.fixture(scope="session")
def duck(data_dir, tmp_path_factory):
    """Provide a function that runs DuckDB SQL on the test dataset and returns an Arrow table."""
    connection = duckdb.connect(
        config={
            "memory_limit": "8GB",
            "temp_directory": str(tmp_path_factory.mktemp("duck")),
        }
    )
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return lambda sql: connection.sql(sql).to_arrow_table()


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of the test."""
    original_conf = {}

    def override_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
