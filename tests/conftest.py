"""Spark session and table fixtures. ``TEST_DATA_DIR`` points to the sample data directory."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward_tables import generate_edge_case_rows
from tests.rows import write_tables
from wattledger import Tables, build_session
from wattledger.operators.groups import HOT_GROUP_ROWS_SETTING

# The tests run thousands of tiny jobs, too short to benefit from the optimizing JIT compiler.
_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
            "spark.executorEnv.PYTHONPATH": str(Path(__file__).parents[1]),
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": _JVM_OPTIONS,
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained_spark(spark: SparkSession) -> SparkSession:
    """Create a session that forces large-table code paths and uses a time zone far from UTC."""
    session = spark.newSession()
    session.conf.set(HOT_GROUP_ROWS_SETTING, "6")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    return session


@pytest.fixture(scope="session")
def sample_folder() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_rows(seed=1)
    )


@pytest.fixture
def make_tables(spark: SparkSession, tmp_path_factory) -> Callable[..., Tables]:
    """Return a factory that builds tables from rows keyed by table name. Omitted tables are empty."""
    return lambda **rows_by_table: Tables.from_folder(
        spark, write_tables(tmp_path_factory.mktemp("tables"), **rows_by_table)
    )
