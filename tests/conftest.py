"""A shared local SparkSession and fixtures that build tables from synthetic rows."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from ringside.operators.skew import MAX_GROUP_SETTING, SMALL_INPUT_SETTING
from ringside.session import build_session
from ringside.sources.inputs import read_input
from ringside.sources.warehouse import Warehouse
from tests.support.telemetry import write_data_folder, write_table
from tests.support.unruly import generate_edge_case_tables

# Force small test tables through the large-input code paths: no fast paths, no broadcast joins, many skewed groups.
LARGE_INPUT_CONF = {
    SMALL_INPUT_SETTING: "0",
    MAX_GROUP_SETTING: "8",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
}


@pytest.fixture(scope="session", autouse=True)
def spark() -> SparkSession:
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        # Results must not depend on the session time zone, so test with a half-hour offset and daylight saving time.
        "spark.sql.session.timeZone": "America/St_Johns",
        # Test tables are too small to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    return build_session("local[*]", conf)


@pytest.fixture(scope="session")
def as_if_large(spark: SparkSession) -> Callable[[], SparkSession]:
    def create_session() -> SparkSession:
        session = spark.newSession()
        for key, value in LARGE_INPUT_CONF.items():
            session.conf.set(key, value)
        return session

    return create_session


@pytest.fixture(params=["small", "as if large"])
def any_size(
    request: pytest.FixtureRequest, spark: SparkSession, as_if_large
) -> SparkSession:
    return spark if request.param == "small" else as_if_large()


@pytest.fixture(scope="session")
def sample_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def unruly_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_data_folder(
        tmp_path_factory.mktemp("unruly"), **generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def table(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[[str, Iterable], DataFrame]:
    def create_table(name: str, rows: Iterable[dict | tuple]) -> DataFrame:
        data_dir = tmp_path_factory.mktemp(name)
        write_table(data_dir, name, rows)
        return read_input(spark, str(data_dir), name)

    return create_table


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Iterator[Warehouse]:
    yield Warehouse(spark, str(tmp_path / "ware house"))
    assert not spark.streams.active
