"""Fixtures. ``TEST_DATA_DIR`` names the folder that holds sf0.001, sf0.01 and sf0.1."""

from __future__ import annotations

import os

import pytest

from footfall.session import build_session
from tests.messy_shop import messy_tables
from tests.rows import write_source


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_dir = tmp_path_factory.mktemp("spark")
    # Test queries are too short to benefit from the optimising JIT compiler.
    java_options = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    spark_conf = {
        "spark.sql.shuffle.partitions": "3",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": f"{java_options} -Dderby.system.home={spark_dir}",
        "spark.sql.warehouse.dir": str(spark_dir / "warehouse"),
        # Use an unusual session time zone to verify that results are always in UTC.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


def _test_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_shop() -> str:
    return _test_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_shop() -> str:
    return _test_data_path("sf0.1")


@pytest.fixture(scope="session")
def messy_shop(tmp_path_factory) -> str:
    return write_source(tmp_path_factory.mktemp("messy"), **messy_tables())


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory) -> str:
    return write_source(tmp_path_factory.mktemp("empty"))
