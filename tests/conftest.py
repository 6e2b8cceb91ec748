import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests import awkward
from tests.support import settings
from tillstar.operators.joins import MAX_UNSALTED_ROWS_KEY
from tillstar.operators.ordered import MAX_UNSLICED_ROWS_KEY
from tillstar.session import session_builder
from tillstar.workspace import Workspace


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    options = {
        "spark.sql.shuffle.partitions": 8,
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": False,
    }
    session = (
        session_builder("tests").master("local[*]").config(map=options).getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return awkward.write_tables(
        tmp_path_factory.mktemp("awkward"), awkward.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return awkward.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def work(spark) -> Workspace:
    return Workspace(spark, "test")


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    """Force the large-table code paths on small inputs: disable auto-broadcast, slice windows and salt joins."""
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            MAX_UNSLICED_ROWS_KEY: "3",
            MAX_UNSALTED_ROWS_KEY: "3",
        },
    ):
        yield


@pytest.fixture
def far_from_utc(spark) -> Iterator[None]:
    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Chatham"}):
        yield
