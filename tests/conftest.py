import os

import pytest

from orderlake.queries.shop import Shop
from orderlake.session import build_session
from tests import awkward_shop


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        # Limit JIT compilation: on tiny tables, full optimisation costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("orderlake-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


def _get_data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir():
    return _get_data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return _get_data_folder("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return _get_data_folder("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return awkward_shop.write(tmp_path_factory.mktemp("awkward"), awkward_shop.TABLES)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return awkward_shop.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def shop(spark, awkward_dir):
    return Shop(spark, awkward_dir)
