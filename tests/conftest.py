import os
from pathlib import Path

import pytest

from tests import awkward
from wearwise.session import BROADCAST_BYTES, TASK_ROWS, build_session

DATASET_WRITERS = {"awkward": awkward.write_awkward, "empty": awkward.write_empty}


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01,awkward",
        help="inputs to compare whole tables on: folders in TEST_DATA_DIR, 'awkward' or 'empty'",
    )


def pytest_generate_tests(metafunc):
    if "tables" in metafunc.fixturenames:
        metafunc.parametrize(
            "tables", metafunc.config.getoption("--tables").split(","), indirect=True
        )


@pytest.fixture(scope="session")
def spark():
    settings = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_folder() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_tables(data_folder) -> str:
    return str(data_folder / "sf0.001")


@pytest.fixture
def tight_limits(spark):
    """Force small tables through the large-table code paths: slicing, sharding and salted joins."""
    limits = {TASK_ROWS: 100, BROADCAST_BYTES: 0}
    for setting, value in limits.items():
        spark.conf.set(setting, value)
    yield
    for setting in limits:
        spark.conf.unset(setting)


@pytest.fixture
def tables(request, data_folder, tmp_path_factory) -> str:
    """Return the input table directory. The synthetic ``awkward`` dataset uses ``tight_limits``."""
    if request.param not in DATASET_WRITERS:
        return str(data_folder / request.param)
    folder = tmp_path_factory.getbasetemp() / request.param
    if not folder.exists():
        DATASET_WRITERS[request.param](folder)
    if request.param == "awkward":
        request.getfixturevalue("tight_limits")
    return str(folder)


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain
