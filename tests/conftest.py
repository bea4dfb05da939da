from __future__ import annotations

import os

import pytest

from answermill.session import get_or_create_session
from answermill.sources.warehouse import Warehouse
from tests.support.awkward_inputs import edge_case_tables, write_tables
from tests.support.plain import Inputs

# Datasets for end-to-end query tests. `awkward` (edge cases) and `empty` are generated by fixtures;
# any other name is a subdirectory of TEST_DATA_DIR.
DATA_SETS = os.environ.get("TEST_DATA_SETS", "awkward,sf0.001").split(",")

TASK_ATTEMPTS = 2


def get_test_data_dir(dataset_name: str) -> str:
    """Return the path to a dataset's input tables under TEST_DATA_DIR."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], dataset_name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    working_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    # Start Spark outside the repo so that executors cannot import the package, as on a cluster.
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.chdir(working_dir)
        session = get_or_create_session(f"local[*,{TASK_ATTEMPTS}]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), edge_case_tables())


@pytest.fixture(scope="session", params=DATA_SETS)
def data_dir(request, awkward_dir, tmp_path_factory):
    if request.param == "awkward":
        return awkward_dir
    if request.param == "empty":
        return write_tables(tmp_path_factory.mktemp("empty"), {})
    return get_test_data_dir(request.param)


@pytest.fixture(scope="session")
def inputs(data_dir):
    return Inputs(data_dir)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))
