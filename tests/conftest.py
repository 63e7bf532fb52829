import os
from pathlib import Path

import pytest

from millrace import build_session
from millrace.session import temporary_settings
from millrace.sources.tables import SCHEMAS
from tests import awkward, plain_fernet
from tests.support import add_rows, large_scale_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "millrace-tests",
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    tables = awkward.TABLES | plain_fernet.make_edge_case_vault()
    return add_rows(tmp_path_factory.mktemp("awkward"), **tables)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return add_rows(tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, ()))


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request) -> str:
    """Return a directory with all input tables. The edge-case dataset uses ``as_if_large``."""
    if request.param == "sample":
        return str(request.getfixturevalue("data_root") / "sf0.01")
    if request.param == "awkward":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def as_if_large(spark):
    """Force small inputs through the code paths for very large, skewed tables."""
    with temporary_settings(
        spark, large_scale_settings(rows_per_task=5, edges_per_task=12)
    ):
        yield


@pytest.fixture(params=["as small", "as large"])
def any_scale(request):
    """Run a test once with the default limits and once with ``as_if_large``."""
    if request.param == "as large":
        request.getfixturevalue("as_if_large")
