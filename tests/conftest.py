import os
from pathlib import Path

import pytest

from tests.odd_extract import write_empty_extract, write_edge_case_extract
from tillflow.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_dir / "shared"),
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            # The suite runs thousands of tiny queries: retain few plans and cache generated code.
            "spark.sql.ui.retainedExecutions": "10",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.driver.memory": "3g",
            # Results must not depend on the session time zone, so test with an unusual offset.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder of the sample extracts", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_extract(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def odd_extract(tmp_path_factory):
    return write_edge_case_extract(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_extract(tmp_path_factory):
    return write_empty_extract(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def large_extract(data_dir):
    return str(data_dir / "sf0.1")


@pytest.fixture(params=["sample", "large", "odd", "empty"])
def any_extract(request):
    return request.getfixturevalue(f"{request.param}_extract")
