import os
from pathlib import Path

import pytest

from holdfast.operators import folds
from holdfast.session import build_session
from tests.odd_tables import EdgeCaseTableGenerator, write_tables


def pytest_addoption(parser):
    parser.addoption(
        "--all-trees", action="store_true", help="test model quality with 100 trees"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "2",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # Use a large UTC offset to catch dates mistakenly derived in the session time zone.
        "spark.sql.session.timeZone": "Asia/Kolkata",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder of the sample tables.", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd"), **EdgeCaseTableGenerator().all()
    )
