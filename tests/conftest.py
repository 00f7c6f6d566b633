import os
from pathlib import Path

import pytest

from tests.odd_tables import write_edge_case_tables
from wiretally.session import build_session

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a non-UTC session to expose reliance on the session time zone. Tasks get two attempts."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[4,2]",
        {
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def recorded_tables() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR must name the folder that holds sf0.01")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory) -> str:
    tables_dir = tmp_path_factory.mktemp("odd_tables")
    write_edge_case_tables(tables_dir)
    return str(tables_dir)


@pytest.fixture(params=["recorded_tables", "odd_tables"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)
