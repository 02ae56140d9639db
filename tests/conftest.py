import os
from pathlib import Path

import pytest

from buyerscope.session import session_builder
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Local Spark session in a time zone with DST. Results must not depend on the time zone."""
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = (
        session_builder()
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Santiago")
        .config("spark.sql.warehouse.dir", str(tmp_dir / "warehouse"))
        .config("spark.checkpoint.dir", str(tmp_dir / "shared"))
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            returncode=2,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny(data_root) -> str:
    """Path to a dataset with about 300 customers."""
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def small(data_root) -> str:
    """Path to a dataset with about 3,000 customers."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd(tiny, tmp_path_factory) -> str:
    """Path to an edge-case dataset with nulls, ties, duplicates and malformed text.

    The data is skewed: one account holds a third of the rows.
    """
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(data_dir, Path(tiny))
    return str(data_dir)
