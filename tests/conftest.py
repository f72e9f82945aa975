import os

import pytest

from clearway.session import build_session
from tests import odd_tables
from tests.support import assert_same_rows, rows, collect_rows


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "clearway-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            # Use a zone with daylight saving time to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def check(spark, tmp_path):
    """Run a job on the given tables and compare its output to expected tuples, ignoring order."""

    def assert_job_output(job, expected, **tables):
        result = job(spark, odd_tables.write(tmp_path, tables))
        assert_same_rows(
            collect_rows(result), rows(" ".join(result.columns), *expected)
        )

    return assert_job_output


def _sample_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("Set TEST_DATA_DIR to the folder of the sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_dir():
    """Sample dataset of 10,000 accidents, large enough to train the models."""
    return _sample_path("sf0.01")


@pytest.fixture(scope="session")
def small_sample_dir():
    """Sample dataset small enough to verify by brute force."""
    return _sample_path("sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return odd_tables.write(
        tmp_path_factory.mktemp("odd"), odd_tables.generate_tables()
    )


@pytest.fixture(scope="session")
def learnable_dir(tmp_path_factory):
    return odd_tables.write(
        tmp_path_factory.mktemp("learnable"), odd_tables.generate_learnable_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Dataset with both saved models and all other tables empty."""
    tables = {
        name: table_rows if name in ("model_inputs", "forest_nodes") else []
        for name, table_rows in odd_tables.generate_tables().items()
    }
    return odd_tables.write(tmp_path_factory.mktemp("empty"), tables)
