import os

import pytest
from pyspark.sql import SparkSession

from cohortfuse.runtime import build_session
from cohortfuse.sources.tables import LoadTable
from tests.odd_tables import write_edge_case_tables

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a Spark session in a time zone far from UTC so that time-zone-dependent results fail their tests."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Kiritimati",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_tables() -> str:
    """Return the path to a dataset of a few hundred cases with realistic data quality issues."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def tiny_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory) -> str:
    """Write a dataset of a few dozen cases with mostly edge-case values and return its path."""
    return write_edge_case_tables(tmp_path_factory.mktemp("odd-tables"))


@pytest.fixture
def stop_after_write(monkeypatch):
    """Return a function that injects a one-time failure right after a given table load is committed."""
    original_append = LoadTable.append

    def inject_failure(table_suffix: str, stop_at_load: int) -> None:
        failure_pending = [True]

        def append_then_fail(table: LoadTable, df, load=None, label=None) -> None:
            original_append(table, df, load, label)
            if (
                table.path.endswith(table_suffix)
                and stop_at_load in table.loads()
                and failure_pending
            ):
                failure_pending.clear()
                raise RuntimeError("stopped on purpose")

        monkeypatch.setattr(LoadTable, "append", append_then_fail)

    return inject_failure
