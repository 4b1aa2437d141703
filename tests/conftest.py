from __future__ import annotations

import os

import pytest

from tests import samples
from warmtrace import scratch
from warmtrace.operators.columns import create_local_dataframe
from warmtrace.operators.skew import GROUP_ROWS_CONF_KEY
from warmtrace.plans.features import panel_features
from warmtrace.session import build_session, default_settings
from warmtrace.sources.storage import OutputFolder, read_input, write_table

TEST_SETTINGS = {
    "spark.sql.shuffle.partitions": "4",
    "spark.default.parallelism": "4",
    "spark.driver.memory": "4g",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "warmtrace tests", master="local[*, 2]", settings=TEST_SETTINGS
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def get_test_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the shared data folders")
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def data_dir() -> str:
    """The smallest of the shared data folders."""
    return get_test_data_path("sf0.001")


@pytest.fixture(scope="session")
def flawed_dir() -> str:
    """Return the path to the shared dataset with nulls, duplicate rows and duplicate keys, or skip if it is missing."""
    if not os.path.isdir(get_test_data_path("odd")):
        pytest.skip("the shared data has no folder of odd tables")
    return get_test_data_path("odd")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Write the synthetic tables from ``tests.samples`` to a temporary directory and return its path."""
    dataset_dir = tmp_path_factory.mktemp("odd")
    for name, rows in samples.odd_tables().items():
        samples.write_input(rows, name, dataset_dir / f"{name}.parquet")
    return str(dataset_dir)


@pytest.fixture(scope="session")
def odd_features(spark, odd_dir, tmp_path_factory):
    """Materialize the feature table for the synthetic panel data."""
    path = tmp_path_factory.mktemp("features") / "rows"
    return write_table(
        panel_features(read_input(spark, odd_dir, "panel_rows")), str(path)
    )


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, rows: create_local_dataframe(spark, rows, schema)


@pytest.fixture
def output(tmp_path) -> OutputFolder:
    return OutputFolder(str(tmp_path / "output"))


@pytest.fixture
def large_groups(spark):
    """Lower the large-group threshold to 200 rows so that small tables exercise the skew-handling plans."""
    with default_settings(spark, {GROUP_ROWS_CONF_KEY: "200"}):
        yield


@pytest.fixture
def n_scratch_tables(spark, tmp_path_factory, monkeypatch):
    """Give the test an isolated scratch directory and return a function that counts its subdirectories."""
    scratch_dir = tmp_path_factory.mktemp("scratch")
    scratch.shared_folder(spark)
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(scratch_dir))
    return lambda: len(list(scratch_dir.iterdir()))
