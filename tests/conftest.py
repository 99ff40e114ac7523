"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from panelcast.plans.features import training_feature_table
from panelcast.session import build_session
from tests import made_up
from tests.support import make_settings

# Test tables are too small to benefit from the JVM's optimizing JIT compiler.
FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": FAST_JIT_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to the smallest sample dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample data", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def stored_features(spark, sample_dir, tmp_path_factory):
    """Build the sample training table once per session and return feature settings pointing to it."""
    output_dir = tmp_path_factory.mktemp("features")
    training_feature_table(spark, sample_dir, make_settings(output_dir))
    return {"table_path": str(output_dir / "training_features")}


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Return a directory of small tables covering the edge cases that jobs must handle."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Return a directory in which every table exists but is empty."""
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), {})
