"""Shared Spark session and dataset fixtures."""

import os

import pytest
from pyspark.sql import SparkSession

from tests import awkward_data
from tests.builders import write_dataset
from wreckon.config import Config
from wreckon.operators.joins import LookupTable
from wreckon.session import LAUNCH_SETTINGS, apply_recommended_settings

# On small tables, the JVM's optimizing JIT compiler costs more time than it saves.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS)
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .config(map=LAUNCH_SETTINGS)
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return apply_recommended_settings(session)


@pytest.fixture(scope="session")
def config(spark):
    return Config(spark)


@pytest.fixture(scope="session")
def supplied():
    """Return the path to the supplied sf0.01 dataset, which has a few thousand accidents."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Return the path to a small dataset covering most kinds of data quality issues."""
    return write_dataset(
        tmp_path_factory.mktemp("awkward"), **awkward_data.tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """Return the path to a dataset with empty data tables."""
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def shuffled_columns(monkeypatch):
    """Record the columns of every DataFrame joined to a lookup too large to broadcast."""
    columns = set()
    original_attach = LookupTable.attach

    def attach_spy(lookup, df, how="inner"):
        if not lookup.is_small:
            columns.update(df.columns)
        return original_attach(lookup, df, how)

    monkeypatch.setattr(LookupTable, "attach", attach_spy)
    return columns
