"""Shared fixtures: the Spark session, sample tables, and small generated test tables."""

import os
import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from hireloom.session import build_session
from tests import odd_rows
from tests.builders import write_tables

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "4g",
        # Results must not depend on the session time zone, so use one far from UTC with daylight saving time.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    # Allow one retry per task, since a cluster also retries failed tasks.
    session = build_session("local[4,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def staged_scans(spark, configure, monkeypatch):
    """Return a list that records a staged DataFrame's label each time a Parquet write or persist scans it."""
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    df_class = type(spark.range(0))
    labels = []
    original_write = DataFrameWriter.parquet
    original_persist = df_class.persist

    def record_scans(df):
        leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
        for leaf in map(leaves.apply, range(leaves.size())):
            labels.extend(
                re.findall(r"^FileScan .*/([a-z_]+)-[0-9a-f]{12}\]", leaf.toString())
            )

    def record_and_write(writer, path):
        record_scans(writer._df)
        original_write(writer, path)

    def record_and_persist(df, level):
        record_scans(df)
        return original_persist(df, level)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    monkeypatch.setattr(df_class, "persist", record_and_persist)
    return labels


@pytest.fixture(scope="session")
def large_data_settings():
    """Return settings that plan small inputs like large ones: multiple shuffle partitions and no auto-broadcast joins."""
    return {
        "spark.sql.shuffle.partitions": "7",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }


@pytest.fixture
def as_on_large_data(configure, large_data_settings):
    configure(large_data_settings)


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_tables(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_rows.tables())


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(odd_rows.tables(), ())
    )
