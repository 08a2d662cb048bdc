"""Shared Spark session and dataset fixtures."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from skyledger import build_session
from skyledger.plans.running import SPLIT_BYTES_SETTING
from skyledger.session import clone_session
from tests.awkward_data import generate_edge_case_tables
from tests.harness import Dataset, write_tables
from tests.tiny_data import TINY_TABLES


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        # Use a time zone with daylight saving to catch arithmetic that depends on local time.
        "spark.sql.session.timeZone": "Europe/Berlin",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    if active_session := SparkSession.getActiveSession():
        # Another suite in this process owns the SparkContext, so static settings can no longer be changed.
        yield clone_session(
            active_session,
            {
                key: value
                for key, value in settings.items()
                if active_session.conf.isModifiable(key)
            },
        )
        return
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def splitting_spark(spark) -> SparkSession:
    """Return a session with a zero split threshold, so even tiny groups are split into slices."""
    return clone_session(spark, {SPLIT_BYTES_SETTING: "0"})


@pytest.fixture(scope="session")
def small(spark, tmp_path_factory) -> Dataset:
    return Dataset(
        spark,
        Path(os.environ["TEST_DATA_DIR"]) / "sf0.001",
        tmp_path_factory.mktemp("small"),
    )


@pytest.fixture(scope="session")
def medium(spark, tmp_path_factory) -> Dataset:
    """Return a dataset large enough for model training."""
    return Dataset(
        spark,
        Path(os.environ["TEST_DATA_DIR"]) / "sf0.01",
        tmp_path_factory.mktemp("medium"),
    )


@pytest.fixture(scope="session")
def awkward(splitting_spark, tmp_path_factory) -> Dataset:
    base_dir = tmp_path_factory.mktemp("awkward")
    return Dataset(
        splitting_spark,
        write_tables(base_dir / "source", **generate_edge_case_tables(seed=1)),
        base_dir,
    )


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory) -> Dataset:
    base_dir = tmp_path_factory.mktemp("empty")
    return Dataset(spark, write_tables(base_dir / "source"), base_dir)


@pytest.fixture(scope="session")
def tiny(spark, tmp_path_factory) -> Dataset:
    base_dir = tmp_path_factory.mktemp("tiny")
    return Dataset(spark, write_tables(base_dir / "source", **TINY_TABLES), base_dir)


@pytest.fixture
def dataset_of(spark, tmp_path):
    """Return a factory that builds a dataset from row tuples. Omitted tables are empty."""
    return lambda **tables: Dataset(
        spark, write_tables(tmp_path / "source", **tables), tmp_path
    )
