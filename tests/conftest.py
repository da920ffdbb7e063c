"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from hushmark import build_session
from hushmark.queries.dataset import Dataset
from tests import awkward_data
from tests.support import cluster_like


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(params=["small", "cluster-like"])
def any_spark(request: pytest.FixtureRequest, spark: SparkSession) -> SparkSession:
    """Parametrize over the default session and one that forces large-scale code paths on small data."""
    return spark if request.param == "small" else cluster_like(spark)


@pytest.fixture(scope="session")
def sample_folder() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    folder = tmp_path_factory.mktemp("awkward")
    awkward_data.write_tables(folder)
    return str(folder)


@pytest.fixture(scope="session")
def awkward(spark: SparkSession, awkward_folder: str) -> Dataset:
    return Dataset(spark, awkward_folder)


@pytest.fixture(scope="session")
def model_folder(awkward: Dataset) -> str:
    """Return the path of a model saved with the default threshold. Tests must treat it as read-only."""
    return awkward.store_model()


@pytest.fixture(params=["sample_folder", "awkward_folder"])
def folder(request: pytest.FixtureRequest) -> str:
    """Parametrize over the sample and edge-case data folders."""
    return request.getfixturevalue(request.param)
