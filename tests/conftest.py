"""Shared fixtures: one local Spark session and the folder of test tables.

TEST_DATA_DIR names the folder that holds sf0.001, sf0.01, sf0.1 and odd.
"""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoints = tmp_path_factory.mktemp("checkpoints")
    session = (SparkSession.builder.master("local[*]")
               .appName("wordloom-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.checkpoint.dir", str(checkpoints))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf01(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return os.path.join(data_root, "odd")


def rows_as_set(df, digits: int = 6) -> list[tuple]:
    """Rows as sorted tuples with doubles rounded, for order-free comparison."""
    def norm(v):
        if isinstance(v, float):
            return None if math.isnan(v) else round(v, digits)
        if isinstance(v, list):
            return tuple(norm(x) for x in v)
        if isinstance(v, dict):
            return tuple(sorted((k, norm(x)) for k, x in v.items()))
        return v
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)
