"""Shared fixtures: one local Spark session and the test-data folders.

The folder that holds the sf0.001, sf0.01 and sf0.1 table folders comes from
the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str) -> str:
    return os.path.join(data_root(), f"sf{sf}")


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[8]")
        .appName("cardsentry-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return sf_dir("0.001")


@pytest.fixture(scope="session")
def mid_dir() -> str:
    return sf_dir("0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return sf_dir("0.1")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")
