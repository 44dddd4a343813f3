"""Shared Spark session and input builders for the tests."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    scratch = tempfile.mkdtemp(prefix="timeclerk-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("timeclerk-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.local.dir", os.path.join(scratch, "local"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="timeclerk-case-")


def data_dir(sf: str) -> str:
    """A sample data set folder; TEST_DATA_DIR names the folder holding sf0.001, sf0.01 and sf0.1."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)
