"""Shared fixtures: one local Spark session and the test table folders."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


def tables_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="loanlab-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("loanlab-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    checkpoints = session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()
    if not checkpoints:
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
        checkpoints = session.sparkContext.getCheckpointDir()
    # Each test run keeps its stage outputs in a new folder under the checkpoint folder.
    session.conf.set("spark.loanlab.warehouse", f"{checkpoints.rstrip('/')}/{os.path.basename(scratch)}")
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir():
    """A new empty folder for one test's outputs."""
    return tempfile.mkdtemp(prefix="loanlab-test-")
