"""Shared Spark session and test-data folder for the test suite.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if REPO not in sys.path:
    sys.path.insert(0, REPO)
os.environ["PYTHONPATH"] = os.pathsep.join(p for p in [REPO, os.environ.get("PYTHONPATH", "")] if p)

DATA_DIR = os.environ["TEST_DATA_DIR"]


def _builder(extra: dict[str, str]) -> SparkSession.Builder:
    b = (SparkSession.builder.master("local[8]").appName("kpiforge-tests")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.sql.adaptive.enabled", "true")
         .config("spark.ui.enabled", "false"))
    for k, v in extra.items():
        b = b.config(k, v)
    return b


@pytest.fixture(scope="session")
def spark():
    session = _builder({}).getOrCreate()
    if not session.conf.get("spark.checkpoint.dir", None):
        # The shared folder is unset here, so the tests name their own.
        session.stop()
        session = _builder({"spark.checkpoint.dir": tempfile.mkdtemp(prefix="run-", dir="/tmp")}).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(DATA_DIR, "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(DATA_DIR, "sf0.001")


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
