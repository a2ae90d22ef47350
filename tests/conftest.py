"""Shared fixtures: a local Spark session and the folder of sample tables (from TEST_DATA_DIR)."""

from __future__ import annotations

import os
import sys
from pathlib import Path

import shutil

import pytest
from pyspark import SparkConf
from pyspark.sql import SparkSession

sys.path.insert(0, str(Path(__file__).parent))


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("clickfold-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
    )
    if not SparkConf().get("spark.checkpoint.dir", None):
        builder = builder.config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


EXPORT_TABLES = ("web_events", "web_events_intraday", "query_jobs")


def copy_tables(source: Path, target: Path) -> Path:
    """Copy the export's tables to a new folder; tables and streams derived from it start empty."""
    target.mkdir(parents=True, exist_ok=True)
    for name in EXPORT_TABLES:
        shutil.copy(source / f"{name}.parquet", target / f"{name}.parquet")
    return target
