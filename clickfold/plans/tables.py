"""The export's tables below one folder: ``web_events``, ``web_events_intraday``, ``query_jobs``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickfold.sources.events import read_events, read_intraday
from clickfold.sources.jobs import read_jobs


def events(spark: SparkSession, root: str) -> DataFrame:
    return read_events(spark, f"{root.rstrip('/')}/web_events.parquet")


def intraday(spark: SparkSession, root: str) -> DataFrame:
    return read_intraday(spark, f"{root.rstrip('/')}/web_events_intraday.parquet")


def jobs(spark: SparkSession, root: str) -> DataFrame:
    return read_jobs(spark, f"{root.rstrip('/')}/query_jobs.parquet")
