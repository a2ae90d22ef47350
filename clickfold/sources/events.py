"""Event-log scans.

The export stores one table per day. On disk we accept three layouts:

* a Parquet file or folder whose rows carry ``table_suffix`` as a column;
* a folder partitioned as ``table_suffix=YYYYMMDD/`` (what the ingest job
  writes), where a filter on ``table_suffix`` prunes whole partitions;
* shard folders named ``events_YYYYMMDD/``, read with
  :func:`read_shard_folders`, which takes the suffix from the file path.

The schema is always declared, never inferred: inference would read the
suffix as an integer and would make nested columns depend on the files seen.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PARAM_VALUE = T.StructType(
    [
        T.StructField("string_value", T.StringType()),
        T.StructField("int_value", T.LongType()),
        T.StructField("double_value", T.DoubleType()),
    ]
)
PARAM = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", PARAM_VALUE)])
ITEM = T.StructType(
    [
        T.StructField("item_id", T.StringType()),
        T.StructField("item_name", T.StringType()),
        T.StructField("item_category", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("quantity", T.LongType()),
    ]
)

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_date", T.StringType()),
        T.StructField("event_timestamp", T.LongType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("event_params", T.ArrayType(PARAM)),
        T.StructField("user_pseudo_id", T.StringType()),
        T.StructField("items", T.ArrayType(ITEM)),
        T.StructField(
            "traffic_source",
            T.StructType([T.StructField("source", T.StringType()), T.StructField("medium", T.StringType())]),
        ),
        T.StructField(
            "device",
            T.StructType(
                [
                    T.StructField("category", T.StringType()),
                    T.StructField("operating_system", T.StringType()),
                    T.StructField("language", T.StringType()),
                ]
            ),
        ),
        T.StructField(
            "geo",
            T.StructType([T.StructField("country", T.StringType()), T.StructField("region", T.StringType())]),
        ),
        T.StructField(
            "ecommerce",
            T.StructType(
                [
                    T.StructField("transaction_id", T.StringType()),
                    T.StructField("purchase_revenue_in_usd", T.DoubleType()),
                    T.StructField("total_item_quantity", T.LongType()),
                ]
            ),
        ),
        T.StructField("platform", T.StringType()),
        T.StructField("table_suffix", T.StringType()),
    ]
)

EVENT_COLUMNS = [f.name for f in EVENT_SCHEMA.fields]
INTRADAY_PREFIX = "intraday_"


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """All daily shards as one relation (the export's wildcard table)."""
    return spark.read.schema(EVENT_SCHEMA).parquet(path)


def read_intraday(spark: SparkSession, path: str) -> DataFrame:
    """The intraday export as a batch relation; suffixes look like ``intraday_YYYYMMDD``."""
    return spark.read.schema(EVENT_SCHEMA).parquet(path)


def read_shard_folders(spark: SparkSession, root: str) -> DataFrame:
    """Read ``events_YYYYMMDD/`` shard folders below ``root``.

    Only eight-digit suffixes are daily shards; the suffix comes from each
    file's path through the hidden ``_metadata`` column, so no listing happens
    on the driver beyond Spark's own file index.
    """
    body = T.StructType([f for f in EVENT_SCHEMA.fields if f.name != "table_suffix"])
    df = spark.read.schema(body).parquet(f"{root.rstrip('/')}/events_[0-9][0-9][0-9][0-9][0-9][0-9][0-9][0-9]")
    suffix = F.regexp_extract(F.col("_metadata.file_path"), r"events_([0-9]{8})(/|$)", 1)
    return df.withColumn("table_suffix", suffix).select(*EVENT_COLUMNS)


def on_day(events: DataFrame, day: str) -> DataFrame:
    """One shard: ``table_suffix = day``."""
    return events.filter(F.col("table_suffix") == F.lit(day))


def between_days(events: DataFrame, start: str | None, end: str | None) -> DataFrame:
    """Shards with ``start <= table_suffix <= end`` as text; ``None`` leaves that end open."""
    cond: Column | None = None
    if start is not None:
        cond = F.col("table_suffix") >= F.lit(start)
    if end is not None:
        upper = F.col("table_suffix") <= F.lit(end)
        cond = upper if cond is None else cond & upper
    return events if cond is None else events.filter(cond)


def trailing_bounds(as_of: dt.date | dt.datetime, days: int) -> tuple[str, str]:
    """Suffix range from ``as_of - days`` through ``as_of``, inclusive (``days + 1`` shards)."""
    day = as_of.date() if isinstance(as_of, dt.datetime) else as_of
    return (day - dt.timedelta(days=days)).strftime("%Y%m%d"), day.strftime("%Y%m%d")


def trailing_days(events: DataFrame, as_of: dt.date | dt.datetime, days: int) -> DataFrame:
    """Shards of the trailing ``days`` days up to and including ``as_of``."""
    start, end = trailing_bounds(as_of, days)
    return between_days(events, start, end)
