"""Warehouse job-log scan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

JOB_SCHEMA = T.StructType(
    [
        T.StructField("job_id", T.StringType()),
        T.StructField("creation_time", T.TimestampType()),
        T.StructField("end_time", T.TimestampType()),
        T.StructField("job_type", T.StringType()),
        T.StructField("statement_type", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("user_email", T.StringType()),
        T.StructField("total_bytes_processed", T.LongType()),
        T.StructField("total_bytes_billed", T.LongType()),
        T.StructField("total_slot_ms", T.LongType()),
        T.StructField("cache_hit", T.BooleanType()),
        T.StructField("error_reason", T.StringType()),
        T.StructField("query", T.StringType()),
    ]
)
JOB_COLUMNS = [f.name for f in JOB_SCHEMA.fields]


def as_utc_instants(jobs: DataFrame) -> DataFrame:
    """Make ``creation_time``/``end_time`` instants; zone-less values are read as UTC.

    Casting a ``timestamp_ntz`` to ``timestamp`` would apply the session time
    zone, so the wall-clock value is turned into epoch microseconds instead.
    """
    out = jobs
    for field in jobs.schema.fields:
        if field.name in ("creation_time", "end_time") and isinstance(field.dataType, T.TimestampNTZType):
            micros = F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', `{field.name}`)")
            out = out.withColumn(field.name, F.timestamp_micros(micros))
    return out


def read_jobs(spark: SparkSession, path: str) -> DataFrame:
    """The job log as a plain table; columns the file lacks come back null."""
    raw = spark.read.parquet(path)
    raw = as_utc_instants(raw)
    present = set(raw.columns)
    cols = [
        F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType).alias(f.name)
        for f in JOB_SCHEMA.fields
    ]
    return raw.select(*cols)
