"""Warehouse usage reports over the job log.

Time filters are written as ranges on ``creation_time`` (never as
``month(...) = m``) so they are pushed into the Parquet scan. ``as_of``
replaces the wall clock; all calendar arithmetic is UTC.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickfold.functions.timecols import instant_literal, month_bounds, utc_date
from clickfold.operators.common import rounded_ratio, top_k

GB = 10**9


def _now(as_of: dt.datetime | None) -> dt.datetime:
    return as_of if as_of is not None else dt.datetime.now(dt.timezone.utc)


def query_usage_log(jobs: DataFrame, as_of: dt.datetime | None = None, days: int = 30) -> DataFrame:
    """Query jobs created strictly after ``as_of - days``, newest first, with GB processed."""
    since = instant_literal(_now(as_of) - dt.timedelta(days=days))
    return (
        jobs.filter((F.col("job_type") == F.lit("QUERY")) & (F.col("creation_time") > since))
        .select(
            "creation_time",
            "job_id",
            F.round(F.col("total_bytes_processed") / F.lit(float(GB)), 4).alias("gbs_processed"),
            "query",
        )
        .orderBy(F.col("creation_time").desc())
    )


def in_month(ts: Column, as_of: dt.datetime) -> Column:
    start, nxt = month_bounds(as_of)
    return (ts >= instant_literal(start)) & (ts < instant_literal(nxt))


def monthly_quota_usage(jobs: DataFrame, as_of: dt.datetime | None = None, quota_bytes: int = 10**12) -> DataFrame:
    """Bytes of query jobs in ``as_of``'s UTC calendar month, in GB and as percent of the quota."""
    rows = jobs.filter((F.col("job_type") == F.lit("QUERY")) & in_month(F.col("creation_time"), _now(as_of)))
    total = F.sum(F.col("total_bytes_processed").cast("decimal(38,0)"))
    return rows.agg(total.alias("b")).select(
        rounded_ratio(F.col("b"), F.lit(GB)).alias("total_gb_used_this_month"),
        rounded_ratio(F.col("b"), F.lit(quota_bytes), 100).alias("percentage_of_limit"),
    )


def job_usage_by_user_day(jobs: DataFrame) -> DataFrame:
    """Jobs, query jobs, bytes, cache hits and failures per lower-cased user and UTC day."""
    return jobs.groupBy(F.lower("user_email").alias("user"), utc_date(F.col("creation_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("jobs"),
        F.count(F.when(F.col("job_type") == "QUERY", 1)).alias("query_jobs"),
        F.coalesce(F.sum("total_bytes_processed"), F.lit(0)).cast("bigint").alias("bytes_processed"),
        F.coalesce(F.sum("total_bytes_billed"), F.lit(0)).cast("bigint").alias("bytes_billed"),
        F.count(F.when(F.col("cache_hit"), 1)).alias("cache_hits"),
        F.count("error_reason").alias("failed"),
    )


def top_costly_queries(jobs: DataFrame, month: dt.datetime, k: int = 20) -> DataFrame:
    """The ``k`` query jobs of ``month`` (UTC) with most bytes billed; ties to the smaller job id."""
    rows = jobs.filter(
        (F.col("job_type") == F.lit("QUERY"))
        & F.col("total_bytes_billed").isNotNull()
        & in_month(F.col("creation_time"), month)
    ).select(
        "job_id",
        "creation_time",
        F.lower("user_email").alias("user"),
        "total_bytes_billed",
        (F.col("total_bytes_billed") / F.lit(float(GB))).alias("gb_billed"),
        "query",
    )
    return top_k(rows, "total_bytes_billed", ["job_id"], k)


def query_fingerprint(query: Column) -> Column:
    """Statement text with comments, literals, numbers, case and spacing normalised away.

    In order: ``--`` comments to end of line removed, lower-cased, quoted
    literals and free-standing digit runs replaced by ``?``, white-space runs
    made one space, outer spaces trimmed.
    """
    text = F.regexp_replace(query, r"--[^\n]*", "")
    text = F.lower(text)
    text = F.regexp_replace(text, r"'[^']*'", "?")
    text = F.regexp_replace(text, r"(?<![\p{L}0-9_])[0-9]+", "?")
    text = F.regexp_replace(text, r"\s+", " ")
    return F.trim(text)


def query_fingerprint_usage(jobs: DataFrame) -> DataFrame:
    """Jobs, users, bytes and first use per statement fingerprint."""
    return jobs.groupBy(query_fingerprint(F.col("query")).alias("fingerprint")).agg(
        F.count(F.lit(1)).alias("jobs"),
        F.count_distinct(F.lower("user_email")).alias("users"),
        F.coalesce(F.sum("total_bytes_processed"), F.lit(0)).cast("bigint").alias("bytes_processed"),
        F.min("creation_time").alias("first_seen"),
    )
