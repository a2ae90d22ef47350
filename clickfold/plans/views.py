"""The dashboard's views: session summary, funnel diagnostics and engagement segments.

Views are temporary views of the session; registering them again replaces
them. All three read one session summary of the chosen date range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfold.operators.funnel import engagement_segments, funnel_diagnostics, session_summary

SUMMARY_VIEW = "vw_sessions_summary"
FUNNEL_VIEW = "vw_funnel_diagnostics"
SEGMENTS_VIEW = "vw_engagement_segments"


def register_views(events: DataFrame, start: str | None, end: str | None) -> dict[str, DataFrame]:
    """Create or replace the three dashboard views for shards ``start`` to ``end``."""
    summary = session_summary(events, start, end)
    summary.createOrReplaceTempView(SUMMARY_VIEW)
    spark = events.sparkSession
    funnel_diagnostics(spark.table(SUMMARY_VIEW)).createOrReplaceTempView(FUNNEL_VIEW)
    engagement_segments(spark.table(SUMMARY_VIEW)).createOrReplaceTempView(SEGMENTS_VIEW)
    return {name: spark.table(name) for name in (SUMMARY_VIEW, FUNNEL_VIEW, SEGMENTS_VIEW)}


def view_row_counts(spark: SparkSession, names: list[str]) -> DataFrame:
    """One row per view: its name and how many rows it returns."""
    parts = [spark.table(n).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("view_name"), "row_count") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dashboard_views_refresh(events: DataFrame, start: str | None, end: str | None) -> DataFrame:
    """Rebuild the three views and report their row counts."""
    views = register_views(events, start, end)
    return view_row_counts(events.sparkSession, list(views))
