"""Audience reports: previews, daily traffic, regions, time-of-day, retention and active clients.

Active-client counts are exact and skew-safe: events are first reduced to
distinct (client, date) pairs, and rolling windows are computed with a
difference array over dates instead of expanding every pair into the 7 or 28
dates it covers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickfold.functions.params import param
from clickfold.functions.timecols import local_weekday_hour, yyyymmdd_to_date
from clickfold.operators.common import top_k, try_ratio, with_session_id
from clickfold.sources.events import on_day

REPORTING_UTC_OFFSET_HOURS = -8


def event_preview(events: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` raw events from all shards, unchanged."""
    return events.limit(n)


def daily_traffic(events: DataFrame, day: str) -> DataFrame:
    """Distinct clients and rows of one daily shard; one row even for an empty shard."""
    return on_day(events, day).agg(
        F.count_distinct("user_pseudo_id").alias("users"), F.count(F.lit(1)).alias("total_events")
    )


def visitors_by_region(events: DataFrame, country: str = "United States", k: int = 10) -> DataFrame:
    """The ``k`` regions of ``country`` with most distinct clients; a null region is a group."""
    per = (
        events.filter(F.col("geo.country") == F.lit(country))
        .groupBy(F.col("geo.region").alias("state"))
        .agg(F.count_distinct("user_pseudo_id").alias("total_visitors"))
    )
    return top_k(per, "total_visitors", ["state"], k)


def hourly_traffic_heatmap(events: DataFrame, utc_offset_hours: int = REPORTING_UTC_OFFSET_HOURS) -> DataFrame:
    """Rows and distinct clients per local ISO weekday (1 = Monday) and hour."""
    weekday, hour = local_weekday_hour(F.col("event_timestamp"), utc_offset_hours)
    return events.groupBy(weekday.alias("weekday"), hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("user_pseudo_id").alias("users")
    )


def active_days(events: DataFrame) -> DataFrame:
    """Distinct (client, date) pairs of rows with a client; ``day`` is a date."""
    return (
        events.filter(F.col("user_pseudo_id").isNotNull())
        .select("user_pseudo_id", yyyymmdd_to_date(F.col("event_date")).alias("day"))
        .distinct()
    )


def weekly_retention_cohorts(events: DataFrame) -> DataFrame:
    """Active clients per (first-seen week, weeks since) with cohort size and retention.

    A week starts on the Monday on or before the event date. Per client the
    active weeks are few (bounded by the length of the history, not the
    traffic), so each client is one group holding its short list of weeks.
    """
    week = F.date_trunc("week", F.col("day")).cast("date")
    weeks = active_days(events).select("user_pseudo_id", week.alias("week")).distinct()
    per_user = weeks.groupBy("user_pseudo_id").agg(F.min("week").alias("cohort_week"), F.collect_list("week").alias("weeks"))
    active = (
        per_user.select("cohort_week", F.explode("weeks").alias("week"))
        .groupBy("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since"))
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    size = F.max(F.when(F.col("weeks_since") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_week"))
    return active.select(
        "cohort_week",
        "weeks_since",
        "active_users",
        size.alias("cohort_size"),
    ).withColumn("retention", try_ratio(F.col("active_users"), F.col("cohort_size")))


def rolling_active_users(events: DataFrame) -> DataFrame:
    """Exact daily, 7-day and 28-day active clients for every event date present.

    For each client's active date ``d`` with next active date ``n``, the
    client is counted in the ``w``-day window of every date from ``d`` up to
    ``min(d + w, n) - 1``. Those intervals become +1/-1 deltas per date, whose
    running sum over dates is the window count; the window over dates runs on
    one row per date, not per client.
    """
    days = active_days(events)
    nxt = F.lead("day").over(Window.partitionBy("user_pseudo_id").orderBy("day"))
    spans = days.withColumn("next_day", nxt)

    def deltas(width: int, name: str) -> DataFrame:
        end = F.date_add("day", width)
        stop = F.when(F.col("next_day").isNull() | (F.col("next_day") > end), end).otherwise(F.col("next_day"))
        return spans.select(
            F.explode(F.array(F.struct(F.col("day").alias("d"), F.lit(1).alias("v")), F.struct(stop.alias("d"), F.lit(-1).alias("v")))).alias("e")
        ).select(F.col("e.d").alias("day"), F.lit(name).alias("w"), F.col("e.v").alias("v"))

    moves = deltas(7, "wau").unionByName(deltas(28, "mau"))
    per_day = moves.groupBy("day").pivot("w", ["wau", "mau"]).agg(F.sum("v"))
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rolling = per_day.select(
        "day",
        F.sum(F.coalesce("wau", F.lit(0))).over(running).cast("bigint").alias("wau"),
        F.sum(F.coalesce("mau", F.lit(0))).over(running).cast("bigint").alias("mau"),
    )
    dau = days.groupBy("day").agg(F.count(F.lit(1)).alias("dau"))
    return dau.join(rolling, "day").select(
        F.date_format("day", "yyyyMMdd").alias("event_date"), "dau", "wau", "mau"
    )


def approx_daily_users(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct clients and sessions per event date.

    Sketches merge map-side, so the cost is one scan and a tiny shuffle; the
    estimate is deterministic for the same input.
    """
    session = F.when(
        F.col("user_pseudo_id").isNotNull() & F.col("session_id").isNotNull(),
        F.concat_ws("\u0001", F.col("user_pseudo_id"), F.col("session_id").cast("string")),
    )
    return (
        with_session_id(events)
        .groupBy("event_date")
        .agg(
            F.approx_count_distinct("user_pseudo_id", rsd).cast("double").alias("approx_users"),
            F.approx_count_distinct(session, rsd).cast("double").alias("approx_sessions"),
        )
    )


def search_event_inspection(events: DataFrame, day: str, n: int = 100) -> DataFrame:
    """Up to ``n`` events of one shard whose name contains ``search``, with their search term."""
    return (
        on_day(events, day)
        .filter(F.col("event_name").contains("search"))
        .select("event_name", param("search_term").alias("search_term_param"), "event_params")
        .limit(n)
    )
