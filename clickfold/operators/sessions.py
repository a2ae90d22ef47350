"""Session-grain reports: the session table, landing and exit pages, bounces, durations.

A session here is a (client, session id) pair with both present, across all
shards, unless a report says otherwise. Every report first reduces events to
one row per session with a single partial/final aggregate, so a very long
session (the monitoring client) is combined map-side like any other group;
per-session "earliest" and "latest" values are struct minima and maxima, not
windows, so no task ever has to hold one session's rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickfold.functions.params import param
from clickfold.operators.common import (
    FUNNEL_EVENTS,
    MONEY,
    PURCHASE_EVENTS,
    SESSION_KEY,
    earliest,
    flag,
    identified_sessions,
    named,
    top_k,
    transaction_revenue,
    try_ratio,
    with_session_id,
)
from clickfold.sources.events import trailing_days

MICROS_PER_SECOND = 1_000_000.0
HOUR_MICROS = 3_600 * 1_000_000


def _duration_seconds(start: Column, end: Column) -> Column:
    return (end - start).cast("double") / F.lit(MICROS_PER_SECOND)


def session_revenue(events: DataFrame) -> DataFrame:
    """Per session: summed revenue of the distinct transactions it carries.

    A transaction's revenue is its largest non-null value over every purchase
    row of that id, wherever it was sent, so a resent purchase counts once.
    """
    pairs = (
        identified_sessions(events.filter(named(*PURCHASE_EVENTS)))
        .select(*SESSION_KEY, F.col("ecommerce.transaction_id").alias("transaction_id"))
        .filter(F.col("transaction_id").isNotNull())
        .distinct()
    )
    return (
        pairs.join(transaction_revenue(events), "transaction_id")
        .groupBy(*SESSION_KEY)
        .agg(F.sum(F.col("revenue_usd").cast(MONEY)).alias("revenue"))
    )


def session_table(events: DataFrame) -> DataFrame:
    """One row per session with its span, event counts, funnel flags and revenue (0 if none)."""
    base = identified_sessions(events)
    sessions = base.groupBy(*SESSION_KEY).agg(
        F.min("event_timestamp").alias("start_ts"),
        F.max("event_timestamp").alias("end_ts"),
        F.count(F.lit(1)).alias("event_count"),
        F.count(F.when(named("page_view"), 1)).alias("page_views"),
        *[flag(named(e)).cast("int").alias(c) for c, e in zip(("viewed_item", "added_to_cart", "began_checkout", "purchased"), FUNNEL_EVENTS)],
    )
    return sessions.join(session_revenue(events), list(SESSION_KEY), "left").select(
        *SESSION_KEY,
        "start_ts",
        "end_ts",
        _duration_seconds(F.col("start_ts"), F.col("end_ts")).alias("duration_seconds"),
        "event_count",
        "page_views",
        "viewed_item",
        "added_to_cart",
        "began_checkout",
        "purchased",
        F.coalesce(F.col("revenue"), F.lit(0).cast(MONEY)).cast("double").alias("revenue_usd"),
    )


def user_summary(events: DataFrame) -> DataFrame:
    """One row per client: first and last event, events, sessions, active days, orders, revenue.

    Rows are first combined per client, session, day and order, so that the
    distinct counts multiply those few rows instead of all events.
    """
    base = with_session_id(events.filter(F.col("user_pseudo_id").isNotNull()))
    txn = F.when(named(*PURCHASE_EVENTS), F.col("ecommerce.transaction_id"))
    visits = base.groupBy("user_pseudo_id", "session_id", "event_date", txn.alias("transaction_id")).agg(
        F.min("event_timestamp").alias("first_ts"), F.max("event_timestamp").alias("last_ts"), F.count(F.lit(1)).alias("rows")
    )
    users = visits.groupBy("user_pseudo_id").agg(
        F.min("first_ts").alias("first_seen_ts"),
        F.max("last_ts").alias("last_seen_ts"),
        F.sum("rows").alias("events"),
        F.count_distinct("session_id").alias("sessions"),
        F.count_distinct("event_date").alias("active_days"),
        F.count_distinct("transaction_id").alias("transactions"),
    )
    pairs = (
        base.filter(named(*PURCHASE_EVENTS))
        .select("user_pseudo_id", F.col("ecommerce.transaction_id").alias("transaction_id"))
        .filter(F.col("transaction_id").isNotNull())
        .distinct()
    )
    revenue = (
        pairs.join(transaction_revenue(events), "transaction_id")
        .groupBy("user_pseudo_id")
        .agg(F.sum(F.col("revenue_usd").cast(MONEY)).alias("revenue"))
    )
    return users.join(revenue, "user_pseudo_id", "left").select(
        "user_pseudo_id",
        "first_seen_ts",
        "last_seen_ts",
        "events",
        "sessions",
        "active_days",
        "transactions",
        F.coalesce(F.col("revenue"), F.lit(0).cast(MONEY)).cast("double").alias("revenue_usd"),
    )


def transaction_ledger(events: DataFrame) -> DataFrame:
    """One row per purchase transaction id, however many copies of it were sent."""
    ts = F.col("event_timestamp")
    return (
        events.filter(named(*PURCHASE_EVENTS) & F.col("ecommerce.transaction_id").isNotNull())
        .groupBy(F.col("ecommerce.transaction_id").alias("transaction_id"))
        .agg(
            F.min(ts).alias("purchase_ts"),
            earliest(ts, F.col("user_pseudo_id")).alias("user_pseudo_id"),
            F.max("ecommerce.purchase_revenue_in_usd").alias("revenue_usd"),
            F.count(F.lit(1)).alias("copies"),
            earliest(ts, F.col("event_date")).alias("event_date"),
        )
    )


def landing_and_exit(events: DataFrame) -> DataFrame:
    """Per session: landing and exit page, row count and whether it purchased.

    Landing is the page on the earliest row that has one (ties: smallest
    value); exit is the page on the latest such row (ties: largest value).
    """
    # Spark sorts rows before it combines pages. Dealt out by session and hour first, a task sorts a partition of what is
    # combined, however much input it read. Rebalancing cuts large partitions, so that their size does not grow with the table.
    ts, hour = F.col("event_timestamp"), F.floor(F.col("event_timestamp") / HOUR_MICROS)
    rows = identified_sessions(events).select(
        *SESSION_KEY, hour.alias("hour"), ts.alias("t"), param("page_location").alias("v"), named(*PURCHASE_EVENTS).alias("sold")
    )
    seen = F.when(F.col("v").isNotNull(), F.struct("t", "v"))
    return rows.hint("rebalance", *SESSION_KEY, "hour").groupBy(*SESSION_KEY).agg(
        F.min(seen)["v"].alias("landing_page"),
        F.max(seen)["v"].alias("exit_page"),
        F.count(F.lit(1)).alias("rows"),
        flag(F.col("sold")).alias("purchased"),
    )


def landing_page_report(events: DataFrame) -> DataFrame:
    """Sessions, one-row sessions (bounces) and purchasing sessions per landing page."""
    return landing_and_exit(events).groupBy("landing_page").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count(F.when(F.col("rows") == 1, 1)).alias("bounces"),
        F.sum("purchased").cast("bigint").alias("purchasing_sessions"),
    )


def exit_page_report(events: DataFrame) -> DataFrame:
    """Sessions and purchasing sessions per exit page."""
    return landing_and_exit(events).groupBy("exit_page").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("purchased").cast("bigint").alias("purchasing_sessions"),
    )


def session_facts(events: DataFrame) -> DataFrame:
    """Per session: rows, span, device of the earliest row, visit number and event-name flags."""
    ts, flags = F.col("event_timestamp"), ("purchase", "any_purchase", "cart", "searched")
    # Per device first: numbers are combined in place, while a device among the combined values would have all rows sorted.
    devices = identified_sessions(events).groupBy(*SESSION_KEY, F.col("device.category").alias("category"), ts.isNull().alias("undated")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(ts).alias("start_ts"),
        F.max(ts).alias("end_ts"),
        F.min(param("ga_session_number", "int")).alias("session_number"),
        flag(named("purchase")).alias("purchase"),
        flag(named(*PURCHASE_EVENTS)).alias("any_purchase"),
        flag(named("add_to_cart")).alias("cart"),
        flag(named("view_search_results")).alias("searched"),
    )
    return devices.groupBy(*SESSION_KEY).agg(
        F.sum("rows").alias("rows"),
        F.min("start_ts").alias("start_ts"),
        F.max("end_ts").alias("end_ts"),
        earliest(F.col("start_ts"), F.col("category")).alias("device_category"),
        F.min("session_number").alias("session_number"),
        *[F.max(name).alias(name) for name in flags],
    )


def new_vs_returning_sessions(events: DataFrame) -> DataFrame:
    """Sessions and purchase rate of first-visit, returning and unknown sessions per device.

    A visit number below 1 says nothing about the visitor, so such sessions are unknown too.
    """
    number = F.col("session_number")
    visitor = F.when(number == 1, "new").when(number > 1, "returning").otherwise("unknown")
    return (
        session_facts(events)
        .groupBy("device_category", visitor.alias("visitor_type"))
        .agg(F.count(F.lit(1)).alias("sessions"), F.sum("purchase").cast("bigint").alias("purchasing_sessions"))
        .withColumn("purchase_rate", try_ratio(F.col("purchasing_sessions"), F.col("sessions")))
    )


def cart_abandonment_by_device(events: DataFrame) -> DataFrame:
    """Per device: carting sessions, those that bought nothing and the abandonment rate."""
    return (
        session_facts(events)
        .filter(F.col("cart") == 1)
        .groupBy("device_category")
        .agg(
            F.count(F.lit(1)).alias("carting_sessions"),
            F.count(F.when(F.col("purchase") == 0, 1)).alias("abandoned_sessions"),
        )
        .withColumn("abandonment_rate", try_ratio(F.col("abandoned_sessions"), F.col("carting_sessions")))
    )


def session_length_distribution(events: DataFrame) -> DataFrame:
    """Sessions per event count, split by whether they purchased."""
    return (
        session_facts(events)
        .groupBy(F.col("rows").alias("event_count"), (F.col("purchase") == 1).alias("purchased"))
        .agg(F.count(F.lit(1)).alias("sessions"))
    )


def search_to_purchase_rate(events: DataFrame) -> DataFrame:
    """Purchase rate of sessions that searched versus those that did not; always two rows.

    One global aggregate produces both sides, which are then unpivoted, so an
    empty side still yields a row with 0 sessions.
    """
    facts = session_facts(events)
    searched = F.col("searched") == 1
    totals = facts.agg(
        F.count(F.when(searched, 1)).alias("s_n"),
        F.count(F.when(searched & (F.col("purchase") == 1), 1)).alias("s_p"),
        F.count(F.when(~searched, 1)).alias("n_n"),
        F.count(F.when(~searched & (F.col("purchase") == 1), 1)).alias("n_p"),
    )
    rows = F.array(
        F.struct(F.lit(True).alias("searched"), F.col("s_n").alias("sessions"), F.col("s_p").alias("purchasing_sessions")),
        F.struct(F.lit(False).alias("searched"), F.col("n_n").alias("sessions"), F.col("n_p").alias("purchasing_sessions")),
    )
    return totals.select(F.inline(rows)).withColumn(
        "purchase_rate", try_ratio(F.col("purchasing_sessions"), F.col("sessions"))
    )


def time_to_purchase(events: DataFrame) -> DataFrame:
    """Per purchasing session: start, first purchase, seconds and events before it.

    Rows meet the few purchasing sessions in one join on key and time only,
    whose result is grouped by the key it is already partitioned by.
    """
    base = identified_sessions(events).select(*SESSION_KEY, "event_timestamp", "event_name")
    ts, first = F.col("event_timestamp"), F.col("first_purchase_ts")
    purchasing = (
        base.groupBy(*SESSION_KEY)
        .agg(F.min(ts).alias("start_ts"), F.min(F.when(named(*PURCHASE_EVENTS), ts)).alias("first_purchase_ts"))
        .filter(first.isNotNull())
    )
    return (
        base.select(*SESSION_KEY, ts)
        .join(purchasing, list(SESSION_KEY))
        .groupBy(*SESSION_KEY, "start_ts", "first_purchase_ts")
        .agg(F.count_if(ts < first).alias("events_before_purchase"))
        .select(
            *SESSION_KEY,
            "start_ts",
            "first_purchase_ts",
            _duration_seconds(F.col("start_ts"), first).alias("seconds_to_purchase"),
            "events_before_purchase",
        )
    )


def funnel_by_source_medium(events: DataFrame) -> DataFrame:
    """Sessions reaching each funnel event per traffic source and medium.

    A session whose rows carry several (source, medium) pairs counts under each.
    """
    src = F.col("traffic_source.source").alias("source")
    med = F.col("traffic_source.medium").alias("medium")
    per = identified_sessions(events).groupBy(src, med, *SESSION_KEY).agg(
        *[flag(named(e)).alias(c) for c, e in zip(("viewed", "carted", "checked_out", "purchased"), FUNNEL_EVENTS)]
    )
    return (
        per.groupBy("source", "medium")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            *[F.sum(c).cast("bigint").alias(c) for c in ("viewed", "carted", "checked_out", "purchased")],
        )
        .withColumn("purchase_rate", try_ratio(F.col("purchased"), F.col("sessions")))
    )


def bounce_rate(events: DataFrame) -> DataFrame:
    """Percent of sessions (client and id present) with exactly one row of any name."""
    per = identified_sessions(events).groupBy(*SESSION_KEY).agg(F.count(F.lit(1)).alias("rows"))
    return per.agg(
        try_ratio(F.count(F.when(F.col("rows") == 1, 1)) * F.lit(100), F.count(F.lit(1))).alias("bounce_rate")
    )


def average_session_duration(events: DataFrame, as_of: dt.date | None = None, days: int = 90) -> DataFrame:
    """Mean of (last - first) event time over (client, session id) groups of the trailing range.

    A null client forms its own group per id. Durations are summed as whole
    microseconds in a decimal, so the mean does not depend on summation order.
    """
    base = with_session_id(trailing_days(events, as_of or dt.datetime.now(dt.timezone.utc), days)).filter(F.col("session_id").isNotNull())
    per = base.groupBy(*SESSION_KEY).agg((F.max("event_timestamp") - F.min("event_timestamp")).alias("d"))
    return per.agg(
        (F.sum(F.col("d").cast("decimal(38,0)")).cast("double") / F.count(F.lit(1)) / F.lit(MICROS_PER_SECOND)).alias(
            "average_session_duration_seconds"
        )
    )


def top_clients_by_events(events: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` clients with most rows, their share of all rows and events per session.

    The total comes from a one-row aggregate joined to the per-client rows.
    """
    total = events.agg(F.count(F.lit(1)).alias("total"))
    per = (
        with_session_id(events.filter(F.col("user_pseudo_id").isNotNull()))
        .groupBy("user_pseudo_id")
        .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("session_id").alias("sessions"))
    )
    ranked = top_k(per, "events", ["user_pseudo_id"], k)
    return ranked.crossJoin(F.broadcast(total)).select(
        "user_pseudo_id",
        "events",
        "sessions",
        try_ratio(F.col("events"), F.col("total")).alias("share"),
        try_ratio(F.col("events"), F.col("sessions")).alias("events_per_session"),
    ).orderBy(F.col("events").desc(), F.col("user_pseudo_id"))


UTM_KEYS = ("utm_source", "utm_medium", "utm_campaign")


def query_param(url: Column, name: str) -> Column:
    """Undecoded value of the first ``name=`` pair in the URL's query string, else null.

    The query string is the text after the first ``?`` and before ``#``.
    """
    pattern = rf"^[^?#]*\?(?:[^#]*?&)?{name}=([^&#]*)"
    return F.when(url.rlike(pattern), F.regexp_extract(url, pattern, 1))


def utm_campaign_performance(events: DataFrame) -> DataFrame:
    """Sessions, transactions and revenue per campaign tag of the landing URL."""
    landing = landing_and_exit(events).select(
        *SESSION_KEY, *[query_param(F.col("landing_page"), k).alias(k) for k in UTM_KEYS]
    )
    pairs = (
        identified_sessions(events.filter(named(*PURCHASE_EVENTS)))
        .select(*SESSION_KEY, F.col("ecommerce.transaction_id").alias("transaction_id"))
        .filter(F.col("transaction_id").isNotNull())
        .distinct()
    )
    sessions = landing.groupBy(*UTM_KEYS).agg(F.count(F.lit(1)).alias("sessions"))
    campaign_txns = (
        pairs.join(landing, list(SESSION_KEY))
        .select(*UTM_KEYS, "transaction_id")
        .distinct()
        .join(transaction_revenue(events), "transaction_id")
        .groupBy(*UTM_KEYS)
        .agg(F.count(F.lit(1)).alias("transactions"), F.sum(F.col("revenue_usd").cast(MONEY)).alias("revenue"))
    )
    return sessions.join(campaign_txns, [sessions[k].eqNullSafe(campaign_txns[k]) for k in UTM_KEYS], "left").select(
        *[sessions[k] for k in UTM_KEYS],
        "sessions",
        F.coalesce(F.col("transactions"), F.lit(0)).cast("bigint").alias("transactions"),
        F.coalesce(F.col("revenue"), F.lit(0).cast(MONEY)).cast("double").alias("revenue_usd"),
    )


def purchase_paths(events: DataFrame, as_of: dt.date | None = None, days: int = 90, k: int = 100) -> DataFrame:
    """Most frequent funnel-event sequences of (client, session id) groups ending in a purchase.

    Only funnel events are kept before grouping, and each group collects just
    (time, funnel position) pairs, so the one aggregate that must see a whole
    session carries two small numbers per funnel event.
    """
    position = F.array_position(F.array(*[F.lit(e) for e in FUNNEL_EVENTS]), F.col("event_name")).cast("int")
    base = with_session_id(trailing_days(events, as_of or dt.datetime.now(dt.timezone.utc), days).filter(named(*FUNNEL_EVENTS))).filter(
        F.col("session_id").isNotNull()
    )
    steps = F.array_sort(F.collect_list(F.struct(F.col("event_timestamp").alias("t"), position.alias("p"))))
    names = F.array(*[F.lit(e) for e in FUNNEL_EVENTS])
    per = base.groupBy(*SESSION_KEY).agg(steps.alias("steps")).select(
        "user_pseudo_id",
        F.array_join(F.transform(F.col("steps"), lambda s: F.get(names, s["p"] - 1)), " -> ").alias("event_sequence"),
    )
    paths = (
        per.filter(F.col("event_sequence").endswith(F.lit("purchase")))
        .groupBy("event_sequence")
        .agg(F.count("user_pseudo_id").alias("unique_user_sessions"), F.count(F.lit(1)).alias("sequence_count"))
    )
    return top_k(paths, "sequence_count", ["event_sequence"], k)


def session_durations(events: DataFrame) -> DataFrame:
    """Per session: duration in seconds and device of its earliest row."""
    return session_facts(events).select(
        *SESSION_KEY,
        "device_category",
        _duration_seconds(F.col("start_ts"), F.col("end_ts")).alias("duration_seconds"),
    )


def approx_session_duration_quantiles(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact session counts and approximate p50, p90, p99 durations per device.

    ``percentile_approx`` keeps a bounded quantile sketch per device and
    merges sketches map-side; its rank error is at most ``1/accuracy``.
    """
    q = F.percentile_approx("duration_seconds", [0.5, 0.9, 0.99], accuracy)
    return (
        session_durations(events)
        .groupBy("device_category")
        .agg(F.count(F.lit(1)).alias("sessions"), q.alias("q"))
        .select("device_category", "sessions", *[F.col("q")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))])
    )


__all__ = [
    "approx_session_duration_quantiles",
    "average_session_duration",
    "bounce_rate",
    "cart_abandonment_by_device",
    "exit_page_report",
    "funnel_by_source_medium",
    "landing_page_report",
    "new_vs_returning_sessions",
    "purchase_paths",
    "search_to_purchase_rate",
    "session_length_distribution",
    "session_table",
    "time_to_purchase",
    "top_clients_by_events",
    "transaction_ledger",
    "user_summary",
    "utm_campaign_performance",
]
