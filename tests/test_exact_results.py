"""Results that must be exact where a rounded or dropped value is easy to miss. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clickfold.operators import funnel, graphs, sessions, usage
from clickfold.operators.common import row_digest
from clickfold.operators.components import connected_components
from rows import event, frame, p


def test_percentages_are_rounded_once(spark):
    rows = [("desktop", "view_item", 160, 23), ("desktop", "purchase", 0, 0), ("mobile", "view_item", 4, 5)]
    steps = spark.createDataFrame(rows, "device_category string, step string, sessions_at_step long, sessions_completed_step long")
    found = {(r[0], r[1]): (r[4], r[5]) for r in funnel.funnel_percent_report(steps).collect()}
    assert found == {("desktop", "view_item"): (14.38, 85.63), ("desktop", "purchase"): (None, None), ("mobile", "view_item"): (125.0, -25.0)}


def test_quota_is_rounded_once(spark):
    day = dt.datetime(2026, 11, 5, tzinfo=dt.timezone.utc)
    jobs = spark.createDataFrame([("QUERY", day, 1_004_999_999)], "job_type string, creation_time timestamp, total_bytes_processed long")
    assert tuple(usage.monthly_quota_usage(jobs, day).first()) == (1.0, 0.1)


def test_sessions_with_an_impossible_number_are_unknown(spark):
    events = frame(spark, [event("page_view", 1, params=[p("ga_session_number", i=0)])])
    assert [(r.visitor_type, r.sessions) for r in sessions.new_vs_returning_sessions(events).collect()] == [("unknown", 1)]


def test_components_of_a_long_chain(spark):
    chain = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    others = spark.createDataFrame([(900, 901), (901, 900), (950, 950), (None, 3)], "a long, b long")
    found = {r.node: r.component for r in connected_components(chain.unionByName(others), "a", "b").collect()}
    assert found == {**{i: 0 for i in range(301)}, 900: 900, 901: 900}


def test_clients_are_linked_by_shared_session_ids(spark):
    pairs = [("1.1", 1), ("1.2", 1), ("1.2", 2), ("1.3", 2), ("1.4", 3)]
    found = graphs.shared_session_components(frame(spark, [event("page_view", i, user=u, sid=s) for i, (u, s) in enumerate(pairs)])).collect()
    assert {r.user_pseudo_id: (r.component, r.component_size) for r in found} == {"1.1": ("1.1", 3), "1.2": ("1.1", 3), "1.3": ("1.1", 3), "1.4": ("1.4", 1)}


def test_row_digests_tell_similar_rows_apart(spark):
    # Made-up rows whose values read alike when written in a row.
    alike = [
        event("page_view", 1, params=[p("a", "b"), p("c", None)]),
        event("page_view", 1, params=[p("a", "b"), p("c", "null")]),
        event("page_view", 1, params=[p("a", "b, null, null}}, {c, {null")]),
        event("page_view", 1, user=None),
        event("page_view", 1, user="null"),
    ]
    found = frame(spark, alike + alike).select(row_digest().alias("d"))
    assert found.distinct().count() == len(alike)
