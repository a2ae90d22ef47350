"""Approximate reports stay within their error bounds; models beat chance on held-out data."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clickfold.operators import audience, products, sessions
from clickfold.plans import tables


@pytest.fixture(scope="module")
def events(spark, data_dir):
    return tables.events(spark, str(data_dir / "sf0.01"))


def test_approx_daily_users_within_five_percent(events):
    approx = audience.approx_daily_users(events)
    exact = events.groupBy("event_date").agg(F.count_distinct("user_pseudo_id").alias("exact"))
    for r in approx.join(exact, "event_date").collect():
        assert abs(r.approx_users - r.exact) <= 0.05 * r.exact


def test_approx_quantiles_rank_bounds(events):
    durations = sessions.session_durations(events)
    got = sessions.approx_session_duration_quantiles(events).collect()
    for row in got:
        values = sorted(
            r.duration_seconds for r in durations.filter(F.col("device_category").eqNullSafe(row.device_category)).collect()
        )
        n = len(values)
        assert row.sessions == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks)


def test_approx_top_items_bounds(events):
    lines = products.item_counts(events, "view_item", "c")
    total = lines.agg(F.sum("c")).first()[0]
    exact = {r.item_name: r.c for r in lines.collect()}
    got = {r.item_name: r.est_views for r in products.approx_top_items(events).collect()}
    for name, c in exact.items():
        if c > 0.01 * total:
            assert name in got
        if c < 0.005 * total:
            assert name not in got
    for name, est in got.items():
        assert exact[name] <= est <= exact[name] + 0.001 * total
