"""Golden tests on small hand-made rows for the export's tricky cases.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from clickfold.functions.params import param, param_number
from clickfold.operators import audience, funnel, products, search, sessions, usage
from clickfold.streaming.intraday import GAP_SESSIONS
from rows import event, frame, item, p

MIN = 60 * 1_000_000


def test_session_id_only_from_int_value(spark):
    rows = [
        event("page_view", 1, sid=7),
        event("page_view", 2, sid=None, params=[p("ga_session_id", s="7")]),
        event("page_view", 3, sid=None),
    ]
    out = frame(spark, rows).select(param("ga_session_id", "int").alias("s")).collect()
    assert [r.s for r in out] == [7, None, None]


def test_repeated_key_fails_the_lookup(spark):
    rows = [event("page_view", 1, params=[p("page_location", s="a"), p("page_location", s="b")])]
    with pytest.raises(Exception):
        frame(spark, rows).select(param("page_location")).collect()


def test_value_parameter_double_else_int(spark):
    rows = [
        event("purchase", 1, params=[p("value", d=2.5)]),
        event("purchase", 2, params=[p("value", i=3)]),
        event("purchase", 3, params=[p("value", s="x")]),
    ]
    got = [r.v for r in frame(spark, rows).select(param_number("value").alias("v")).collect()]
    assert got == [2.5, 3.0, None]


def test_summary_splits_sessions_by_date_and_device(spark):
    rows = [
        event("view_item", 1, day="20261015", device="mobile"),
        event("purchase", 2, day="20261016", device="mobile"),
        event("add_to_cart", 3, day="20261016", device="desktop"),
        event("ecommerce_purchase", 4, day="20261016", device="desktop"),
    ]
    summary = funnel.session_summary(frame(spark, rows), "20261001", "20261031")
    got = {(r.event_date, r.device_category): (r.viewed_item, r.added_to_cart, r.purchased) for r in summary.collect()}
    assert got == {
        ("20261015", "mobile"): (1, 0, 0),
        ("20261016", "mobile"): (0, 0, 1),
        ("20261016", "desktop"): (0, 1, 0),
    }


def test_funnel_rates_are_not_clamped(spark):
    rows = [
        event("add_to_cart", 1, user="a", sid=1),
        event("add_to_cart", 2, user="b", sid=2),
        event("view_item", 3, user="c", sid=3),
    ]
    steps = funnel.funnel_diagnostics(funnel.session_summary(frame(spark, rows)))
    cart = steps.filter(F.col("step") == "add_to_cart").first()
    assert (cart.sessions_at_step, cart.sessions_completed_step) == (1, 2)
    assert cart.step_conversion_rate == 2.0 and cart.step_dropoff_rate == -1.0
    assert steps.count() == 4


def test_abandonment_rules(spark):
    rows = [
        # bought in the same session, even before the add: not abandoned
        event("purchase", 1, user="a", sid=1, items=[item("m1", "Mug")]),
        event("add_to_cart", 2, user="a", sid=1, items=[item("m1", "Mug")]),
        # added twice in another session: two abandoned lines
        event("add_to_cart", 3, user="a", sid=2, items=[item("m1", "Mug")]),
        event("add_to_cart", 4, user="a", sid=2, items=[item("m1", "Mug")]),
        # a null client never matches a purchase
        event("add_to_cart", 5, user=None, sid=3, items=[item("t1", "Tee")]),
        event("purchase", 6, user=None, sid=3, items=[item("t1", "Tee")]),
        # a null item id survives but counts 0
        event("add_to_cart", 7, user="b", sid=4, items=[item(None, "Gift card")]),
    ]
    got = {r.item_name: r.added_to_cart_no_purchase_count for r in products.abandoned_cart_items(frame(spark, rows)).collect()}
    assert got == {"Mug": 2, "Tee": 1, "Gift card": 0}


def test_top_k_ties_go_to_smaller_name_nulls_first(spark):
    rows = [event("view_item", i, items=[item(str(i), n)]) for i, n in enumerate(["b", "a", None, "c"])]
    got = [r.item_name for r in products.top_viewed_items(frame(spark, rows), k=3).collect()]
    assert got == [None, "a", "b"]


def test_purchase_paths_order_and_tail(spark):
    day = "20261120"
    rows = [
        event("add_to_cart", 5, day=day, user="a", sid=1),
        event("view_item", 5, day=day, user="a", sid=1),
        event("purchase", 9, day=day, user="a", sid=1),
        # ends with a view after the purchase: left out
        event("purchase", 1, day=day, user="b", sid=2),
        event("view_item", 2, day=day, user="b", sid=2),
        # null client: counted in sequence_count, not in unique_user_sessions
        event("view_item", 1, day=day, user=None, sid=3),
        event("add_to_cart", 2, day=day, user=None, sid=3),
        event("purchase", 3, day=day, user=None, sid=3),
    ]
    out = sessions.purchase_paths(frame(spark, rows), dt.date(2026, 11, 20)).collect()
    assert [(r.event_sequence, r.unique_user_sessions, r.sequence_count) for r in out] == [
        ("view_item -> add_to_cart -> purchase", 1, 2)
    ]


def test_bounce_rate_counts_rows_of_any_name(spark):
    rows = [
        event("scroll", 1, user="a", sid=1),
        event("page_view", 1, user="b", sid=2),
        event("page_view", 2, user="b", sid=2),
        event("page_view", 3, user=None, sid=3),
    ]
    assert sessions.bounce_rate(frame(spark, rows)).first()[0] == 50.0


def _gap_brute(rows, gap):
    out = set()
    by = {}
    for user, ts, name in rows:
        by.setdefault(user, []).append((ts, name))
    for user, seq in by.items():
        seq.sort()
        start, last, n, bought = None, None, 0, False
        for ts, name in seq:
            if last is not None and ts - last > gap:
                out.add((user, start, last, n, bought))
                start, n, bought = None, 0, False
            if start is None:
                start = ts
            last, n, bought = ts, n + 1, bought or name == "purchase"
        out.add((user, start, last, n, bought))
    return out


def test_inactivity_sessions_match_a_plain_scan(spark):
    rng = random.Random(11)
    rows = []
    for user in ("u1", "u2", "u3"):
        t = 0
        for _ in range(120):
            t += rng.choice([0, 1, 5, 29, 30, 31, 90]) * MIN
            rows.append(event(rng.choice(["page_view", "purchase"]), t, user=user))
    df = frame(spark, rows)
    got = {
        (r.user_pseudo_id, r.session_start, r.session_end, r.events, r.purchased)
        for r in GAP_SESSIONS.of(df).collect()
    }
    assert got == _gap_brute([(r["user_pseudo_id"], r["event_timestamp"], r["event_name"]) for r in rows], 30 * MIN)


def test_rolling_active_users_match_brute_force(spark):
    rng = random.Random(3)
    days = [dt.date(2026, 9, 1) + dt.timedelta(days=d) for d in range(60)]
    rows = [(f"u{rng.randrange(15)}", rng.choice(days)) for _ in range(200)]
    events = frame(spark, [event("page_view", i, user=u, day=d.strftime("%Y%m%d")) for i, (u, d) in enumerate(rows)])
    got = {r.event_date: (r.dau, r.wau, r.mau) for r in audience.rolling_active_users(events).collect()}
    present = {d for _, d in rows}
    for d in present:
        def active(width):
            return len({u for u, x in rows if d - dt.timedelta(days=width - 1) <= x <= d})

        assert got[d.strftime("%Y%m%d")] == (active(1), active(7), active(28))
    assert len(got) == len(present)


def test_normalised_terms_merge_case_and_spacing():
    assert search.normalise_term("  Tasse   à CAFÉ ") == "tasse à café"
    assert search.normalise_term("ＭＵＧ") == "mug"
    assert search.normalise_term("Straße") == "strasse"
    assert search.normalise_term(" \t ") is None
    assert search.normalise_term("cafe") != search.normalise_term("café")


def test_fingerprint_ignores_case_comments_and_literals(spark):
    queries = [
        "SELECT a FROM t WHERE x = 'abc' AND y = 12 -- note",
        "select a\n  from t\nwhere x = 'zz' and y = 7",
        "SELECT a FROM t2 WHERE x = 'q' AND y = 3",
    ]
    df = spark.createDataFrame([(q,) for q in queries], "query string")
    got = [r.f for r in df.select(usage.query_fingerprint(F.col("query")).alias("f")).collect()]
    assert got[0] == got[1] == "select a from t where x = ? and y = ?"
    assert got[2] == "select a from t2 where x = ? and y = ?"
