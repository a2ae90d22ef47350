"""Reports that read what came before a row, against plain loops. All rows are made up for the tests."""

from __future__ import annotations

import random

import pytest

from clickfold.operators import search
from clickfold.streaming import intraday
from rows import event, frame, item, p

HOUR = 3_600 * 1_000_000


def test_search_outcomes_equal_a_plain_loop(spark):
    rng = random.Random(3)
    names = ["view_search_results", "view_item", "add_to_cart", "purchase", "ecommerce_purchase", "scroll"]
    terms = ["Mug", " mug ", "ｍｕｇ", "Straße", "STRASSE", "red  cap", "", None]
    rows = []
    for _ in range(300):
        name, term = rng.choice(names), rng.choice(terms)
        params = [p("search_term", s=term)] if term is not None else []
        rows.append(event(name, rng.randint(0, 40) * HOUR // 3, user=rng.choice(["1.1", "2.2", None]), sid=rng.choice([1, 2, 3, None]), params=params))
    rows += rows[:40]

    expected, sessions = {}, {}
    for row in rows:
        ids = [q["value"]["int_value"] for q in row["event_params"] if q["key"] == "ga_session_id"]
        if row["user_pseudo_id"] and ids:
            typed = [q["value"]["string_value"] for q in row["event_params"] if q["key"] == "search_term"]
            sessions.setdefault((row["user_pseudo_id"], ids[0]), []).append((row["event_timestamp"], row["event_name"], search.normalise_term(typed[0]) if typed else None))
    for steps in sessions.values():
        for ts, term in {(t, term) for t, name, term in steps if name == "view_search_results" and term}:
            end = min((t for t, name, _ in steps if t > ts and name == "view_search_results"), default=float("inf"))
            after = {name for t, name, _ in steps if ts < t <= end}
            seen = [1, "view_item" in after, "add_to_cart" in after, bool(after & {"purchase", "ecommerce_purchase"}), not after]
            expected[term] = [a + b for a, b in zip(expected.get(term, [0] * 5), seen)]
    found = search.search_outcomes(frame(spark, rows)).collect()
    assert set(expected) == {"mug", "strasse", "red cap"}
    assert {r.term: list(r)[1:] for r in found} == expected


def test_a_purchase_empties_the_cart_and_stops_reminders(spark):
    add = lambda hours, *ids: event("add_to_cart", int(hours * HOUR), items=[item(i, i) for i in ids])
    rows = [
        add(0, "b", "a"), add(0, "b", "a"), add(3, "c", None), add(4, "d"),  # 4 is exactly an hour after 3
        event("purchase", 6 * HOUR), add(6, "x"), add(8), event("scroll", 9 * HOUR, user=None),
        add(8.5, "late") | {"user_pseudo_id": "2.2"},
    ]
    found = {(r.user_pseudo_id, r.last_added_ts / HOUR): r.item_ids for r in intraday.CART_REMINDERS.of(frame(spark, rows)).collect()}
    assert found == {("1.1", 0.0): ["a", "b"], ("1.1", 4.0): ["a", "b", "c", "d"], ("1.1", 8.0): []}


def test_cart_summaries_merge_in_any_order(spark):
    rng = random.Random(7)
    rows = [event(rng.choice(["add_to_cart", "purchase", "scroll"]), rng.randint(0, 90) * HOUR // 2, user=rng.choice(["1.1", "2.2"]), items=[item(rng.choice("abcd"), "x")]) for _ in range(60)]
    report = intraday.CART_REMINDERS
    parts = [report.summarise(frame(spark, rows[n::3])) for n in (2, 0, 1)]
    merged = report.merge(report.merge(parts[0].unionByName(parts[1])).unionByName(parts[2]))
    expected = sorted(map(tuple, report.of(frame(spark, rows)).collect()))
    assert expected and sorted(map(tuple, report.present(merged).collect())) == expected
