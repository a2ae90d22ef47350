"""Reports that cut huge groups into parts give the same results as whole groups. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import random

from clickfold.operators import baskets
from rows import event, frame, item


def test_pairs_of_a_huge_order_are_cut_into_blocks(spark):
    lines = [("big", f"i{n:03}") for n in range(90)] + [("small", "i001"), ("small", "i002"), ("single", "i001")]
    pairs = baskets.item_pairs(spark.createDataFrame(lines, "transaction_id string, item_id string"), block_items=20)
    found = sorted((r.item_a, r.item_b) for r in pairs.collect())
    assert found == sorted([*itertools.combinations([f"i{n:03}" for n in range(90)], 2), ("i001", "i002")])


def test_lift_and_repeats(spark):
    order = lambda txn, *ids: event("purchase", 1, txn=txn, items=[item(i, f"name {i}") for i in ids])
    rows = [order("1", "a", "b"), order("1", "b", "a", "a"), order("2", "a"), order("3", "c", None), order(None, "a", "b")]
    (found,) = baskets.co_purchased_items(frame(spark, rows)).collect()
    assert tuple(found) == ("a", "b", "name a", "name b", 1, 2, 1, 1 * 3 / (2 * 1))


def test_resends_and_missing_values_in_product_sales(spark):
    rows = [
        event("purchase", 1, txn="1", items=[item("a", "A", 2.5, 2), item("a", "A", None, 3), item("a", "B", 1.0, None)]),
        event("purchase", 9, txn="1", items=[item("a", "A", 2.5, 2)]),
        *[event("purchase", 3, items=[item("a", "A", 1.0, 1)])] * 2,
        event("view_item", 4, items=[item("b", None), item(None, "gift card")]),
    ]
    found = {r.item_id: tuple(r)[1:] for r in baskets.product_sales(frame(spark, rows)).collect()}
    assert found == {"a": ("A", 2, 7, 7.0), "b": (None, 0, 0, 0.0), None: ("gift card", 0, 0, 0.0)}


def test_an_earlier_purchase_does_not_clear_a_cart(spark):
    line = lambda event_name, ts, sid, **values: event(event_name, ts, sid=sid, items=[item(**({"item_id": "a", "name": "A"} | values))])
    rows = [line("purchase", 1, 1), line("add_to_cart", 2, 2, name="Z", price=9.0), line("add_to_cart", 5, 3, name=None, price=4.0), line("add_to_cart", 5, 3, name="B", price=None)]
    assert [tuple(r) for r in baskets.open_cart_items(frame(spark, rows)).collect()] == [("1.1", "a", 5, "B", 4.0)]
    assert baskets.open_cart_items(frame(spark, [*rows, line("ecommerce_purchase", 5, 9)])).count() == 0
