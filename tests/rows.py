"""Builders for small hand-made event rows in the export's nested schema."""

from __future__ import annotations

from clickfold.sources.events import EVENT_SCHEMA


def p(key, s=None, i=None, d=None):
    return {"key": key, "value": {"string_value": s, "int_value": i, "double_value": d}}


def item(item_id, name, price=10.0, qty=1, category="Mugs"):
    return {"item_id": item_id, "item_name": name, "item_category": category, "price": price, "quantity": qty}


def event(
    name,
    ts,
    user="1.1",
    sid=100,
    day="20261015",
    suffix=None,
    params=None,
    items=(),
    source="google",
    medium="organic",
    device="desktop",
    country="United States",
    region="California",
    txn=None,
    revenue=None,
):
    bag = list(params or [])
    if sid is not None:
        bag.insert(0, p("ga_session_id", i=sid))
    return {
        "event_date": day,
        "event_timestamp": ts,
        "event_name": name,
        "event_params": bag,
        "user_pseudo_id": user,
        "items": list(items),
        "traffic_source": {"source": source, "medium": medium},
        "device": {"category": device, "operating_system": "Linux", "language": "en"},
        "geo": {"country": country, "region": region},
        "ecommerce": None if txn is None and revenue is None else {
            "transaction_id": txn, "purchase_revenue_in_usd": revenue, "total_item_quantity": 1
        },
        "platform": "WEB",
        "table_suffix": suffix or day,
    }


def frame(spark, rows):
    return spark.createDataFrame(rows, EVENT_SCHEMA)
