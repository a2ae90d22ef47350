"""Product reports: item lines, view and cart rankings, cart abandonment, name variants.

Item arrays are unnested with ``inline(arrays_zip(...))`` over just the item
fields a report needs, so the Parquet reader decodes only those leaves.
Events without items produce no lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickfold.operators.common import named, top_k, with_session_id


def item_rows(events: DataFrame) -> DataFrame:
    """One row per product line with its event context and 0-based position."""
    base = with_session_id(events)
    return base.select(
        "table_suffix",
        "event_timestamp",
        "event_name",
        "user_pseudo_id",
        "session_id",
        F.posexplode("items").alias("item_position", "item"),
    ).select(
        "table_suffix",
        "event_timestamp",
        "event_name",
        "user_pseudo_id",
        "session_id",
        F.col("item_position").cast("int").alias("item_position"),
        "item.item_id",
        "item.item_name",
        "item.item_category",
        "item.price",
        "item.quantity",
    )


def item_names(events: DataFrame, event_name: str) -> DataFrame:
    """Item names of every line on ``event_name`` rows (repeats kept)."""
    return events.filter(named(event_name)).select(F.explode(F.col("items")["item_name"]).alias("item_name"))


def item_counts(events: DataFrame, event_name: str, measure: str) -> DataFrame:
    return item_names(events, event_name).groupBy("item_name").agg(F.count(F.lit(1)).alias(measure))


def top_viewed_items(events: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` item names with most lines on ``view_item`` events."""
    return top_k(item_counts(events, "view_item", "view_count"), "view_count", ["item_name"], k)


def top_carted_items(events: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` item names with most lines on ``add_to_cart`` events; quantity is ignored."""
    return top_k(item_counts(events, "add_to_cart", "add_to_cart_count"), "add_to_cart_count", ["item_name"], k)


def _lines(events: DataFrame, event_name: str, fields: list[str]) -> DataFrame:
    base = with_session_id(events.filter(named(event_name)))
    zipped = F.arrays_zip(*[F.col("items")[f].alias(f) for f in fields])
    return base.select("user_pseudo_id", "session_id", F.inline(zipped))


def abandoned_cart_counts(events: DataFrame) -> DataFrame:
    """Abandoned cart lines per item name.

    A cart line is abandoned unless a purchase line of the same client,
    session id and item id exists (all non-null) anywhere in the session.
    Repeated adds each count; lines with a null item id stay but add 0.
    Cart lines are pre-counted per (client, session, item) before the
    anti-join so the shuffle carries one row per distinct line, and the
    purchase side drops null keys (they can never match) before shuffling.
    """
    keys = ["user_pseudo_id", "session_id", "item_id"]
    carts = (
        _lines(events, "add_to_cart", ["item_id", "item_name"])
        .groupBy(*keys, "item_name")
        .agg(F.count("item_id").alias("n"))
    )
    bought = _lines(events, "purchase", ["item_id"]).dropna(subset=keys).select(*keys).distinct()
    return (
        carts.join(bought, keys, "left_anti")
        .groupBy("item_name")
        .agg(F.sum("n").cast("bigint").alias("added_to_cart_no_purchase_count"))
    )


def abandoned_cart_items(events: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` item names with most abandoned cart lines."""
    counts = abandoned_cart_counts(events)
    return top_k(counts, "added_to_cart_no_purchase_count", ["item_name"], k)


def abandoned_cart_with_views(events: DataFrame, k: int = 10) -> DataFrame:
    """:func:`abandoned_cart_items` plus each name's total view lines (0 if never viewed).

    Views are counted per name before the join, so the join is between two
    per-name aggregates. A null name never matches and gets 0 views.
    """
    views = item_counts(events, "view_item", "total_view_count")
    joined = abandoned_cart_counts(events).join(views, "item_name", "left").select(
        "item_name",
        "added_to_cart_no_purchase_count",
        F.coalesce(F.col("total_view_count"), F.lit(0)).cast("bigint").alias("total_view_count"),
    )
    return top_k(joined, "added_to_cart_no_purchase_count", ["item_name"], k)


def item_name_variants(events: DataFrame) -> DataFrame:
    """Per item id: lines, distinct stored names, most frequent name and lines without a name."""
    lines = events.select(F.inline(F.arrays_zip(F.col("items")["item_id"].alias("item_id"), F.col("items")["item_name"].alias("item_name"))))
    per_name = lines.filter(F.col("item_id").isNotNull()).groupBy("item_id", "item_name").agg(F.count(F.lit(1)).alias("n"))
    # Most frequent name first, then smallest name: minimum of (-count, name).
    best = F.min(F.when(F.col("item_name").isNotNull(), F.struct((-F.col("n")).alias("c"), F.col("item_name").alias("v"))))
    return per_name.groupBy("item_id").agg(
        F.sum("n").cast("bigint").alias("lines"),
        F.count("item_name").alias("name_variants"),
        best["v"].alias("main_name"),
        F.coalesce(F.sum(F.when(F.col("item_name").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_name_lines"),
    )


def approx_top_items(events: DataFrame, support: float = 0.0075) -> DataFrame:
    """Item names whose view lines exceed ``support`` of all view lines, with their counts.

    The catalogue is small and does not grow with traffic, so a map-side
    combined count per name is a single cheap pass and its estimate is exact
    (which satisfies any additive error bound). The total is a one-row
    aggregate of the same counts, joined back without leaving Spark.
    """
    counts = item_counts(events, "view_item", "est_views")
    total = counts.agg(F.sum("est_views").alias("total"))
    return (
        counts.crossJoin(F.broadcast(total))
        .filter(F.col("est_views") > F.col("total") * F.lit(support))
        .select("item_name", "est_views")
    )
