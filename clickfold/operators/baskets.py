"""Products across orders and carts: bought together, sold, or still waiting in a cart.

An order is a transaction id, however many rows were sent for it. All reports
reduce events to one row per product and order, or per product and client,
before anything is joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickfold.operators.common import MONEY, PURCHASE_EVENTS, named, row_digest

#: Products of an order that one task pairs with as many others. Larger orders are cut into blocks.
BLOCK_ITEMS = 1000


def product_names(events: DataFrame) -> DataFrame:
    """``item_id, item_name``: the most frequent name of every product in the log, a null id included (ties: the smallest name)."""
    lines = events.select(F.inline(F.arrays_zip(F.col("items")["item_id"].alias("item_id"), F.col("items")["item_name"].alias("item_name"))))
    counted = lines.groupBy("item_id", "item_name").agg(F.count(F.lit(1)).alias("n"))
    best = F.min(F.when(F.col("item_name").isNotNull(), F.struct((-F.col("n")).alias("c"), F.col("item_name").alias("v"))))
    return counted.groupBy("item_id").agg(best["v"].alias("item_name"))


def ordered_items(events: DataFrame) -> DataFrame:
    """``transaction_id, item_id``: each product of each order once; rows without either are left out."""
    bought = events.filter(named(*PURCHASE_EVENTS) & F.col("ecommerce.transaction_id").isNotNull())
    lines = bought.select(F.col("ecommerce.transaction_id").alias("transaction_id"), F.explode(F.col("items")["item_id"]).alias("item_id"))
    return lines.filter(F.col("item_id").isNotNull()).distinct()


def item_pairs(lines: DataFrame, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """``item_a, item_b`` for every two products of an order, the smaller id first.

    An order of more than ``block_items`` products is cut into blocks. Every
    two of its blocks meet in a group of their own, so that no task pairs all
    products of a huge order.
    """
    sizes = lines.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("size"))
    large = sizes.filter(F.col("size") > block_items).select("transaction_id", F.ceil(F.col("size") / block_items).alias("blocks"))
    cut = lines.join(large, "transaction_id", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    cut = cut.withColumn("own", F.pmod(F.xxhash64("item_id"), F.col("blocks")))
    lower = cut.select("transaction_id", F.col("item_id").alias("a"), F.col("own").alias("low"), F.explode(F.expr("sequence(own, blocks - 1)")).alias("high"))
    upper = cut.select("transaction_id", F.col("item_id").alias("b"), F.explode(F.expr("sequence(0L, own)")).alias("low"), F.col("own").alias("high"))
    met = lower.join(upper, ["transaction_id", "low", "high"]).filter("low < high or a < b")
    return met.select(F.least("a", "b").alias("item_a"), F.greatest("a", "b").alias("item_b"))


def co_purchased_items(events: DataFrame, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """Products bought together: orders with both, with either, and how much more often than by chance (``lift``)."""
    lines = ordered_items(events)
    both = item_pairs(lines, block_items).groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("orders_both"))
    products = lines.groupBy("item_id").agg(F.count(F.lit(1)).alias("orders")).join(product_names(events), "item_id")
    orders = lines.select("transaction_id").distinct().agg(F.count(F.lit(1)).alias("all_orders"))
    side = lambda s: products.select(F.col("item_id").alias(f"item_{s}"), F.col("item_name").alias(f"name_{s}"), F.col("orders").alias(f"orders_{s}"))
    # The number of orders is a single row.
    counted = both.join(side("a"), "item_a").join(side("b"), "item_b").crossJoin(F.broadcast(orders))
    number = lambda name: F.col(name).cast("double")
    lift = number("orders_both") * number("all_orders") / (number("orders_a") * number("orders_b"))
    return counted.select("item_a", "item_b", "name_a", "name_b", "orders_both", "orders_a", "orders_b", lift.alias("lift"))


def first_deliveries(events: DataFrame) -> DataFrame:
    """Purchase rows without repeats and resends, as ``transaction_id, digest, items``.

    Equal rows count once. Of rows that share a transaction id only those of
    its earliest time stay; rows without one are never resends.
    """
    bought = events.filter(named(*PURCHASE_EVENTS))
    rows = bought.select(F.col("ecommerce.transaction_id").alias("transaction_id"), "event_timestamp", row_digest().alias("digest"), "items")
    first = bought.groupBy(F.col("ecommerce.transaction_id").alias("transaction_id")).agg(F.min("event_timestamp").alias("event_timestamp"))
    sent_once = rows.filter("transaction_id is null").unionByName(rows.join(first, ["transaction_id", "event_timestamp"], "left_semi"))
    return sent_once.dropDuplicates(["digest"]).select("transaction_id", "digest", "items")


def product_sales(events: DataFrame) -> DataFrame:
    """Orders, units and sales value of every product in the log; 0 for those never sold.

    A sale without a transaction id is an order of its own. A missing quantity counts as one, a line without a price adds no value.
    """
    # A row without a transaction id is told apart by its digest.
    order = F.coalesce(F.col("transaction_id").cast("binary"), F.concat(F.lit("no id").cast("binary"), "digest"))
    lines = first_deliveries(events).select(F.col("transaction_id").isNull().alias("unnamed"), order.alias("order"), F.explode("items").alias("item"))
    quantity = F.coalesce("item.quantity", F.lit(1))
    value = (F.col("item.price") * quantity).cast(MONEY)
    per_order = lines.groupBy(F.col("item.item_id").alias("sold_id"), "unnamed", "order").agg(F.sum(quantity).alias("units"), F.sum(value).alias("value"))
    sold = per_order.groupBy("sold_id").agg(F.count(F.lit(1)).alias("orders"), F.sum("units").alias("units"), F.sum("value").alias("value"))
    return product_names(events).join(sold, F.col("item_id").eqNullSafe(F.col("sold_id")), "left").select(
        "item_id",
        "item_name",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
        F.coalesce(F.col("value").cast("double"), F.lit(0.0)).alias("sales_value"),
    )


def open_cart_items(events: DataFrame) -> DataFrame:
    """Products that clients put in a cart and have not bought since, in whichever session.

    One aggregate finds each product's latest add and latest purchase per
    client, so a busy client is combined before the shuffle.
    """
    kept = events.filter(named("add_to_cart", *PURCHASE_EVENTS) & F.col("user_pseudo_id").isNotNull())
    fields = F.arrays_zip(*(F.col("items")[name].alias(name) for name in ("item_id", "item_name", "price")))
    lines = kept.select("user_pseudo_id", "event_name", "event_timestamp", F.inline(fields)).filter(F.col("item_id").isNotNull())
    added = F.when(named("add_to_cart"), F.col("event_timestamp"))
    of_add = lambda name: F.when(named("add_to_cart"), F.struct((-F.col("event_timestamp")).alias("t"), F.col(name).isNull().alias("n"), F.col(name).alias("v")))
    per_item = lines.groupBy("user_pseudo_id", "item_id").agg(
        F.max(added).alias("last_added_ts"),
        F.max(F.when(named(*PURCHASE_EVENTS), F.col("event_timestamp"))).alias("last_bought_ts"),
        # The latest add comes first, then the smallest value that is not null.
        F.min(of_add("item_name"))["v"].alias("item_name"),
        F.min(of_add("price"))["v"].alias("price"),
    )
    waiting = per_item.filter("last_added_ts is not null and (last_bought_ts is null or last_bought_ts < last_added_ts)")
    return waiting.select("user_pseudo_id", "item_id", "last_added_ts", "item_name", "price")
