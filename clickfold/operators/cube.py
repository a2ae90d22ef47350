"""The dashboard's figures for every combination of its filters."""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickfold.operators.common import FUNNEL_EVENTS, MONEY, PURCHASE_EVENTS, flag, named, transaction_revenue, with_session_id

FILTERS = ("event_date", "source", "medium", "device_category")
REACHED = dict(zip(("viewed", "carted", "checked_out", "purchased"), FUNNEL_EVENTS))


def _cells(rows: DataFrame, filters: tuple[str, ...], *keys: str):
    """Group by every subset of ``filters`` and by ``keys``."""
    subsets = [[*subset, *keys] for size in range(len(filters) + 1) for subset in itertools.combinations(filters, size)]
    return rows.groupingSets(subsets, *filters, *keys)


def _subset(filters: tuple[str, ...]) -> list[Column]:
    """The names of a cell's filters, null for those it leaves out: a null in the filter's own column may be a stored value."""
    return [F.when(F.grouping(name) == 0, F.lit(name)) for name in filters]


def _only_row(*keys: str) -> Column:
    return F.count(F.lit(1)).over(Window.partitionBy(*keys)) == 1


def _session_counts() -> list[Column]:
    """Counts of a group of rows: a session that kept its id counts once, rows without an id add up."""
    repeated = F.col("session_id").isNotNull()
    return [F.when(repeated, F.max(name)).otherwise(F.sum(name)).alias(name) for name in ("sessions", *REACHED)]


def _traffic(visits: DataFrame) -> DataFrame:
    """Distinct clients and sessions per cell, from one row per filter values, client and session.

    Repeating every row for all subsets would multiply the table. But a session with a single
    row adds to each cell just as it is, and so does a client with a single source, medium and
    device on a day, or over all days. Their ids are dropped and their rows summed first. Only
    clients and sessions found in several rows are repeated by id, to be counted once per cell.
    """
    day, *profile = FILTERS
    ids = ["user_pseudo_id", "session_id"]
    # Rows without a session need no count; their filter values keep them from meeting in one task.
    apart = F.when(F.col("session_id").isNull(), F.xxhash64(*FILTERS))
    sessions = visits.withColumns({"sessions": F.col("session_id").isNotNull().cast("int"), "apart": apart})
    sessions = sessions.withColumn("session_id", F.when(~_only_row(*ids, "apart"), F.col("session_id")))

    clients = _cells(sessions, (day,), *profile, *ids).agg(*[name.alias("dated") for name in _subset((day,))], *_session_counts())
    clients = clients.withColumn("alone", _only_row("dated", day, "user_pseudo_id")).withColumns(
        {"users": (F.col("alone") & F.col("user_pseudo_id").isNotNull()).cast("int"), **{name: F.when(~F.col("alone"), F.col(name)) for name in ids}}
    )
    summed = clients.groupBy("dated", *FILTERS, *ids).agg(F.sum("users").alias("users"), *_session_counts())

    cell = ["filters", *FILTERS]
    names = F.concat_ws(",", "dated", *_subset(tuple(profile))).alias("filters")
    repeated = _cells(summed, tuple(profile), "dated", day, *ids).agg(names, F.sum("users").alias("users"), *_session_counts())
    counts = [F.sum(name).alias(name) for name in ("sessions", *REACHED)]
    users = repeated.groupBy(*cell, "user_pseudo_id").agg(F.sum("users").alias("users"), *counts)
    return users.groupBy(*cell).agg((F.count("user_pseudo_id") + F.sum("users")).alias("users"), *counts)


def dashboard_cube(events: DataFrame) -> DataFrame:
    """Users, sessions, funnel reach, orders and revenue for every subset of the filters and all values that occur."""
    names = F.concat_ws(",", *_subset(FILTERS)).alias("filters")
    cell = ["filters", *FILTERS]
    filtered = with_session_id(events).withColumns(
        {"source": F.col("traffic_source.source"), "medium": F.col("traffic_source.medium"), "device_category": F.col("device.category")}
    )
    session = F.when(F.col("user_pseudo_id").isNotNull(), F.col("session_id"))
    visits = filtered.withColumn("session_id", session).groupBy(*FILTERS, "user_pseudo_id", "session_id").agg(
        *[flag(named(event) & session.isNotNull()).alias(name) for name, event in REACHED.items()]
    )
    traffic = _traffic(visits)

    bought = filtered.filter(named(*PURCHASE_EVENTS) & F.col("ecommerce.transaction_id").isNotNull())
    orders = bought.select(*FILTERS, F.col("ecommerce.transaction_id").alias("transaction_id")).distinct().join(transaction_revenue(events), "transaction_id")
    placed = _cells(orders, FILTERS, "transaction_id").agg(names, F.max("revenue_usd").cast(MONEY).alias("revenue_usd"))
    sales = placed.groupBy(*cell).agg(F.count(F.lit(1)).alias("transactions"), F.sum("revenue_usd").alias("revenue_usd"))

    counts = ["users", "sessions", *REACHED, "transactions"]
    return traffic.unionByName(sales, allowMissingColumns=True).groupBy(*cell).agg(
        *[F.coalesce(F.sum(name), F.lit(0)).cast("bigint").alias(name) for name in counts],
        F.coalesce(F.sum("revenue_usd").cast("double"), F.lit(0.0)).alias("revenue_usd"),
    )
