"""The session table, kept up to date shard by shard.

A load brings complete daily shards. It reads only their events, and adds
three kinds of rows to the table's folder:

* ``parts``: what a shard has of each session: its span, counts and flags;
* ``purchases``: what a shard has of each transaction, with its session;
* ``sessions``: the sessions put together from all their parts.

A session is rebuilt if a loaded shard has a part of it (now, or before the
shard was loaded again), or a purchase row of one of its transactions. Its parts are
found by week, since a session id is the session's start in seconds. Only
weeks with a rebuilt session are written again, with all other sessions'
rows as they were.

Every load writes folders of its own, and a folder counts only for the
shards or weeks that no later load has. A load is complete once its sessions
are. One that was stopped is written over by the next, which starts from the
same complete loads, so it can simply be repeated. Folders of which later
loads have replaced everything may be deleted once no job reads them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfold.operators.common import FUNNEL_EVENTS, MONEY, PURCHASE_EVENTS, SESSION_KEY, flag, named, with_session_id
from clickfold.sources.storage import path_missing, remove_scratch, save_scratch, subfolders

WEEK_SECONDS = 7 * 86_400
#: Ids outside these seconds (the years 2000 to 2100) are no start times; their sessions share one week, 0.
FIRST_SECOND, LAST_SECOND = 946_684_800, 4_102_444_800
FLAGS = ("viewed_item", "added_to_cart", "began_checkout", "purchased")
KEY = "user_pseudo_id string, session_id bigint"
FACTS = "start_ts bigint, end_ts bigint, event_count bigint, page_views bigint, " + ", ".join(f"{name} int" for name in FLAGS)
SCHEMAS = {
    "parts": f"{KEY}, {FACTS}, load int, table_suffix string, week int",
    "purchases": f"{KEY}, transaction_id string, revenue double, load int, table_suffix string",
    "sessions": f"{KEY}, {FACTS}, revenue_usd double, rebuilt_in int, load int, week int",
}


def _week() -> Column:
    valid = F.col("session_id").between(FIRST_SECOND, LAST_SECOND)
    return F.when(valid, F.expr(f"session_id div {WEEK_SECONDS}")).otherwise(0).cast("int")


def _folder(table: str, kind: str, load: int) -> str:
    return f"{table}/{kind}/load={load}"


def complete_loads(spark: SparkSession, table: str) -> list[int]:
    loads = sorted(int(name.removeprefix("load=")) for name in subfolders(spark, f"{table}/sessions"))
    return [load for load in loads if not path_missing(spark, f"{_folder(table, 'sessions', load)}/_SUCCESS")]


def _latest(spark: SparkSession, table: str, kind: str, loads: list[int]) -> DataFrame:
    """Rows of each shard or week from the latest of ``loads`` that has it; the driver lists folders, not rows."""
    found = {}
    for load in loads:
        found |= {name: f"{_folder(table, kind, load)}/{name}" for name in subfolders(spark, _folder(table, kind, load)) if "=" in name}
    if not found:
        return spark.createDataFrame([], SCHEMAS[kind])
    rows = spark.read.schema(SCHEMAS[kind]).option("basePath", f"{table}/{kind}").parquet(*found.values())
    # Rows without a session and transaction only mark a shard or week as loaded.
    return rows.filter(F.col("transaction_id" if kind == "purchases" else "session_id").isNotNull())


def _write(rows: DataFrame, marks: DataFrame, path: str, *partitions: str) -> None:
    """Write ``rows`` by partition, and a row of nulls for each of ``marks``, so that partitions left empty count as written."""
    marked = rows.unionByName(marks, allowMissingColumns=True)
    marked.hint("rebalance", *(F.col(name) for name in partitions)).write.mode("overwrite").partitionBy(*partitions).parquet(path)


def session_parts(events: DataFrame) -> DataFrame:
    """What each shard has of each session."""
    rows = with_session_id(events).filter(F.col("user_pseudo_id").isNotNull() & F.col("session_id").isNotNull())
    return rows.groupBy(*SESSION_KEY, "table_suffix").agg(
        F.min("event_timestamp").alias("start_ts"),
        F.max("event_timestamp").alias("end_ts"),
        F.count(F.lit(1)).alias("event_count"),
        F.count_if(named("page_view")).alias("page_views"),
        *(flag(named(event)).cast("int").alias(name) for name, event in zip(FLAGS, FUNNEL_EVENTS)),
    )


def shard_purchases(events: DataFrame) -> DataFrame:
    """What each shard has of each transaction, per session; the session may be null."""
    bought = events.filter(named(*PURCHASE_EVENTS) & F.col("ecommerce.transaction_id").isNotNull())
    keys = ["table_suffix", *SESSION_KEY, "transaction_id"]
    return with_session_id(bought).withColumn("transaction_id", F.col("ecommerce.transaction_id")).groupBy(*keys).agg(F.max("ecommerce.purchase_revenue_in_usd").alias("revenue"))


def _merged(parts: DataFrame) -> DataFrame:
    return parts.groupBy(*SESSION_KEY).agg(
        F.min("start_ts").alias("start_ts"),
        F.max("end_ts").alias("end_ts"),
        *(F.sum(name).alias(name) for name in ("event_count", "page_views")),
        *(F.max(name).alias(name) for name in FLAGS),
    )


def _revenue(purchases: DataFrame, sessions: DataFrame) -> DataFrame:
    """Revenue of ``sessions``: each of their transactions counts once, with its largest revenue in any session."""
    owned = purchases.join(sessions, list(SESSION_KEY), "left_semi").select(*SESSION_KEY, "transaction_id").distinct()
    worth = purchases.groupBy("transaction_id").agg(F.max("revenue").alias("revenue"))
    return owned.join(worth, "transaction_id").groupBy(*SESSION_KEY).agg(F.sum(F.col("revenue").cast(MONEY)).alias("revenue"))


def load_sessions(events: DataFrame, table: str) -> DataFrame:
    """Bring the session table at ``table`` up to date with the shards that ``events`` holds, and return all of it.

    A shard that was loaded before is replaced, so loading it again changes
    nothing. ``rebuilt`` tells the sessions that this load has put together
    anew. The driver receives the names of the weeks they lie in.
    """
    spark = events.sparkSession
    before = complete_loads(spark, table)
    load = max(before, default=0) + 1
    shards, shards_path = save_scratch(events.select("table_suffix").distinct(), "shards")
    _write(session_parts(events).withColumn("week", _week()), shards, _folder(table, "parts", load), "table_suffix", "week")
    _write(shard_purchases(events), shards, _folder(table, "purchases", load), "table_suffix")

    replaced = lambda kind: _latest(spark, table, kind, before).join(F.broadcast(shards), "table_suffix", "left_semi")
    changed = lambda kind: _latest(spark, table, kind, [load]).unionByName(replaced(kind))
    purchases = _latest(spark, table, "purchases", [*before, load])
    sold = changed("purchases").select("transaction_id").distinct()
    owners = purchases.join(sold, "transaction_id", "left_semi").select(*SESSION_KEY).unionByName(replaced("purchases").select(*SESSION_KEY))
    touched = changed("parts").select(*SESSION_KEY).unionByName(owners.dropna()).distinct()
    touched, touched_path = save_scratch(touched.withColumn("week", _week()), "touched-sessions")

    weeks = touched.select("week").distinct()
    in_weeks = F.col("week").isin([row.week for row in weeks.collect()])
    parts = _latest(spark, table, "parts", [*before, load]).filter(in_weeks).join(touched, list(SESSION_KEY), "left_semi")
    rebuilt = _merged(parts).join(_revenue(purchases, touched), list(SESSION_KEY), "left")
    rebuilt = rebuilt.withColumn("revenue_usd", F.coalesce(F.col("revenue").cast("double"), F.lit(0.0))).drop("revenue")
    rebuilt = rebuilt.withColumn("rebuilt_in", F.lit(load)).withColumn("week", _week())
    kept = _latest(spark, table, "sessions", before).filter(in_weeks).join(touched, list(SESSION_KEY), "left_anti").drop("load")
    _write(kept.unionByName(rebuilt), weeks, _folder(table, "sessions", load), "week")
    for path in (shards_path, touched_path):
        remove_scratch(spark, path)
    return read_sessions(spark, table)


def read_sessions(spark: SparkSession, table: str) -> DataFrame:
    """The session table as the last complete load left it."""
    loads = complete_loads(spark, table)
    seconds = (F.col("end_ts") - F.col("start_ts")).cast("double") / F.lit(1_000_000.0)
    return _latest(spark, table, "sessions", loads).select(
        *SESSION_KEY,
        "start_ts",
        "end_ts",
        seconds.alias("duration_seconds"),
        "event_count",
        "page_views",
        *FLAGS,
        "revenue_usd",
        (F.col("rebuilt_in") == max(loads, default=0)).alias("rebuilt"),
    )
