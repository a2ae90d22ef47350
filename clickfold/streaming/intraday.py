"""Live views of the intraday export with Structured Streaming.

The intraday export is read as a file stream with the declared schema. No
watermark is used, so a row counts however late it arrives.

Everything a micro-batch writes goes to folders named after its number, and
is computed only from its own rows and from folders of earlier batches. A
stop at any point is therefore harmless: the restarted stream runs the same
batch again and replaces whatever the first attempt has written.

Repeated deliveries are found by a digest of the whole row, so later batches
read and shuffle digests of the days they touch, never the rows themselves.

Live reports (active clients per five minutes, funnel reach, hourly revenue,
inactivity sessions) do not keep events. Each batch adds summaries of its new
rows, and summaries of one key merge whatever their order, so the work per
batch follows its own size and a late row needs no special treatment.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickfold.functions.timecols import floor_micros
from clickfold.operators.common import FUNNEL_EVENTS, PURCHASE_EVENTS, identified_sessions, money_sum, named, row_digest
from clickfold.operators.timelines import with_history
from clickfold.sources.events import EVENT_COLUMNS, EVENT_SCHEMA, INTRADAY_PREFIX
from clickfold.sources.storage import path_missing, shared_dir

INACTIVITY = 30 * 60 * 1_000_000

#: A cart reminder is due this long after the last add.
CART_WAIT = 60 * 60 * 1_000_000
DAY_MICROS = 24 * 60 * 60 * 1_000_000

#: Every so many batches the summaries of all earlier ones are merged into one folder.
MERGE_EVERY = 50

STATE_LAYOUT = 3  # bump when the live table or the summaries change shape


def stream_home(spark: SparkSession, source: str, name: str) -> str:
    """Folder for one stream's table, state and checkpoint; distinct sources never share state."""
    tag = hashlib.sha1(source.encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/clickfold/streams/v{STATE_LAYOUT}/{name}-{tag}"


def read_stream(spark: SparkSession, source: str, files_per_trigger: int = 64) -> DataFrame:
    """The intraday export as a stream of rows with the declared schema.

    ``source`` is the folder the export writes files into; a single file is
    streamed by watching its folder for that file name only.
    """
    reader = spark.readStream.schema(EVENT_SCHEMA).option("maxFilesPerTrigger", files_per_trigger)
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(source)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(path) and fs.getFileStatus(path).isFile():
        return reader.option("pathGlobFilter", path.getName()).parquet(path.getParent().toString())
    return reader.parquet(source)


def _write_batch(rows: DataFrame, table: str, batch_id: int, partition: str | None = None) -> None:
    """Write one batch's folder of ``table``, replacing what an interrupted attempt left there."""
    writer = rows.write.mode("overwrite")
    (writer.partitionBy(partition) if partition else writer).parquet(f"{table}/batch={batch_id}")


def new_rows(batch: DataFrame, seen: str, batch_id: int) -> DataFrame:
    """The batch's distinct rows that no earlier batch had, with their ``row_digest``.

    ``seen`` holds the digests of earlier batches, by day.
    """
    spark = batch.sparkSession
    rows = batch.select(*EVENT_COLUMNS, row_digest().alias("row_digest")).dropDuplicates(["row_digest"])
    if path_missing(spark, seen):
        return rows
    days = [r[0] for r in batch.select("table_suffix").distinct().collect()]
    suffix = F.col("table_suffix")
    earlier = (
        spark.read.schema("row_digest binary, table_suffix string, batch bigint")
        .parquet(seen)
        .filter((F.col("batch") < batch_id) & (suffix.isNull() | suffix.isin([d for d in days if d is not None])))
    )
    return rows.join(earlier.select("row_digest"), "row_digest", "left_anti")


def run_stream(spark: SparkSession, source: str, home: str, on_batch: Callable[[DataFrame, int], None]) -> None:
    """Hand every intraday file not yet processed to ``on_batch``, then return."""
    query = (
        read_stream(spark, source)
        .writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", f"{home}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def intraday_stream_ingest(spark: SparkSession, source: str) -> DataFrame:
    """The live event table: every distinct intraday row once, suffix kept as ``intraday_yyyyMMdd``."""
    home = stream_home(spark, source, "intraday_live")
    live = f"{home}/live"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        _write_batch(new_rows(batch, live, batch_id), live, batch_id, "table_suffix")

    run_stream(spark, source, home, on_batch)
    if path_missing(spark, live):
        return spark.createDataFrame([], EVENT_SCHEMA)
    return spark.read.schema(EVENT_SCHEMA).parquet(live).select(*EVENT_COLUMNS)


@dataclass(frozen=True)
class LiveReport:
    """A report made of summaries that can be merged in any order.

    ``summarise`` turns event rows into summaries, ``merge`` leaves one
    summary per key of any number of them, and ``present`` turns merged
    summaries into the report. ``final``, if given, picks the report's rows
    that later events on time can no longer change; they are emitted as soon
    as they qualify.
    """

    summarise: Callable[[DataFrame], DataFrame]
    merge: Callable[[DataFrame], DataFrame]
    present: Callable[[DataFrame], DataFrame] = lambda merged: merged
    final: Callable[[DataFrame], DataFrame] | None = None

    def of(self, rows: DataFrame) -> DataFrame:
        """The report over a plain table of distinct event rows."""
        return self.present(self.merge(self.summarise(rows)))


def _summaries(spark: SparkSession, table: str, before: int | None = None) -> DataFrame | None:
    """Summaries of all batches, or of those before one; None if there are none.

    Starts at the last batch that holds the merged summaries of all earlier ones.
    """
    if before == 0 or path_missing(spark, table):
        return None
    found = spark.read.parquet(table)
    last = before - 1 if before is not None else found.agg(F.max("batch")).first()[0]
    if last is None:
        return found.drop("batch")
    return found.filter(F.col("batch").between(last - last % MERGE_EVERY, last)).drop("batch")


def update_report(report: LiveReport, batch: DataFrame, batch_id: int, home: str) -> None:
    """Add one micro-batch to a report's summaries, and emit rows that have become final."""
    spark = batch.sparkSession
    summaries, seen = f"{home}/summaries", f"{home}/seen"
    fresh = new_rows(batch, seen, batch_id).persist()
    try:
        earlier = _summaries(spark, summaries, before=batch_id)
        added = report.summarise(fresh)
        if earlier is not None and batch_id % MERGE_EVERY == 0:
            added = report.merge(earlier.unionByName(added))
        _write_batch(added, summaries, batch_id)
        if report.final is not None:
            now = report.final(report.merge(_summaries(spark, summaries, before=batch_id + 1)))
            was = now.limit(0) if earlier is None else report.final(report.merge(earlier))
            changes = now.subtract(was).withColumn("is_final", F.lit(True)).unionByName(
                was.subtract(now).withColumn("is_final", F.lit(False))
            )
            _write_batch(changes, f"{home}/final", batch_id)
        _write_batch(fresh.select("row_digest", "table_suffix"), seen, batch_id, "table_suffix")
    finally:
        fresh.unpersist()


def live_report(spark: SparkSession, source: str, name: str, report: LiveReport) -> DataFrame:
    """Process the files that have arrived since the last call, and return the report as it stands."""
    home = stream_home(spark, source, name)
    run_stream(spark, source, home, lambda batch, batch_id: update_report(report, batch, batch_id, home))
    summaries = _summaries(spark, f"{home}/summaries")
    return report.of(spark.createDataFrame([], EVENT_SCHEMA)) if summaries is None else report.present(report.merge(summaries))


def _window_clients(rows: DataFrame) -> DataFrame:
    start = F.timestamp_micros(floor_micros("event_timestamp", 300))
    return rows.groupBy(start.alias("window_start"), "user_pseudo_id").agg(
        F.count(F.lit(1)).alias("events"), F.max(F.coalesce(named("first_visit"), F.lit(False))).alias("is_new")
    )


def _merged_window_clients(summaries: DataFrame) -> DataFrame:
    return summaries.groupBy("window_start", "user_pseudo_id").agg(F.sum("events").alias("events"), F.max("is_new").alias("is_new"))


def _active_users(merged: DataFrame) -> DataFrame:
    client = F.col("user_pseudo_id")
    return merged.groupBy("window_start").agg(
        F.sum("events").alias("events"), F.count(client).alias("users"), F.count(F.when(F.col("is_new"), client)).alias("new_users")
    )


REACHED = dict(zip(("viewed", "carted", "checked_out", "purchased"), FUNNEL_EVENTS))
DEVICE_SESSION = ("day", "device_category", "user_pseudo_id", "session_id")


def _session_reach(rows: DataFrame) -> DataFrame:
    day = F.regexp_extract("table_suffix", rf"^{INTRADAY_PREFIX}([0-9]{{8}})$", 1)
    keyed = identified_sessions(rows).withColumn("day", day).withColumn("device_category", F.col("device.category"))
    return keyed.groupBy(*DEVICE_SESSION).agg(*[F.max(F.coalesce(named(e), F.lit(False))).alias(c) for c, e in REACHED.items()])


def _merged_session_reach(summaries: DataFrame) -> DataFrame:
    return summaries.groupBy(*DEVICE_SESSION).agg(*[F.max(c).alias(c) for c in REACHED])


def _funnel_counts(merged: DataFrame) -> DataFrame:
    return merged.groupBy("day", "device_category").agg(
        F.count(F.lit(1)).alias("sessions"), *[F.count_if(F.col(c)).alias(c) for c in REACHED]
    )


def _transactions(rows: DataFrame) -> DataFrame:
    bought = rows.filter(named(*PURCHASE_EVENTS) & F.col("ecommerce.transaction_id").isNotNull())
    return bought.groupBy(F.col("ecommerce.transaction_id").alias("transaction_id")).agg(
        F.min("event_timestamp").alias("first_time"), F.max("ecommerce.purchase_revenue_in_usd").alias("revenue")
    )


def _merged_transactions(summaries: DataFrame) -> DataFrame:
    return summaries.groupBy("transaction_id").agg(F.min("first_time").alias("first_time"), F.max("revenue").alias("revenue"))


def _hourly(merged: DataFrame) -> DataFrame:
    return merged.groupBy(F.timestamp_micros(floor_micros("first_time", 3600)).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("transactions"), F.coalesce(money_sum(F.col("revenue")), F.lit(0.0)).alias("revenue_usd")
    )


def _joined_sessions(sessions: DataFrame, *within: str) -> DataFrame:
    """Join a client's sessions that are at most ``INACTIVITY`` apart, or only those that share ``within`` too."""
    ordered = Window.partitionBy("user_pseudo_id", *within).orderBy("session_start")
    latest = F.max("session_end").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    starts = latest.isNull() | (F.col("session_start") - latest > INACTIVITY)
    marked = sessions.withColumn("opens", F.when(starts, F.col("session_start")))
    # The default frame takes in rows of the same start, so they all get the same session.
    return (
        marked.withColumn("session_start", F.max("opens").over(ordered))
        .groupBy("user_pseudo_id", *within, "session_start")
        .agg(F.max("session_end").alias("session_end"), F.sum("events").alias("events"), F.max("purchased").alias("purchased"))
        .drop(*within)
    )


def _sessions_within_hours(rows: DataFrame) -> DataFrame:
    """Each client's sessions, cut at full hours so that no task has to order all rows of a busy client."""
    time = F.col("event_timestamp")
    single = rows.filter(F.col("user_pseudo_id").isNotNull() & time.isNotNull()).select(
        "user_pseudo_id",
        time.alias("session_start"),
        time.alias("session_end"),
        F.lit(1).cast("bigint").alias("events"),
        F.coalesce(named("purchase"), F.lit(False)).alias("purchased"),
        floor_micros(time, 3600).alias("hour"),
    )
    return _joined_sessions(single, "hour")


def _closed_sessions(sessions: DataFrame) -> DataFrame:
    """Sessions that ended more than ``INACTIVITY`` before the latest event of any client."""
    latest = sessions.agg(F.max("session_end")).first()[0]
    return sessions.filter(F.col("session_end") + INACTIVITY < F.lit(latest).cast("bigint"))


def _cart_changes(rows: DataFrame) -> DataFrame:
    """Per client, time and product: whether it was added or the client bought. One row without a client holds the latest time."""
    clock = rows.agg(F.max("event_timestamp").alias("ts")).filter("ts is not null")
    kept = rows.filter(F.col("user_pseudo_id").isNotNull() & named("add_to_cart", *PURCHASE_EVENTS))
    added = F.coalesce(named("add_to_cart"), F.lit(False))
    items = F.when(added, F.col("items")["item_id"])
    changes = kept.select("user_pseudo_id", F.col("event_timestamp").alias("ts"), added.alias("added"), F.explode_outer(items).alias("item_id"))
    both = changes.withColumn("bought", ~F.col("added")).unionByName(clock, allowMissingColumns=True)
    return _merged_cart_changes(both)


def _merged_cart_changes(summaries: DataFrame) -> DataFrame:
    of_client = F.when(F.col("user_pseudo_id").isNotNull(), F.col("ts"))
    merged = summaries.groupBy("user_pseudo_id", of_client.alias("of_client"), "item_id").agg(
        F.max("ts").alias("ts"), F.max("added").alias("added"), F.max("bought").alias("bought")
    )
    return merged.drop("of_client")


def _cart_reminders(merged: DataFrame) -> DataFrame:
    """Adds that nothing followed within ``CART_WAIT``, with all products added since the client's last purchase."""
    client = ["user_pseudo_id"]
    # The latest time is a single row.
    clock = F.broadcast(merged.agg(F.max("ts").alias("latest")))
    changes = merged.filter("user_pseudo_id is not null")
    moments = changes.groupBy(*client, "ts").agg(F.max("added").alias("added"), F.max("bought").alias("bought"))
    history = {"previous_ts": F.col("ts"), "bought_ts": F.when(F.col("bought"), F.col("ts"))}
    placed = with_history(moments, client, ["ts"], DAY_MICROS, history).withColumn("bought_ts", F.coalesce("bought_ts", F.lit(-1)))
    followed = placed.filter(F.col("ts") <= F.col("previous_ts") + CART_WAIT).select(*client, F.col("previous_ts").alias("ts"))
    waiting = placed.filter("added and not bought").join(followed, [*client, "ts"], "left_anti").crossJoin(clock).filter(F.col("ts") + CART_WAIT <= F.col("latest"))
    carts = changes.filter("added and item_id is not null").join(placed.select(*client, "ts", "bought_ts"), [*client, "ts"])
    items = carts.groupBy(*client, "bought_ts", "item_id").agg(F.min("ts").alias("added_ts"))
    held = waiting.select(*client, "ts", "bought_ts").join(items, [*client, "bought_ts"], "left")
    ids = F.array_sort(F.collect_set(F.when(F.col("added_ts") <= F.col("ts"), F.col("item_id"))))
    return held.groupBy(*client, F.col("ts").alias("last_added_ts")).agg(ids.alias("item_ids"))


ACTIVE_USERS = LiveReport(_window_clients, _merged_window_clients, _active_users)
FUNNEL_REACH = LiveReport(_session_reach, _merged_session_reach, _funnel_counts)
HOURLY_REVENUE = LiveReport(_transactions, _merged_transactions, _hourly)
GAP_SESSIONS = LiveReport(_sessions_within_hours, _joined_sessions, final=_closed_sessions)
CART_REMINDERS = LiveReport(_cart_changes, _merged_cart_changes, _cart_reminders)


def realtime_active_users(spark: SparkSession, source: str) -> DataFrame:
    """Rows, clients and new clients per five-minute window."""
    return live_report(spark, source, "realtime_active_users", ACTIVE_USERS)


def streaming_funnel_counts(spark: SparkSession, source: str) -> DataFrame:
    """Sessions reaching each funnel event per intraday day and device of the row."""
    return live_report(spark, source, "streaming_funnel_counts", FUNNEL_REACH)


def streaming_hourly_revenue(spark: SparkSession, source: str) -> DataFrame:
    """Transactions and revenue per hour of each transaction's earliest row."""
    return live_report(spark, source, "streaming_hourly_revenue", HOURLY_REVENUE)


def gap_sessions(spark: SparkSession, source: str) -> DataFrame:
    """Sessions per client that end after more than 30 minutes without events, open ones included.

    Each batch also emits the sessions it has closed; see :func:`closed_session_changes`.
    """
    return live_report(spark, source, "gap_sessions", GAP_SESSIONS)


def live_cart_reminders(spark: SparkSession, source: str) -> DataFrame:
    """Clients who put products in the cart and then neither added nor bought anything for an hour, with what the cart holds."""
    return live_report(spark, source, "live_cart_reminders", CART_REMINDERS)


def closed_session_changes(spark: SparkSession, source: str) -> DataFrame:
    """The sessions emitted by :func:`gap_sessions` so far, by ``batch``.

    ``is_final`` is false where a late row has changed or reopened a session
    that an earlier batch emitted: that row is withdrawn.
    """
    return spark.read.parquet(f"{stream_home(spark, source, 'gap_sessions')}/final")
