"""Ingest jobs and streams survive reruns and restarts without losing or repeating rows."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import functions as F
from clickfold.sources.events import EVENT_SCHEMA
from clickfold.streaming import intraday


def _multiset(df):
    return sorted(map(str, df.collect()))


def test_stream_resumes_after_a_stop(spark, data_dir, tmp_path):
    rows = spark.read.schema(EVENT_SCHEMA).parquet(str(data_dir / "sf0.001" / "web_events_intraday.parquet"))
    first, second = rows.randomSplit([0.5, 0.5], seed=3)
    folder = tmp_path / "intraday"
    folder.mkdir()

    def deliver(df, name):
        staging = tmp_path / f"staging-{name}"
        df.coalesce(1).write.parquet(str(staging))
        for i, f in enumerate(sorted(staging.glob("part-*.parquet"))):
            shutil.copy(f, folder / f"{name}-{i}.parquet")

    deliver(first, "a")
    live_once = intraday.intraday_stream_ingest(spark, str(folder))
    assert live_once.count() == first.distinct().count()
    # More files arrive after the stop; a restart picks up only those.
    deliver(second, "b")
    live = intraday.intraday_stream_ingest(spark, str(folder))
    assert _multiset(live) == _multiset(rows.distinct())
    # A rerun with nothing new changes nothing.
    assert _multiset(intraday.intraday_stream_ingest(spark, str(folder))) == _multiset(rows.distinct())


def test_live_reports_after_several_batches_equal_a_full_recompute(spark, data_dir, tmp_path):
    rows = spark.read.schema(EVENT_SCHEMA).parquet(str(data_dir / "sf0.01" / "web_events_intraday.parquet"))
    parts = rows.randomSplit([0.4, 0.3, 0.3], seed=9)
    folder = tmp_path / "intraday"
    folder.mkdir()
    for n, part in enumerate(parts):
        staging = tmp_path / f"staging-{n}"
        part.coalesce(1).write.parquet(str(staging))
        for f in staging.glob("part-*.parquet"):
            shutil.copy(f, folder / f"batch-{n}.parquet")
        # Each delivery is processed by its own restart of the stream.
        for report in (intraday.realtime_active_users, intraday.streaming_funnel_counts, intraday.streaming_hourly_revenue, intraday.gap_sessions):
            report(spark, str(folder))
    everything = rows.distinct()
    for name, report in LIVE_REPORTS.items():
        assert _multiset(getattr(intraday, name)(spark, str(folder))) == _multiset(report.of(everything))


LIVE_REPORTS = {
    "realtime_active_users": intraday.ACTIVE_USERS,
    "streaming_funnel_counts": intraday.FUNNEL_REACH,
    "streaming_hourly_revenue": intraday.HOURLY_REVENUE,
    "gap_sessions": intraday.GAP_SESSIONS,
}


class Stopped(Exception):
    """Stands for the loss of the driver in the middle of a micro-batch."""


@pytest.mark.parametrize(("name", "finished_writes"), [("streaming_hourly_revenue", 1), ("gap_sessions", 0), ("gap_sessions", 2)])
def test_a_stop_inside_a_batch_loses_and_repeats_nothing(spark, tmp_path, monkeypatch, name, finished_writes):
    from rows import event, frame

    minute = 60_000_000
    # Made-up rows of two deliveries; the second repeats a row of the first.
    first = [event("purchase", 5 * minute, txn="T1", revenue=10.0), event("view_item", 6 * minute, user="2.2")]
    second = [first[0], event("purchase", 20 * minute, user="2.2", txn="T2", revenue=7.5), event("first_visit", 90 * minute, user="3.3")]
    source = str(tmp_path / "intraday")
    report = getattr(intraday, name)
    frame(spark, first).coalesce(1).write.parquet(source)
    report(spark, source)

    write, done = intraday._write_batch, []

    def stopping(*args):
        if len(done) == finished_writes:
            raise Stopped
        write(*args)
        done.append(args)

    frame(spark, second).coalesce(1).write.mode("append").parquet(source)
    with monkeypatch.context() as patched:
        patched.setattr(intraday, "_write_batch", stopping)
        with pytest.raises(Exception, match="Stopped"):
            report(spark, source)
    expected = LIVE_REPORTS[name].of(frame(spark, first + second[1:]))
    assert _multiset(report(spark, source)) == _multiset(expected)


def test_summaries_are_merged_now_and_then(spark, tmp_path, monkeypatch):
    from rows import event, frame

    monkeypatch.setattr(intraday, "MERGE_EVERY", 2)
    source, rows = str(tmp_path / "intraday"), []
    for n in range(5):
        rows.append(event("purchase", n * 60_000_000, txn=f"T{n % 3}", revenue=float(n)))
        frame(spark, rows[-1:]).coalesce(1).write.mode("append").parquet(source)
        found = intraday.streaming_hourly_revenue(spark, source)
        assert _multiset(found) == _multiset(intraday.HOURLY_REVENUE.of(frame(spark, rows)))


def test_sessions_are_emitted_when_they_close_and_withdrawn_when_late_rows_reopen_them(spark, tmp_path):
    from rows import event, frame

    minute = 60_000_000
    source = str(tmp_path / "intraday")
    emitted = []
    for rows in (
        [event("view_item", 10 * minute), event("view_item", 20 * minute)],
        [event("view_item", 100 * minute, user="2.2")],
        [event("purchase", 45 * minute)],
    ):
        frame(spark, rows).coalesce(1).write.mode("append").parquet(source)
        intraday.gap_sessions(spark, source)
        changes = intraday.closed_session_changes(spark, source)
        last = changes.filter(F.col("batch") == len(emitted)).collect()
        emitted.append(sorted((r.session_start // minute, r.session_end // minute, r.events, r.is_final) for r in last))
    assert emitted == [[], [(10, 20, 2, True)], [(10, 20, 2, False), (10, 45, 3, True)]]
