"""The session table after any sequence of loads equals one built from all shards, and untouched weeks are not written again."""

from __future__ import annotations

import random

import pytest

from clickfold.operators.sessions import session_table
from clickfold.plans import session_updates
from compare import same_rows, spark_rows
from rows import event, frame

WEEK = session_updates.WEEK_SECONDS
MONDAY = 2_900 * WEEK


def shard(day: int, seed: int) -> list[dict]:
    """Made-up events of one day: sessions of that week and earlier ones, late rows, and purchases sent again."""
    rng = random.Random(seed)
    found = []
    for _ in range(25):
        start = MONDAY + rng.choice([0, 0, day, day]) * WEEK + rng.randint(0, 3)
        bought = rng.random() < 0.4
        found.append(
            event(
                rng.choice(["purchase", "ecommerce_purchase"]) if bought else rng.choice(["page_view", "view_item", "add_to_cart"]),
                (start + rng.randint(0, 900)) * 1_000_000,
                user=rng.choice(["1.1", "2.2", None]),
                sid=rng.choice([start, 5, None]),
                suffix=f"2026090{day}",
                txn=f"t{rng.randint(0, 12)}" if bought else None,
                revenue=rng.choice([None, 10.5, 20.25]) if bought else None,
            )
        )
    return found


def assert_rebuilt(spark, table: str, shards: dict[int, list[dict]]):
    ok, message = same_rows(spark_rows(session_updates.read_sessions(spark, table).drop("rebuilt")), spark_rows(session_table(frame(spark, sum(shards.values(), [])))))
    assert ok, message


def test_any_sequence_of_loads_equals_a_rebuild(spark, tmp_path):
    table, shards = str(tmp_path / "sessions"), {}
    for days, seed in (((1, 2), 1), ((3,), 2), ((2,), 3), ((4,), 4)):
        new = {day: shard(day, 10 * seed + day) for day in days}
        shards |= new
        session_updates.load_sessions(frame(spark, sum(new.values(), [])), table)
        assert_rebuilt(spark, table, shards)
    # A shard loaded again with fewer rows takes its sessions and revenue back.
    shards[1] = shards[1][:1]
    session_updates.load_sessions(frame(spark, shards[1]), table)
    assert_rebuilt(spark, table, shards)


def test_only_touched_sessions_are_rebuilt(spark, tmp_path):
    table, second = str(tmp_path / "sessions"), 1_000_000
    page = lambda week, user, suffix: event("page_view", (MONDAY + week * WEEK) * second, user=user, sid=MONDAY + week * WEEK, suffix=suffix)
    sale = lambda week, user, suffix, revenue: event("purchase", (MONDAY + week * WEEK) * second, user=user, sid=MONDAY + week * WEEK, suffix=suffix, txn="t", revenue=revenue)
    first = [page(0, "a", "20260901"), page(1, "b", "20260901"), page(2, "c", "20260901"), page(2, "d", "20260901"), sale(3, "e", "20260901", 5.0)]
    session_updates.load_sessions(frame(spark, first), table)
    # A late row for c, and the transaction of e sent again with more revenue in another session.
    new = frame(spark, [page(2, "c", "20260902"), sale(4, "f", "20260902", 7.0)])
    for _ in range(2):
        found = {r.user_pseudo_id: (r.rebuilt, r.event_count, r.revenue_usd) for r in session_updates.load_sessions(new, table).collect()}
        assert found == {"a": (False, 1, 0), "b": (False, 1, 0), "c": (True, 2, 0), "d": (False, 1, 0), "e": (True, 1, 7.0), "f": (True, 1, 7.0)}
    weeks = {path.name for path in (tmp_path / "sessions" / "sessions" / "load=2").iterdir() if path.is_dir()}
    assert weeks == {f"week={2900 + week}" for week in (2, 3, 4)}


def test_a_stopped_load_is_repeated(spark, tmp_path, monkeypatch):
    table, shards = str(tmp_path / "sessions"), {1: shard(1, 1)}
    session_updates.load_sessions(frame(spark, shards[1]), table)
    before = spark_rows(session_updates.read_sessions(spark, table))

    def stop(*_):
        raise RuntimeError("stopped")

    shards |= {1: shard(1, 5)[:3], 2: shard(2, 6)}
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(session_updates, "_merged", stop)
        session_updates.load_sessions(frame(spark, shards[1] + shards[2]), table)
    assert same_rows(spark_rows(session_updates.read_sessions(spark, table)), before)[0]
    session_updates.load_sessions(frame(spark, shards[1] + shards[2]), table)
    assert_rebuilt(spark, table, shards)
