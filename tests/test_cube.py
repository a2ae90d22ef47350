"""The dashboard cube counts clients and sessions once per cell, without repeating every row. All rows are made up for the tests."""

from __future__ import annotations

import itertools
import random

from clickfold.operators import cube
from rows import event, frame


def figures(rows: list[dict]) -> dict[tuple, tuple]:
    """Users, sessions and sessions that reached each funnel step, by plain loops over the rows."""
    cells: dict[tuple, list[set]] = {}
    for row in rows:
        values = (row["event_date"], row["traffic_source"]["source"], row["traffic_source"]["medium"], row["device"]["category"])
        user, sid = row["user_pseudo_id"], next((p["value"]["int_value"] for p in row["event_params"]), None)
        for kept in itertools.product((True, False), repeat=len(values)):
            names = ",".join(itertools.compress(cube.FILTERS, kept))
            found = cells.setdefault((names, *[v if k else None for v, k in zip(values, kept)]), [set() for _ in range(6)])
            if user is not None:
                found[0].add(user)
            if user is not None and sid is not None:
                found[1].add((user, sid))
                for reached, name in zip(found[2:], cube.REACHED.values()):
                    if row["event_name"] == name:
                        reached.add((user, sid))
    return {cell: tuple(map(len, found)) for cell, found in cells.items()}


def test_clients_and_sessions_count_once_per_cell(spark):
    """Clients share session ids and change day, source, medium and device; any of these, the client and the session may be null."""
    pick = random.Random(5).choice
    rows = [
        event(
            pick(["page_view", *cube.REACHED.values()]), n, user=pick([None, *"abcdefgh"]), sid=pick([None, 1, 2, 3, 4]), day=pick(["20261015", "20261016"]),
            source=pick(["google", "google", None]), medium=pick(["organic", "organic", "cpc", None]), device=pick(["desktop", "desktop", "mobile", None]),
        )
        for n in range(150)
    ]
    rows += [event("view_item", n, user=f"u{n}", sid=n % 7, day=f"202610{15 + n % 3}") for n in range(40)]
    rows += rows[:20]
    names = ("filters", *cube.FILTERS), ("users", "sessions", *cube.REACHED)
    found = [tuple(tuple(r[n] for n in part) for part in names) for r in cube.dashboard_cube(frame(spark, rows)).collect()]
    assert len(found) == len(dict(found)) and dict(found) == figures(rows)


def test_no_events_give_no_cells(spark):
    assert cube.dashboard_cube(frame(spark, [])).collect() == []


def repeated_rows(node) -> int:
    """Rows that the plan made by repeating others for grouping sets."""
    inner = {"AdaptiveSparkPlan": "executedPlan", "ShuffleQueryStage": "plan", "ResultQueryStage": "plan"}.get(node.nodeName())
    below = [getattr(node, inner)()] if inner else [node.children().apply(i) for i in range(node.children().size())]
    own = node.metrics().apply("numOutputRows").value() if node.nodeName() == "Expand" else 0
    return own + sum(map(repeated_rows, below))


def test_clients_that_never_change_are_not_repeated_for_every_subset(spark):
    rows = [event("page_view", n, user=f"u{n}", sid=n) for n in range(400)]
    found = cube.dashboard_cube(frame(spark, rows))
    assert {r.users for r in found.collect()} == {400}
    assert repeated_rows(found._jdf.queryExecution().executedPlan()) < 3 * len(rows)
