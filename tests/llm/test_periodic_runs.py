"""Periodic runs against brute force. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random

from clickfold.llm import periodic_runs


def brute_force(words: list[str]) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of at least six words and four periods."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = None
        for i in range(len(words) - period + 1):
            if i + period < len(words) and words[i] == words[i + period]:
                start = i if start is None else start
            elif start is not None:
                length = i - start + period
                smaller = any(all(words[j] == words[j + p] for j in range(start, start + length - p)) for p in range(1, period))
                if length >= max(6, 4 * period) and not smaller:
                    found.append((start, length, period))
                start = None
    return sorted(found, key=lambda run: (run[0], run[2]))


def texts() -> list[str | None]:
    rng = random.Random(7)
    found = []
    for _ in range(600):
        words: list[str] = []
        for _ in range(rng.randint(0, 6)):
            unit = [str(rng.randint(0, rng.choice([1, 4]))) for _ in range(rng.randint(1, 7))]
            words += (unit * 7)[: rng.randint(1, 40)]
        found.append(rng.choice([" ", "\n", "  "]).join(words))
    long = [f"w{i % 700}" for i in range(20_000)]
    return [*found, None, "", " \t", "a", "a " * 6, "a " * 5, " ".join(long), *found[:3]]


def test_runs_and_what_is_left(spark):
    rows = [(i, text, "x", "x") for i, text in enumerate(texts())]
    found = periodic_runs.collapse_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string, n_words string").repartition(3)).collect()
    assert len(found) == len(rows)
    for r in found:
        words = (rows[r.doc_id][1] or "").split()
        runs = brute_force(words) if len(words) < 1000 else [(0, 20_000, 700)]
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert [tuple(run) for run in r.runs] == runs
        assert (r.n_words, r.text) == (len(words), " ".join(w for i, w in enumerate(words) if i not in dropped))


def test_report(spark):
    rows = [(1, "x " + "a b " * 5 + "y " + "c " * 10), (2, "nothing here"), (3, None), (None, "d " * 8)]
    found = {r.doc_id: r for r in periodic_runs.run_report(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(found[1]) == (1, 2, 1, 10, 2, 5000, digest("1,10,2\n12,10,1\n"), digest("x a b y c"))
    assert tuple(found[2]) == (2, 0, None, None, None, None, digest(""), digest("nothing here"))
    assert tuple(found[3]) == (3, 0, None, None, None, None, digest(""), digest(""))
    assert tuple(found[None])[1:6] == (1, 0, 8, 1, 8000)


def test_empty_table(spark):
    assert periodic_runs.run_report(spark.createDataFrame([], "doc_id long, text string")).count() == 0
