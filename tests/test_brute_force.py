"""Queries without a SQL statement, checked against plain Python over the same rows."""

from __future__ import annotations

import re
import unicodedata

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickfold.functions.params import param
from clickfold.operators import graphs, search, usage
from clickfold.plans import tables


@pytest.fixture(scope="module")
def events(spark, data_dir):
    return tables.events(spark, str(data_dir / "sf0.001"))


def test_components_match_union_find(events):
    rows = events.select("user_pseudo_id", param("ga_session_id", "int").alias("s")).filter("user_pseudo_id is not null").collect()
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first_user = {}
    for r in rows:
        parent.setdefault(r.user_pseudo_id, r.user_pseudo_id)
        if r.s is not None:
            other = first_user.setdefault(r.s, r.user_pseudo_id)
            a, b = find(other), find(r.user_pseudo_id)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = {}
    for u in parent:
        members.setdefault(find(u), []).append(u)
    expected = {u: (min(ms), len(ms)) for ms in members.values() for u in ms}
    got = {r.user_pseudo_id: (r.component, r.component_size) for r in graphs.shared_session_components(events).collect()}
    assert got == expected


def test_normalized_terms_match_python(events):
    rows = (
        events.filter(F.col("event_name") == "view_search_results")
        .select("user_pseudo_id", param("ga_session_id", "int").alias("s"), param("search_term").alias("t"))
        .filter("t is not null")
        .collect()
    )
    expected = {}
    for r in rows:
        term = " ".join(unicodedata.normalize("NFKC", r.t).casefold().split())
        if not term:
            continue
        e = expected.setdefault(term, [0, set(), set()])
        e[0] += 1
        e[1].add(r.t)
        if r.user_pseudo_id is not None and r.s is not None:
            e[2].add((r.user_pseudo_id, r.s))
    got = {r.term: (r.searches, r.raw_variants, r.sessions) for r in search.normalized_search_terms(events).collect()}
    assert got == {k: (v[0], len(v[1]), len(v[2])) for k, v in expected.items()}


def _fingerprint(q: str) -> str:
    q = re.sub(r"--[^\n]*", "", q).lower()
    q = re.sub(r"'[^']*'", "?", q)
    q = re.sub(r"(?<![^\W\d_])(?<![0-9_])[0-9]+", "?", q)
    return re.sub(r"\s+", " ", q).strip(" ")


def test_fingerprints_match_python(spark, data_dir):
    jobs = tables.jobs(spark, str(data_dir / "sf0.001"))
    rows = jobs.select("query", usage.query_fingerprint(F.col("query")).alias("f")).collect()
    for r in rows:
        assert r.f == _fingerprint(r.query)
