"""Quality rules for documents: fixed limits, then a robust outlier test per language and source.

Four statistics of a text, as logarithms, form a vector. Ordinary texts of
one language and source lie close together, but averages would be pulled
towards the junk among them. The minimum covariance determinant is taken
instead: the mean and covariance of those three quarters of the group that
lie closest together. Documents far from it by Mahalanobis distance are rejected.

The estimate covers all documents. Equal vectors, up to a fine grid, are
counted before anything is shuffled; a group is then fitted on grid cells,
whose number is bounded however many documents it has.
"""

from __future__ import annotations

import functools
import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickfold.llm.words import equal_windows, inside_one_text, numbered_words, text_slices, word_hashes
from clickfold.sources.storage import save_scratch

SYMBOLS = "[#*$%&|<>]"
REPEAT_WORDS = 8
LEAST_WORDS = 20
MOST_REPEATED = 30
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

#: Largest value of each statistic that has a grid cell of its own, the grid's step, and the least standard deviation assumed.
#: The last keeps a group in which nearly all texts have no symbols from rejecting a text with one.
LIMITS = (5.0, 6.0, 5.0, 5.0)
STEPS = (0.05, 0.25, 0.25, 0.25)
LEAST_SPREAD = (0.1, 0.3, 0.5, 1.0)
#: Part of a group that the estimate is taken from.
CORE = 0.75
#: Squared distance that one in a million vectors of a normal distribution exceeds (chi-squared, four degrees of freedom).
FAR = 33.4
STARTS = 40
#: Fitted groups up to this number are sent to every worker.
BROADCAST_GROUPS = 50_000


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Counts per text, as described in ``document_statistics``."""
    texts = pc.fill_null(texts, "")
    words = numbered_words(texts)
    count = len(texts)
    sizes = np.diff(words.starts)
    owner = np.repeat(np.arange(count), sizes)
    hashes = word_hashes(words.vocabulary)[words.codes]
    letters = pc.utf8_length(words.vocabulary).to_numpy(zero_copy_only=False)[words.codes]

    at = np.flatnonzero(inside_one_text(words.starts, REPEAT_WORDS))
    _, place, times = np.unique(equal_windows(hashes, words.codes, at, REPEAT_WORDS) * count + owner[at], return_inverse=True, return_counts=True)
    change = np.zeros(len(owner) + 1, np.int64)
    repeated = at[times[place] > 1]
    np.add.at(change, repeated, 1)
    np.add.at(change, repeated + REPEAT_WORDS, -1)

    lists = pc.split_pattern(texts, "\n")
    lines = lists.flatten()
    full = pc.match_substring_regex(lines, r"[^\x20\x09-\x0D]").to_numpy(zero_copy_only=False)
    line_owner = pc.list_parent_indices(lists).to_numpy()[full]
    codes = lines.dictionary_encode().indices.to_numpy()[full].astype(np.int64)
    distinct = np.unique(codes * count + line_owner) % max(1, count)
    return {
        "n_words": sizes,
        "word_chars": np.bincount(owner, letters, count).astype(np.int64),
        "n_symbols": pc.count_substring_regex(texts, SYMBOLS).to_numpy(zero_copy_only=False),
        "n_dup_lines": np.bincount(line_owner, minlength=count) - np.bincount(distinct, minlength=count),
        "n_repeat_words": np.bincount(owner[np.cumsum(change[:-1]) > 0], minlength=count),
    }


def _statistics(batches):
    for part in text_slices(batches):
        found = text_statistics(part.column("text"))
        others = [c for c in part.schema.names if c != "text"]
        yield pa.RecordBatch.from_arrays([*(part.column(c) for c in others), *(pa.array(found[c], pa.int64()) for c in COUNTS)], names=[*others, *COUNTS])


def document_statistics(documents: DataFrame) -> DataFrame:
    """Counts per row of ``documents``; a null text counts as empty.

    ``word_chars``: characters in words. ``n_symbols``: characters rare in
    prose. ``n_dup_lines``: lines with a word that equal an earlier line.
    ``n_repeat_words``: words in runs of eight words that the text has twice or more.
    ``row_key`` tells rows apart that share a ``doc_id``.
    """
    rows = documents.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.col("lang").cast("string").alias("lang"),
        F.col("source").cast("string").alias("source"),
        row_key().alias("row_key"),
        F.col("text").cast("string").alias("text"),
    )
    return rows.mapInArrow(_statistics, "doc_id bigint, lang string, source string, row_key bigint, " + ", ".join(f"{c} bigint" for c in COUNTS))


def row_key() -> Column:
    return F.xxhash64("doc_id", "lang", "source", "text")


def _vector() -> list[Column]:
    per_hundred = lambda c: F.log1p(100 * F.col(c) / F.col("n_words"))
    values = [F.log(F.col("word_chars") / F.col("n_words")), per_hundred("n_symbols"), per_hundred("n_dup_lines"), per_hundred("n_repeat_words")]
    return values


def core_estimate(points: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean and covariance of the ``CORE`` part of weighted points whose covariance has the smallest determinant.

    From many random starts, points are repeatedly ranked by their distance
    to the current estimate and the closest ones give the next. The
    determinant cannot grow; the starts that lead after two steps go on until it stops falling.
    """
    floor = np.diag(np.square(LEAST_SPREAD))
    wanted = CORE * weights.sum()

    def closest(mean, covariance):
        away = points - mean
        distance = np.einsum("ni,ij,nj->n", away, np.linalg.inv(covariance), away)
        order = np.argsort(distance, kind="stable")
        before = np.cumsum(weights[order]) - weights[order]
        part = np.zeros(len(points))
        part[order] = np.clip(wanted - before, 0, weights[order])
        return estimate(part)

    def estimate(part):
        mean = part @ points / part.sum()
        away = points - mean
        covariance = (part[:, None] * away).T @ away / part.sum() + floor
        return np.linalg.det(covariance), mean, covariance

    random = np.random.default_rng(3)
    started = [(np.inf, np.average(points, axis=0, weights=weights), floor)]
    for _ in range(STARTS):
        part = np.bincount(random.choice(len(points), 5, p=weights / weights.sum()), minlength=len(points))
        started.append(estimate(part.astype(float)))
    led = sorted((closest(*closest(*s[1:])[1:]) for s in started), key=lambda s: s[0])[:5]
    best = led[0]
    for current in led:
        while (following := closest(*current[1:]))[0] < current[0] * (1 - 1e-9):
            current = following
        best = min(best, current, key=lambda s: s[0])
    # The core of a normal distribution is narrower than the whole; this factor makes up for it.
    reach = 5.385 / 2
    inside = 1 - math.exp(-reach) * (1 + reach + reach**2 / 2)
    return best[1], (best[2] - floor) * CORE / inside + floor


def _fitted(key: tuple, cells: pd.DataFrame) -> pd.DataFrame:
    weights = cells["count"].to_numpy(float)
    mean, covariance = core_estimate(cells[["m0", "m1", "m2", "m3"]].to_numpy(), weights)
    return pd.DataFrame({"lang": [key[0]], "source": [key[1]], "mean": [mean.tolist()], "inverse": [np.linalg.inv(covariance).reshape(-1).tolist()]})


def judged_documents(documents: DataFrame) -> DataFrame:
    """The counts of ``document_statistics`` with ``base_failed``, ``distance`` and ``kept`` for every row.

    ``base_failed`` marks texts with fewer than 20 words or more than 30%
    repeated words. The others are kept unless their squared distance from
    their language and source exceeds ``FAR``. Null languages and sources
    form groups of their own. Other columns are ignored.
    """
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    statistics, _ = save_scratch(document_statistics(documents).withColumn("base_failed", failed), "statistics")
    usable = statistics.filter("not base_failed").select("lang", "source", *(v.alias(f"v{i}") for i, v in enumerate(_vector())))
    cell = [F.floor(F.least(F.col(f"v{i}"), F.lit(limit)) / step).alias(f"c{i}") for i, (step, limit) in enumerate(zip(STEPS, LIMITS))]
    cells = usable.groupBy("lang", "source", *cell).agg(F.count(F.lit(1)).alias("count"), *(F.avg(f"v{i}").alias(f"m{i}") for i in range(4)))
    groups, _ = save_scratch(
        cells.groupBy("lang", "source").applyInPandas(_fitted, "lang string, source string, mean array<double>, inverse array<double>"), "groups"
    )
    groups = groups.toDF("of_lang", "of_source", "mean", "inverse")
    groups = F.broadcast(groups) if groups.count() <= BROADCAST_GROUPS else groups
    away = [v - F.col("mean")[i] for i, v in enumerate(_vector())]
    distance = functools.reduce(lambda a, b: a + b, [away[i] * away[j] * F.col("inverse")[4 * i + j] for i in range(4) for j in range(4)])
    same = F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source"))
    judged = statistics.join(groups, same, "left").withColumn("distance", F.when(~F.col("base_failed"), distance))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= FAR)).drop("of_lang", "of_source", "mean", "inverse")


def passing_documents(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` that ``judged_documents`` keeps, with all their columns, whatever their names.

    Rows without an id, language or source and repeated rows are judged like any other; null and empty texts go.
    """
    passed = judged_documents(documents).filter("kept").select(F.col("doc_id").alias("_id"), F.col("row_key").alias("_key")).distinct()
    # The row travels as one value, so that no name of its columns can clash.
    rows = documents.select(F.struct("*").alias("row"), F.col("doc_id").alias("doc_id"), row_key().alias("row_key"))
    return rows.join(passed, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("row_key") == F.col("_key")), "left_semi").select("row.*")
