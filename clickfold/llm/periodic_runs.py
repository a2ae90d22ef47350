"""Periodic runs: stretches of text that say the same few words again and again.

A run is a stretch of consecutive words in which words one period apart are
equal, and which cannot be made longer. Runs are found with a dictionary of
basic factors: for each power of two, the stretches (factors) of that many words are
named, so that equal names mean equal words, and each factor points to its
next occurrence in the text. Three occurrences at equal distances, at most
twice the factor's length, propose that distance as a period. The names then
tell in logarithmically many steps how far to either side the period holds.

A run of at least four periods is always proposed: take the factor length
from one period up to less than two. The next occurrence is then exactly one
period away, and there is room for three. For the same reason a proposed
distance is the smallest period of its run.

Only factors that a text has more than once are extended to the next length,
so ordinary prose is settled after a few lengths.
"""

from __future__ import annotations

import functools
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickfold.llm.words import Words, numbered_words, text_slices

#: The method relies on runs of at least four periods.
LEAST_PERIODS = 4
LEAST_WORDS = 6
FOUND = "doc_id bigint, n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, text string"


class Runs(NamedTuple):
    """``starts`` are places in the flat array of all words; sorted by them, then by period."""

    starts: np.ndarray
    lengths: np.ndarray
    periods: np.ndarray


class _Factors(NamedTuple):
    """Factors of one length that their text has more than once: names by place, and the distance to the next occurrence (0: none)."""

    names: np.ndarray
    steps: np.ndarray
    places: np.ndarray


def _named(keys: np.ndarray, places: np.ndarray, total: int) -> _Factors:
    order = np.argsort(keys, kind="stable")
    keys, sorted_places = keys[order], places[order]
    same = keys[1:] == keys[:-1]
    repeated = np.concatenate([same, [False]]) | np.concatenate([[False], same])
    # One entry more than there are words, so that places outside the array can be looked up.
    names, steps = np.full(total + 1, -1, np.int32), np.zeros(total + 1, np.int32)
    names[sorted_places[repeated]] = np.cumsum(np.concatenate([[True], ~same]))[repeated]
    steps[sorted_places[:-1][same]] = np.diff(sorted_places)[same]
    return _Factors(names, steps, places[names[places] >= 0])


def basic_factors(words: Words) -> list[_Factors]:
    """The dictionary: its entry k holds the factors of 2**k words."""
    total = len(words.codes)
    owner = np.repeat(np.arange(len(words.starts) - 1), np.diff(words.starts))
    if not total:
        return []
    found = [_named(owner * np.int64(len(words.vocabulary)) + words.codes, np.arange(total), total)]
    while len(found[-1].places):
        names, places, length = found[-1].names, found[-1].places, 2 ** (len(found) - 1)
        second = np.minimum(places + length, total)
        both = (names[second] >= 0) & (owner[np.minimum(second, total - 1)] == owner[places])
        places, second = places[both], second[both]
        if not len(places):
            break
        found.append(_named(names[places] * np.int64(total + 1) + names[second], places, total))
    return found


def _proposals(factors: _Factors, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and distances of three occurrences in arithmetic progression; of neighbouring places with one distance the first."""
    steps = factors.steps[factors.places]
    near = (steps > 0) & (steps <= 2 * length)
    places, steps = factors.places[near], steps[near]
    again = factors.steps[places + steps] == steps
    places, steps = places[again], steps[again]
    new = np.concatenate([[True], (np.diff(places) != 1) | (np.diff(steps) != 0)])[: len(places)]
    return places[new], steps[new].astype(np.int64)


def find_runs(words: Words, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> Runs:
    """All runs of at least ``least_words`` words and ``least_periods`` periods (four or more) in each text."""
    if least_periods < LEAST_PERIODS:
        raise ValueError(f"runs of fewer than {LEAST_PERIODS} periods cannot be told apart by this method")
    dictionary, total = basic_factors(words), len(words.codes)
    proposed = [_proposals(factors, 2**k) for k, factors in enumerate(dictionary)]
    places, periods = (np.concatenate([np.zeros(0, np.int64), *part]) for part in zip(*proposed)) if proposed else (np.zeros(0, np.int64),) * 2
    begin, end = places.copy(), places + periods
    for k in reversed(range(len(dictionary))):
        names, length = dictionary[k].names, 2**k
        # Beyond the last word and before the first, both look up the entry that names nothing.
        here, there = names[end - periods], names[np.minimum(end, total)]
        end += np.where((here >= 0) & (here == there), length, 0)
        here, there = names[np.maximum(begin - length, -1)], names[np.maximum(begin - length, -1) + periods * (begin >= length)]
        begin -= np.where((here >= 0) & (here == there), length, 0)
    long = end - begin >= np.maximum(least_words, least_periods * periods)
    keys = np.unique(begin[long] * np.int64(total + 1) + periods[long], return_index=True)[1]
    begin, end, periods = begin[long][keys], end[long][keys], periods[long][keys]
    return Runs(begin, end - begin, periods)


def _searched(batches, least_words: int, least_periods: int):
    for part in text_slices(batches):
        words = numbered_words(part.column("text"))
        runs = find_runs(words, least_words, least_periods)
        change = np.zeros(len(words.codes) + 1, np.int64)
        np.add.at(change, runs.starts + runs.periods, 1)
        np.add.at(change, runs.starts + runs.lengths, -1)
        kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
        offsets = pa.array(np.searchsorted(kept, words.starts), pa.int32())
        text = pc.binary_join(pa.ListArray.from_arrays(offsets, words.vocabulary.take(pa.array(words.codes[kept]))), " ")
        bounds = np.searchsorted(runs.starts, words.starts)
        starts = runs.starts - np.repeat(words.starts[:-1], np.diff(bounds))
        rows = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (starts, runs.lengths, runs.periods)], names=["start", "length", "period"])
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array(np.diff(words.starts), pa.int64()), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), rows), text],
            names=["doc_id", "n_words", "runs", "text"],
        )


def collapse_runs(documents: DataFrame, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> DataFrame:
    """Find periodic runs in every whole text of ``documents`` and leave one period of each.

    Returns per row ``doc_id, n_words, runs, text``: ``runs`` lists start
    (word number from 0), length and period in words, by start and then
    period; ``text`` holds the words left, joined by single spaces. A word
    goes if any run has it after that run's first period. Null and empty
    texts have no words and no runs. Rows are treated one by one, so null
    and repeated ids change nothing. Other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(functools.partial(_searched, least_words=least_words, least_periods=least_periods), FOUND)


def run_report(documents: DataFrame) -> DataFrame:
    """Per document the number of periodic runs, the longest one, and digests of all runs and of the collapsed text.

    Of runs equally long the first counts, then that of the smaller period. ``exponent_milli`` is length over period, in thousandths.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    found = collapse_runs(documents).select("doc_id", F.size("runs").cast("bigint").alias("n_runs"), longest.alias("longest"), lines.alias("lines"), "text")
    return found.select(
        "doc_id",
        "n_runs",
        (-F.col("longest.col2")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.col3")).alias("period"),
        F.expr("1000 * longest.length div -longest.col3").alias("exponent_milli"),
        F.sha2(F.col("lines").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("collapsed_sha256"),
    )
