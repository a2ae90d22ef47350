"""Passages that repeat across documents, removed from all but the first document that holds them.

Every window of ``WINDOW`` words of the corpus has to meet its equals, but
sending each window on its own would multiply the corpus thirteenfold. A
window's minimiser is the two-word run in it that ranks first; neighbouring
windows mostly share theirs, and travel to its bucket as one packed run of
words (a super-k-mer, two to three times the corpus before compression).
Runs with many bytes rank first, so that frequent short words rarely name a bucket.
Equal packed runs of one slice of the input travel once, for the smallest
document that has them: the others are known to be repeats at once, so a
passage found in a third of all documents does not fill its bucket.
A minimiser that very many different windows share, as the links at the foot
of every page do, would fill a bucket all the same. A first pass over the texts adds up
what each bucket would get; windows of overfull buckets are then dealt
by a hash of all their words instead, each on its own.
In a bucket, sorting brings equal windows together; their words are compared,
not only their hashes.
"""

from __future__ import annotations

import functools
import hashlib
import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickfold.llm.words import (
    equal_windows,
    flat_words,
    inside_one_text,
    numbered_words,
    pack_numbers,
    scramble,
    string_bytes,
    strings_of,
    text_slices,
    unpack_numbers,
    window_hashes,
    word_hashes,
)

WINDOW = 13
MINIMISER = 2
#: Text per bucket, which bounds what one group of windows takes in memory.
BUCKET_BYTES = 3_000_000
#: A bucket is overfull at so many times the average.
OVERFULL = 3
PACKED = "bucket bigint, lines binary, sizes binary, docs binary, positions binary, stops binary, checks binary"


def _rows(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of each range, one range after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


def _check_sums(hashes: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Sum of the word hashes of each range; tells whether a range still holds the words it was found with."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes, dtype=np.uint64)])
    return (total[stops] - total[starts]).astype(np.uint32)


def minimiser_ranks(hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """For each window of the flat array, the smallest rank among its two-word runs."""
    grams = window_hashes(hashes, MINIMISER)
    size = sum(lengths[i : len(lengths) - MINIMISER + 1 + i] for i in range(MINIMISER))
    rank = (grams >> np.uint64(3)) | ((7 - np.minimum(size // 8, 7)).astype(np.uint64) << np.uint64(61))
    inner = WINDOW - MINIMISER + 1
    return functools.reduce(np.minimum, [rank[i : len(rank) - inner + 1 + i] for i in range(inner)])


class _Runs(NamedTuple):
    """Stretches of neighbouring windows of a text that go to one bucket: first word, number of words and text of each."""

    starts: np.ndarray
    flat: pa.Array
    hashes: np.ndarray
    begin: np.ndarray
    lengths: np.ndarray
    owner: np.ndarray
    bucket: np.ndarray


def _runs(texts: pa.Array, buckets: int, overfull: np.ndarray) -> _Runs | None:
    """The runs of the texts; None if no text is as long as a window."""
    starts, flat = flat_words(texts)
    inside = np.flatnonzero(inside_one_text(starts, WINDOW))
    if not len(inside):
        return None
    encoded = flat.dictionary_encode()
    hashes = word_hashes(encoded.dictionary)[encoded.indices.to_numpy()]
    ranks = minimiser_ranks(hashes, pc.binary_length(flat).to_numpy())[inside]
    bucket_of = lambda ranks: (scramble(ranks) % np.uint64(buckets)).astype(np.int64)
    if len(overfull):
        dealt_anew = np.isin(bucket_of(ranks), overfull)
        ranks[dealt_anew] = window_hashes(hashes, WINDOW)[inside[dealt_anew]]
    owner = np.repeat(np.arange(len(texts)), np.diff(starts))[inside]
    first = np.flatnonzero(np.concatenate([[True], (ranks[1:] != ranks[:-1]) | (owner[1:] != owner[:-1])]))
    lengths = np.diff(np.append(first, len(inside))) + WINDOW - 1
    return _Runs(starts, flat, hashes, inside[first], lengths, owner[first], bucket_of(ranks[first]))


def _bucket_words(batches, buckets: int):
    """Words that a slice sends to each bucket, equal runs once."""
    for part in text_slices(batches, size=4_000_000):
        runs = _runs(part.column("text"), buckets, np.zeros(0, np.int64))
        if runs:
            total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(runs.hashes, dtype=np.uint64)])
            _, distinct = np.unique(total[runs.begin + runs.lengths] - total[runs.begin], return_index=True)
            found, place = np.unique(runs.bucket[distinct], return_inverse=True)
            words = np.bincount(place, runs.lengths[distinct]).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(words)], names=["bucket", "words"])


def overfull_buckets(texts: DataFrame, buckets: int) -> np.ndarray:
    """Buckets that would get over ``OVERFULL`` times the average; at most one in ``OVERFULL`` of them."""
    sizes = texts.mapInArrow(functools.partial(_bucket_words, buckets=buckets), "bucket bigint, words bigint").groupBy("bucket").agg(F.sum("words").alias("words"))
    average = F.sum("words").over(Window.partitionBy()) / F.lit(buckets)
    return np.array([row.bucket for row in sizes.withColumn("average", average).filter(F.col("words") > OVERFULL * F.col("average")).collect()], np.int64)


def _packed_runs(batches, buckets: int, overfull: np.ndarray):
    for part in text_slices(batches, size=4_000_000):
        runs = _runs(part.column("text"), buckets, overfull)
        if not runs:
            continue
        starts, flat, hashes, begin, lengths, owner, bucket = runs
        docs = part.column("doc_id").cast(pa.int64()).to_numpy()[owner]
        order = np.lexsort((begin, docs, bucket))
        begin, owner, docs, bucket, lengths = (x[order] for x in (begin, owner, docs, bucket, lengths))
        offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
        lines = pc.binary_join(pa.ListArray.from_arrays(offsets, flat.take(pa.array(_rows(begin, lengths)))), " ")
        same = lines.dictionary_encode().indices.to_numpy()
        _, earliest = np.unique(same, return_index=True)
        repeat = docs > docs[earliest][same]
        positions = begin - starts[owner]
        if repeat.any():
            sums = _check_sums(hashes, begin[repeat], begin[repeat] + lengths[repeat])
            found = pack_numbers(docs[repeat]), pack_numbers(positions[repeat]), pack_numbers(positions[repeat] + lengths[repeat]), pack_numbers(sums)
            yield _record([(buckets + int(docs[0]) % buckets, None, None, *found)])
        keep = np.flatnonzero(~repeat)
        ends, data = string_bytes(lines.take(pa.array(keep)))
        sizes = np.diff(ends).astype(np.int32)
        cuts = np.flatnonzero(np.concatenate([[True], np.diff(bucket[keep]) != 0, [True]]))
        yield _record(
            [
                (
                    int(bucket[keep[a]]),
                    zstandard.compress(data[int(ends[a]) : int(ends[b])], 3),
                    pack_numbers(sizes[a:b]),
                    pack_numbers(np.diff(docs[keep[a:b]], prepend=0)),
                    pack_numbers(positions[keep[a:b]].astype(np.int32)),
                    None,
                    None,
                )
                for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())
            ]
        )


def _record(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows))
    names = [c.split()[0] for c in PACKED.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), *(pa.array(c, pa.binary()) for c in columns[1:])], names=names)


def _ranges(docs, starts, stops, checks) -> pa.Table:
    """One row per document with its repeated ranges as arrays."""
    order = np.argsort(docs, kind="stable")
    ids, first = np.unique(docs[order], return_index=True)
    offsets = np.append(first, len(docs)).astype(np.int32)
    arrays = [pa.ListArray.from_arrays(offsets, pa.array(x[order].astype(np.int64))) for x in (starts, stops, checks)]
    return pa.table([pa.array(ids, pa.int64()), *arrays], names=["doc_id", "starts", "stops", "checks"])


def _repeats_of_bucket(table: pa.Table) -> pa.Table:
    rows = table.to_pylist()
    if rows[0]["lines"] is None:
        parts = [[unpack_numbers(r[c], t) for r in rows] for c, t in (("docs", np.int64), ("positions", np.int64), ("stops", np.int64), ("checks", np.uint32))]
        return _ranges(*(np.concatenate(p) for p in parts))
    sizes = np.concatenate([unpack_numbers(r["sizes"], np.int32) for r in rows])
    docs = np.concatenate([np.cumsum(unpack_numbers(r["docs"], np.int64)) for r in rows])
    positions = np.concatenate([unpack_numbers(r["positions"], np.int32) for r in rows]).astype(np.int64)
    data = b"".join(zstandard.decompress(r["lines"]) for r in rows)
    words = numbered_words(strings_of(sizes, data))
    hashes = word_hashes(words.vocabulary)[words.codes]
    at = np.flatnonzero(inside_one_text(words.starts, WINDOW))
    numbers = equal_windows(hashes, words.codes, at, WINDOW)
    line = np.repeat(np.arange(len(sizes)), np.diff(words.starts))[at]
    least = np.full(numbers.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(least, numbers, docs[line])
    found = np.flatnonzero(docs[line] > least[numbers])
    if not len(found):
        return _ranges(*(np.zeros(0, np.int64),) * 4)
    # Neighbouring windows of one packed run become one range.
    at, line = at[found], line[found]
    first = np.flatnonzero(np.concatenate([[True], (np.diff(at) != 1) | (np.diff(line) != 0)]))
    last = np.append(first[1:], len(at)) - 1
    sums = _check_sums(hashes, at[first], at[last] + WINDOW)
    start = positions[line[first]] + at[first] - words.starts[line[first]]
    return _ranges(docs[line[first]], start, start + at[last] - at[first] + WINDOW, sums)


def _kept_words(batches):
    for part in text_slices(batches):
        words = numbered_words(part.column("text"))
        total = int(words.starts[-1])
        change = np.zeros(total + 1, np.int64)
        nested = [pc.list_flatten(part.column(c)) for c in ("starts", "stops", "checks")]
        if len(nested[0]):
            starts, stops, checks = (pc.list_flatten(x).to_numpy() for x in nested)
            owner = pc.list_parent_indices(part.column("starts")).to_numpy()[pc.list_parent_indices(nested[0]).to_numpy()]
            size = np.diff(words.starts)[owner]
            fits = stops <= size
            starts, stops = (starts + words.starts[owner])[fits], (stops + words.starts[owner])[fits]
            hashes = word_hashes(words.vocabulary)[words.codes]
            right = _check_sums(hashes, starts, stops) == checks[fits]
            np.add.at(change, starts[right], 1)
            np.add.at(change, stops[right], -1)
        kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
        offsets = np.searchsorted(kept, words.starts).astype(np.int32)
        flat = words.vocabulary.take(pa.array(words.codes[kept]))
        texts = pc.binary_join(pa.ListArray.from_arrays(offsets, flat), " ")
        n_words = np.diff(words.starts)
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_words - np.diff(offsets), pa.int64()), texts],
            names=["doc_id", "n_words", "n_removed", "text"],
        )


def without_repeated_passages(documents: DataFrame) -> DataFrame:
    """Remove each word covered by a window of 13 words that a document with a smaller ``doc_id`` also has.

    Returns ``doc_id, n_words, n_removed, text`` for every row of
    ``documents``, the text being the words left, joined by single spaces.
    Windows are judged on the input, not on what is left. Null and empty
    texts have no words. Rows without a ``doc_id`` keep all their words and
    take none from others; rows that share one do not take words from each
    other. Other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(1, math.ceil(size / BUCKET_BYTES))
    named = texts.filter("doc_id is not null")
    overfull = overfull_buckets(named, buckets)
    runs = named.mapInArrow(functools.partial(_packed_runs, buckets=buckets, overfull=overfull), PACKED)
    ranges = runs.groupBy("bucket").applyInArrow(
        _repeats_of_bucket, "doc_id bigint, starts array<bigint>, stops array<bigint>, checks array<bigint>"
    )
    by_document = ranges.groupBy("doc_id").agg(*(F.collect_list(c).alias(c) for c in ("starts", "stops", "checks")))
    return texts.join(by_document, "doc_id", "left").mapInArrow(_kept_words, "doc_id bigint, n_words bigint, n_removed bigint, text string")
