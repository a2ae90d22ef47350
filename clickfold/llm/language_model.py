"""A word bigram model of the corpus, its counts held in a log-frequency Bloom filter.

A text's probability is that of its words and an end, each given the word
before. Words are counted exactly. Of a bigram's count only the level is kept,
a rounded logarithm: the filter holds the pair (bigram, l) for every level l
up to that of its count, and a reader probes level after level until one is
missing. See ``count_filter`` for the rounding and the error.

The filter has a fixed number of bits per entry, so scores mean the same
whatever the size of the corpus. It is cut into segments by the bigrams'
hashes, which stay spread over the cluster. Each slice of the corpus sends its
distinct bigrams to the segments once: a segment first counts them, then
probes its filter for the same rows. So what is moved grows with the corpus.

The corpus is read once and kept as slices of numbered words, so everything is
counted and looked up once per distinct word or bigram of a slice.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickfold.llm import count_filter
from clickfold.llm.words import (
    numbered_words,
    pack_numbers,
    scramble,
    string_bytes,
    strings_of,
    text_slices,
    unpack_numbers,
    word_hashes,
)
from clickfold.sources.storage import save_scratch

#: Weight of the single-word model in a word's probability, as a number of observations.
SMOOTHING = 4.0
#: Training tokens per segment of the filter, which bounds the distinct bigrams that one task holds.
SEGMENT_TOKENS = 1_000_000

SLICES = "slice bigint, doc_ids array<bigint>, held array<boolean>, starts binary, codes binary, sizes binary, words binary, tokens bigint, texts bigint"
WORDS = "segment bigint, slice bigint, words binary, sizes binary, counts binary"
BIGRAMS = "segment bigint, slice bigint, bigrams binary, counts binary"
LEVELS = "slice bigint, segment bigint, trained boolean, levels binary"
SCORES = "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"


def _names(schema: str) -> list[str]:
    return [c.split()[0] for c in schema.split(", ")]


def _slices(batches):
    part = TaskContext.get().partitionId()
    for number, piece in enumerate(text_slices(batches)):
        words = numbered_words(piece.column("text"), lower=True)
        held = piece.column("held").to_numpy(zero_copy_only=False).astype(bool)
        offsets, data = string_bytes(words.vocabulary)
        row = [
            pa.array([(part << 32) + number]),
            pa.array([piece.column("doc_id")], pa.list_(pa.int64())),
            pa.array([held.tolist()], pa.list_(pa.bool_())),
            *(pa.array([pack_numbers(x)], pa.binary()) for x in (words.starts, words.codes.astype(np.int32), np.diff(offsets).astype(np.int32))),
            pa.array([zstandard.compress(data, 3)], pa.binary()),
            pa.array([int((np.diff(words.starts)[~held] + 1).sum())]),
            pa.array([int((~held).sum())]),
        ]
        yield pa.RecordBatch.from_arrays(row, names=_names(SLICES))


class _Slice:
    """A slice of the corpus: texts of numbered words, with a hash of each distinct word."""

    def __init__(self, row: dict):
        self.number, self.doc_ids, self.held = row["slice"], row["doc_ids"], np.array(row["held"], bool)
        self.starts, self.codes = unpack_numbers(row["starts"], np.int64), unpack_numbers(row["codes"], np.int32)
        self.vocabulary = strings_of(unpack_numbers(row["sizes"], np.int32), zstandard.decompress(row["words"]))
        self.hashes = word_hashes(self.vocabulary)

    def bigrams(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hash of each token with the one before, over all texts with their ends; the place of each end, and each token's text."""
        sizes = np.diff(self.starts) + 1
        ends = np.cumsum(sizes) - 1
        after = np.insert(self.hashes[self.codes], self.starts[1:], np.uint64(1))
        before = np.concatenate([[np.uint64(1)], after[:-1]]).astype(np.uint64)
        return scramble(before * np.uint64(0x9E3779B97F4A7C15) + after), ends, np.repeat(np.arange(len(sizes)), sizes)

    def counted_bigrams(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The distinct bigrams, how often training texts have each, and each token's place among them; the ends and owners of ``bigrams``."""
        hashes, ends, owner = self.bigrams()
        distinct, place = np.unique(hashes, return_inverse=True)
        return distinct, np.bincount(place[~self.held[owner]], minlength=len(distinct)), place, ends, owner


def _rows(batches):
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1).to_pylist()[0]
            yield row, _Slice(row)


def _dealt(hashes: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Words in order of their segments, and where each segment's words start."""
    part = (scramble(hashes) % np.uint64(segments)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    return order, np.searchsorted(part[order], np.arange(segments + 1))


def _word_rows(rows: list[tuple[int, int | None, pa.Array, np.ndarray]]) -> pa.RecordBatch:
    """Rows of a segment's number, a slice's number, words and their counts."""
    packed = []
    for segment, number, words, counts in rows:
        offsets, data = string_bytes(words)
        packed.append((segment, number, zstandard.compress(data, 3), pack_numbers(np.diff(offsets).astype(np.int32)), pack_numbers(counts)))
    types = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*packed), types)], names=_names(WORDS))


def _words_of(batch: pa.RecordBatch) -> pa.Array:
    """All words of the rows of ``batch``, one after the other."""
    sizes = [unpack_numbers(x.as_py(), np.int32) for x in batch.column("sizes")]
    return strings_of(np.concatenate(sizes), b"".join(zstandard.decompress(x.as_py()) for x in batch.column("words")))


def _words(batches, segments: int):
    """The distinct words of a slice and how often its training texts have them, a row for each segment."""
    for _, piece in _rows(batches):
        training = np.repeat(~piece.held, np.diff(piece.starts))
        counts = np.bincount(piece.codes[training], minlength=len(piece.hashes))
        order, bounds = _dealt(piece.hashes, segments)
        words = piece.vocabulary.take(pa.array(order))
        found = [(n, piece.number, words[a:b], counts[order[a:b]]) for n, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())) if b > a]
        if found:
            yield _word_rows(found)


def _word_totals(batches):
    """The distinct words of each segment with their counts in all training texts; added up as rows arrive."""
    found: dict[int, tuple[pa.Array, np.ndarray]] = {}
    for batch in batches:
        segments = batch.column("segment").to_numpy()
        for number in np.unique(segments).tolist():
            rows = batch.filter(pa.array(segments == number))
            words, counts = found.get(number, (pa.array([], pa.large_string()), np.zeros(0, np.int64)))
            added = [unpack_numbers(x.as_py(), np.int64) for x in rows.column("counts")]
            encoded = pa.concat_arrays([words, _words_of(rows)]).dictionary_encode()
            found[number] = encoded.dictionary, np.bincount(encoded.indices.to_numpy(), np.concatenate([counts, *added])).astype(np.int64)
    for number, (words, counts) in found.items():
        yield _word_rows([(number, None, words, counts)])


def _known_words(batches):
    for batch in batches:
        yield pa.RecordBatch.from_arrays([pa.array([int((unpack_numbers(x.as_py(), np.int64) > 0).sum()) for x in batch.column("counts")], pa.int64())], names=["known"])


def _word_answers(batches):
    """Rows come sorted by segment, its totals before the slices that ask for them; only the totals are held."""
    words, totals = pa.array([], pa.large_string()), np.zeros(0, np.int64)
    for batch in batches:
        segments, held = batch.column("segment").to_numpy(), batch.column("slice").is_null().to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(np.concatenate([[True], (np.diff(segments) != 0) | (held[1:] != held[:-1]), [True]])).tolist()
        for a, b in zip(cuts[:-1], cuts[1:]):
            rows = batch.slice(a, b - a)
            if held[a]:
                words, totals = _words_of(rows), unpack_numbers(rows.column("counts")[0].as_py(), np.int64)
                continue
            sizes = [len(unpack_numbers(x.as_py(), np.int32)) for x in rows.column("sizes")]
            found = totals[pc.index_in(_words_of(rows), value_set=words).to_numpy()]
            answers = [pack_numbers(x) for x in np.split(found, np.cumsum(sizes)[:-1])]
            yield pa.RecordBatch.from_arrays([rows.column("slice"), rows.column("segment"), pa.array(answers, pa.binary())], names=["slice", "segment", "totals"])


def _segments(hashes: np.ndarray, segments: int) -> np.ndarray:
    """The segment of each hash, which grows with the hash."""
    return ((hashes >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)).astype(np.int64)


def _packed(hashes: np.ndarray) -> bytes:
    """The lowest five bytes of each hash, which tell the bigrams of a segment apart."""
    return np.ascontiguousarray(hashes).view(np.uint8).reshape(-1, 8)[:, :5].tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    wide = np.zeros((len(data) // 5, 8), np.uint8)
    wide[:, :5] = np.frombuffer(data, np.uint8).reshape(-1, 5)
    return wide.view(np.uint64).ravel()


def _by_segment(hashes: np.ndarray, segments: int) -> list[tuple[int, slice]]:
    """The segments that sorted hashes fall into, and the part of the hashes in each."""
    part = _segments(hashes, segments)
    cuts = np.flatnonzero(np.concatenate([[True], np.diff(part) != 0, [True]])).tolist() if len(part) else [0]
    return [(int(part[a]), slice(a, b)) for a, b in zip(cuts[:-1], cuts[1:])]


def _bigrams(batches, segments: int):
    """The distinct bigrams of a slice, in rows for each segment: those of training texts with how often these have them, and all others."""
    for _, piece in _rows(batches):
        distinct, counts = piece.counted_bigrams()[:2]
        rows = []
        for known in (True, False):
            chosen = (counts > 0) == known
            hashes, found = distinct[chosen], counts[chosen].astype(np.uint32)
            rows += [(number, piece.number, _packed(hashes[part]), pack_numbers(found[part]) if known else None) for number, part in _by_segment(hashes, segments)]
        if rows:
            types = (pa.int64(), pa.int64(), pa.binary(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=_names(BIGRAMS))


def _level_rows(segment: int, trained: bool, rows: list[tuple], levels: np.ndarray) -> pa.RecordBatch:
    """The levels of the bigrams in ``rows``, one row for each slice."""
    ends = np.cumsum([len(data) // 5 for _, data, _ in rows])[:-1]
    packed = pa.array([pack_numbers(x) for x in np.split(levels, ends)], pa.binary())
    columns = [pa.array([number for number, _, _ in rows]), pa.array([segment] * len(rows)), pa.array([trained] * len(rows)), packed]
    return pa.RecordBatch.from_arrays(columns, names=_names(LEVELS))


def _answers(batches):
    """The levels of all bigrams that slices have in a segment, from the segment's filter.

    Rows come sorted by segment, those of training texts first. These are held
    until the filter is built from them, which the segment's number of training
    tokens bounds; all others are answered as they arrive. Bigrams of several
    slices are probed together, each once.
    """
    number, waiting, held = None, [], b""

    def build() -> pa.RecordBatch:
        nonlocal waiting, held
        bigrams, place = np.unique(_unpacked(b"".join(data for _, data, _ in waiting)), return_inverse=True)
        counts = np.bincount(place, np.concatenate([unpack_numbers(found, np.uint32) for _, _, found in waiting])).astype(np.int64)
        held = count_filter.build(bigrams, count_filter.level_of(counts))
        rows, waiting = waiting, []
        return _level_rows(number, True, rows, count_filter.probe(held, bigrams)[place])

    for batch in batches:
        segments, trained = batch.column("segment").to_numpy(), batch.column("counts").is_valid().to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(np.concatenate([[True], (np.diff(segments) != 0) | (trained[1:] != trained[:-1]), [True]])).tolist()
        for a, b in zip(cuts[:-1], cuts[1:]):
            rows = list(zip(*(batch.column(c).slice(a, b - a).to_pylist() for c in ("slice", "bigrams", "counts"))))
            if waiting and (segments[a] != number or not trained[a]):
                yield build()
            if segments[a] != number:
                number, held = int(segments[a]), b""
            if trained[a]:
                waiting += rows
            else:
                bigrams, place = np.unique(_unpacked(b"".join(data for _, data, _ in rows)), return_inverse=True)
                yield _level_rows(number, False, rows, count_filter.probe(held, bigrams)[place])
    if waiting:
        yield build()


def _levels(counts: np.ndarray, answers: list[dict]) -> np.ndarray:
    """Levels of a slice's distinct bigrams, as answered by the segments."""
    levels = np.zeros(len(counts), np.uint8)
    for trained in (True, False):
        found = [unpack_numbers(a["levels"], np.uint8) for a in sorted(answers, key=lambda a: a["segment"]) if a["trained"] == trained]
        levels[(counts > 0) == trained] = np.concatenate([np.zeros(0, np.uint8), *found])
    return levels


def _scores(batches, segments: int, tokens: int, texts: int, distinct: int):
    for row, piece in _rows(batches):
        order, bounds = _dealt(piece.hashes, segments)
        totals = np.zeros(len(piece.hashes), np.int64)
        for answer in row["word_counts"] or []:
            a, b = bounds[answer["segment"] : answer["segment"] + 2]
            totals[order[a:b]] = unpack_numbers(answer["totals"], np.int64)
        _, counts, place, ends, owner = piece.counted_bigrams()
        count = np.insert(totals[piece.codes], piece.starts[1:], texts)
        before = np.concatenate([[texts], count[:-1]])
        single = (count + 1) / (tokens + distinct + 1)
        pair = count_filter.COUNTS[_levels(counts, row["answers"])][place]
        smoothed = (np.minimum(pair, before) + SMOOTHING * single) / (before + SMOOTHING)
        total = lambda values: np.bincount(owner, values, len(ends))
        columns = [
            pa.array(piece.doc_ids, pa.int64()),
            pa.array(piece.held),
            pa.array(np.diff(piece.starts) + 1),
            pa.array(total(count > 0).astype(np.int64)),
            pa.array(np.full(len(ends), tokens)),
            pa.array(total(np.log10(single))),
            pa.array(total(np.log10(smoothed))),
        ]
        yield pa.RecordBatch.from_arrays(columns, names=_names(SCORES))


def score_documents(documents: DataFrame, held_out: Column, broadcast_bytes: int = 0, segment_tokens: int = SEGMENT_TOKENS) -> DataFrame:
    """Score every whole text of ``documents`` by a model of those rows for which ``held_out`` is not true.

    Returns per row ``doc_id, held_out, n_tokens`` (words and one end),
    ``n_known`` (tokens that training texts have), ``train_tokens``,
    ``base_score`` (log10 probability by single words, one added to each
    count) and ``score`` (that of the bigram model). Letters A to Z count in
    either case. A null text is treated as empty: an end alone. Null and
    repeated ids change nothing; other columns are ignored. ``broadcast_bytes``
    is accepted for older callers; no filter is sent to all workers any more.
    """
    spark = documents.sparkSession
    held = F.coalesce(held_out, F.lit(False)).alias("held")
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"), held)
    slices, _ = save_scratch(texts.mapInArrow(_slices, SLICES), "slices")
    tokens, training = slices.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("texts"), F.lit(0))).first()

    segments = max(1, -(-tokens // segment_tokens))
    by_segment = F.col("segment").cast("int")
    words = slices.mapInArrow(functools.partial(_words, segments=segments), WORDS)
    totals, _ = save_scratch(words.repartitionById(segments, by_segment).mapInArrow(_word_totals, WORDS), "word-counts")
    distinct = (totals.mapInArrow(_known_words, "known bigint").agg(F.sum("known")).first()[0] or 0) + (training > 0)
    dealt = totals.unionByName(words.withColumn("counts", F.lit(None).cast("binary"))).repartitionById(segments, by_segment)
    answers = dealt.sortWithinPartitions("segment", F.col("slice").asc_nulls_first()).mapInArrow(_word_answers, "slice bigint, segment bigint, totals binary")
    known = answers.groupBy("slice").agg(F.collect_list(F.struct("segment", "totals")).alias("word_counts"))

    bigrams = slices.mapInArrow(functools.partial(_bigrams, segments=segments), BIGRAMS).repartitionById(segments, by_segment)
    levels = bigrams.sortWithinPartitions("segment", F.col("counts").isNull()).mapInArrow(_answers, LEVELS)
    answers = levels.groupBy("slice").agg(F.collect_list(F.struct("segment", "trained", "levels")).alias("answers"))
    answered = slices.join(answers.join(known, "slice", "left"), "slice")
    return answered.mapInArrow(functools.partial(_scores, segments=segments, tokens=tokens, texts=training, distinct=distinct), SCORES)
