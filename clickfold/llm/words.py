"""Words of whole texts as flat arrays, for use inside Spark tasks.

A word is a run of characters other than space and the controls tab to
carriage return. Texts arrive in Arrow batches; their words are numbered per
slice of a few megabytes, so everything done once per distinct word (hashing,
tokenizing) costs little, and everything else is arithmetic on whole arrays.
A null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

SLICE_BYTES = 6_000_000


class Words(NamedTuple):
    """``codes[starts[i]:starts[i + 1]]`` number the words of text i in ``vocabulary``."""

    starts: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array


def text_slices(batches: Iterable[pa.RecordBatch], text: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a slice holds at most ``size`` bytes of text, or a single longer text."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(lengths, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def flat_words(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, pa.Array]:
    """Where each text's words start in the flat array of all words, and that array."""
    filled = pc.fill_null(texts, "")
    lists = pc.ascii_split_whitespace(pc.ascii_lower(filled) if lower else filled)
    flat = lists.flatten()
    full = pc.greater(pc.binary_length(flat), 0)
    offsets = lists.offsets.to_numpy()
    before = np.concatenate([[0], np.cumsum(full.to_numpy(zero_copy_only=False))])
    return before[offsets - offsets[0]], flat.filter(full)


def numbered_words(texts: pa.Array, lower: bool = False) -> Words:
    starts, flat = flat_words(texts, lower)
    encoded = flat.dictionary_encode()
    return Words(starts, encoded.indices.to_numpy(), encoded.dictionary)


def word_hashes(vocabulary: pa.Array) -> np.ndarray:
    """64-bit hashes, the same on every machine."""
    if not len(vocabulary):
        return np.zeros(0, np.uint64)
    return pd.util.hash_array(vocabulary.to_numpy(zero_copy_only=False), categorize=False)


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread differences in any bit of 64-bit numbers over all bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def odd_constants(count: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 2**63, count, np.uint64) * np.uint64(2) + np.uint64(1)


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` neighbours in a flat array (runs over text ends included)."""
    count = len(hashes) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for i, constant in enumerate(odd_constants(length, length)):
        total += hashes[i : i + count] * constant
    return scramble(total)


def inside_one_text(starts: np.ndarray, length: int) -> np.ndarray:
    """True for each window of the flat array that does not run over the end of its text."""
    count = max(0, int(starts[-1]) - length + 1)
    left = np.repeat(starts[1:], np.diff(starts))[:count]
    return np.arange(count) + length <= left


def equal_windows(hashes: np.ndarray, codes: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """Number the windows of ``length`` words that begin at ``at`` so that equal numbers mean equal words.

    ``hashes`` and ``codes`` describe the words. Windows are sorted by hash;
    should different words share one, they are sorted by the words themselves.
    """
    if not len(at):
        return np.zeros(0, np.int64)
    keys = window_hashes(hashes, length)[at]
    order = np.argsort(keys)
    sorted_at = at[order]
    new = np.concatenate([[True], keys[order][1:] != keys[order][:-1]])
    same = np.flatnonzero(~new)
    if any((codes[sorted_at[same] + i] != codes[sorted_at[same - 1] + i]).any() for i in range(length)):
        words = np.stack([codes[at + i] for i in range(length)], axis=1)
        return np.unique(words, axis=0, return_inverse=True)[1].reshape(-1)
    numbers = np.empty(len(at), np.int64)
    numbers[order] = np.cumsum(new) - 1
    return numbers


def pack_numbers(values: np.ndarray) -> bytes:
    return zstandard.compress(np.ascontiguousarray(values).tobytes(), 1)


def unpack_numbers(blob: bytes, dtype) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(blob), dtype)


def string_bytes(strings: pa.Array) -> tuple[np.ndarray, memoryview]:
    """Where each string starts, and the bytes of all of them."""
    strings = strings.cast(pa.large_string())
    offsets = np.frombuffer(strings.buffers()[1], np.int64)[strings.offset : strings.offset + len(strings) + 1]
    data = memoryview(strings.buffers()[2] or b"")
    return offsets - offsets[0], data[int(offsets[0]) : int(offsets[-1])]


def strings_of(sizes: np.ndarray, data: bytes) -> pa.Array:
    """Strings of the given numbers of bytes, cut from ``data``."""
    offsets = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]).astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(sizes), pa.py_buffer(offsets), pa.py_buffer(data))
