"""A Bloom filter that holds counts as rounded logarithms.

A count's level is the number of powers of ``BASE`` up to it: counts 1, 2 and
3 have levels of their own, larger ones share a level with those up to half
as large again. Reading takes the middle of the level, so it is off by at most a quarter.

With ``BITS`` bits per entry and ``PROBES`` probes, a missing entry is taken for a
held one with a chance of about 0.1%, whatever the number of entries; a
count is then read one level too high.
"""

from __future__ import annotations

import numpy as np

from clickfold.llm.words import scramble

BASE = 1.5
BITS = 16
PROBES = 6
#: Powers of the base up to the largest 64-bit count.
POWERS = BASE ** np.arange(108)


def _middles() -> np.ndarray:
    """The count to read for each level, 0 for level 0."""
    least = np.ceil(POWERS)
    return np.concatenate([[0.0], (least[:-1] + least[1:] - 1) / 2])


COUNTS = _middles()


def level_of(counts: np.ndarray) -> np.ndarray:
    return np.searchsorted(POWERS, counts, side="right").astype(np.uint8)


def _first_and_step(hashes: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    """The bits that stand for a hash at a level are these multiples: first, first + step, first + 2 * step, ..."""
    mixed = scramble(hashes + np.uint64(level) * np.uint64(0x9E3779B97F4A7C15))
    return mixed & np.uint64(0xFFFFFFFF), (mixed >> np.uint64(32)) | np.uint64(1)


def build(hashes: np.ndarray, levels: np.ndarray) -> bytes:
    """The filter of 64-bit hashes, each with the level of its count."""
    size = -(-max(1, int(levels.sum(dtype=np.int64)) * BITS) // 8) * 8
    bits = np.zeros(size, bool)
    for level in range(1, int(levels.max(initial=0)) + 1):
        place, step = _first_and_step(hashes[levels >= level], level)
        for _ in range(PROBES):
            bits[place % np.uint64(size)] = True
            place += step
    return np.packbits(bits).tobytes()


def probe(data: bytes, hashes: np.ndarray) -> np.ndarray:
    """The level of each hash: one less than the first level that the filter does not hold."""
    bits, levels, left, level = np.frombuffer(data, np.uint8), np.zeros(len(hashes), np.uint8), np.arange(len(hashes)), 1
    while len(left) and len(bits) and level < len(COUNTS):
        place, step = _first_and_step(hashes[left], level)
        for _ in range(PROBES):
            bit = place % np.uint64(8 * len(bits))
            held = (bits[bit >> np.uint64(3)] << (bit & np.uint64(7)).astype(np.uint8)) & 128 > 0
            left, place, step = left[held], (place + step)[held], step[held]
        levels[left] = level
        level += 1
    return levels
