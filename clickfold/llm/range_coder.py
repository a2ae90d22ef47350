"""Static range asymmetric numeral systems (rANS) over token ids, many interleaved streams at a time.

A block deals its ids to lanes in turn: id i belongs to lane i mod LANES.
Each lane has its own state, so one step codes an id per lane with array
arithmetic. All blocks share one frequency table. While a block is encoded,
the lanes' states are noted every so many steps; decoding can start at any
of these checkpoints, so several tasks can share one block.
"""

from __future__ import annotations

import zlib
from typing import NamedTuple

import numpy as np

#: Frequencies add up to 2**SCALE.
SCALE = 18
LANES = 2048
CHECKPOINT_STEPS = 128
#: States stay in [LOW, LOW * 2**32) between steps.
LOW = np.uint64(2**31)


class Model(NamedTuple):
    frequency: np.ndarray
    start: np.ndarray
    symbol: np.ndarray


class Block(NamedTuple):
    """``stream`` holds the 32-bit words in the order a decoder reads them.

    Checkpoint k belongs to step k * CHECKPOINT_STEPS: the place in the
    stream and the lanes' states from which that step can be decoded.
    """

    count: int
    crc: int
    stream: bytes
    places: bytes
    states: bytes


def scaled_frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale counts to add up to 2**SCALE, leaving every id that occurs at least 1."""
    total = int(counts.sum())
    if not total:
        return np.zeros(len(counts), np.uint32)
    if np.count_nonzero(counts) > 2**SCALE:
        raise ValueError("more distinct ids than the frequency table can tell apart")
    scaled = np.where(counts > 0, np.maximum(1, counts * (2**SCALE / total)), 0).astype(np.int64)
    excess = int(scaled.sum()) - 2**SCALE
    # Take what is too much from the frequent ids, in proportion; give what is missing to the first of them.
    while excess > 0:
        spare = scaled - 1
        cut = np.minimum(spare.clip(0), -(-spare.clip(0) * excess // max(1, int(spare.clip(0).sum()))))
        cut[np.cumsum(cut) > excess] = 0
        if not cut.any():
            cut[int(np.argmax(scaled))] = 1
        scaled -= cut
        excess -= int(cut.sum())
    scaled[int(np.argmax(scaled))] -= excess
    return scaled.astype(np.uint32)


def model_of(frequency: np.ndarray) -> Model:
    frequency = frequency.astype(np.uint64)
    return Model(frequency, np.cumsum(frequency) - frequency, np.repeat(np.arange(len(frequency), dtype=np.uint32), frequency.astype(np.int64)))


def encode(ids: np.ndarray, model: Model) -> Block:
    count = len(ids)
    frequency, start = model.frequency[ids], model.start[ids]
    state = np.full(LANES, LOW, np.uint64)
    steps = -(-count // LANES)
    words: list[np.ndarray] = []
    written, marks = 0, []
    for step in range(steps - 1, -1, -1):
        own = slice(step * LANES, min(count, (step + 1) * LANES))
        f, lanes = frequency[own], state[: own.stop - own.start]
        full = lanes >= f << np.uint64(63 - SCALE)
        emitted = lanes[full].astype(np.uint32)
        lanes = np.where(full, lanes >> np.uint64(32), lanes)
        high = lanes // f
        state[: len(lanes)] = (high << np.uint64(SCALE)) + (lanes - high * f) + start[own]
        words.append(emitted)
        written += len(emitted)
        if step % CHECKPOINT_STEPS == 0:
            marks.append((written, state.copy()))
    marks.reverse()
    places = np.array([written - w for w, _ in marks], np.uint32)
    states = np.concatenate([s for _, s in marks]) if marks else state[:0]
    stream = np.concatenate(words[::-1]) if words else np.zeros(0, np.uint32)
    return Block(count, zlib.crc32(ids.astype("<u4").tobytes()), stream.astype("<u4").tobytes(), places.astype("<u4").tobytes(), states.astype("<u8").tobytes())


def decode(block: Block, model: Model, first: int = 0, last: int | None = None) -> np.ndarray:
    """The ids from checkpoint ``first`` up to checkpoint ``last``, or to the end of the block."""
    places = np.frombuffer(block.places, "<u4")
    stream = np.frombuffer(block.stream, "<u4").astype(np.uint64)
    begin = first * CHECKPOINT_STEPS * LANES
    end = block.count if last is None or last >= len(places) else last * CHECKPOINT_STEPS * LANES
    out = np.zeros(max(0, end - begin), np.uint32)
    if not len(out):
        return out
    state = np.frombuffer(block.states, "<u8").reshape(-1, LANES)[first].astype(np.uint64)
    at = int(places[first])
    mask = np.uint64(2**SCALE - 1)
    for offset in range(0, len(out), LANES):
        lanes = state[: min(LANES, len(out) - offset)]
        slot = lanes & mask
        ids = model.symbol[slot]
        out[offset : offset + len(lanes)] = ids
        lanes = model.frequency[ids] * (lanes >> np.uint64(SCALE)) + slot - model.start[ids]
        low = np.flatnonzero(lanes < LOW)
        lanes[low] = (lanes[low] << np.uint64(32)) | stream[at : at + len(low)]
        at += len(low)
        state[: len(lanes)] = lanes
    if first == 0 and end == block.count and zlib.crc32(out.astype("<u4").tobytes()) != block.crc:
        raise ValueError("a block of token ids does not match its checksum")
    return out
