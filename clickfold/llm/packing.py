"""Documents packed into training sequences whose attention costs are alike.

A sequence costs its tokens and, as attention compares all tokens of a
document with each other, a part that grows with the square of each piece.
A slice of the corpus is packed at a time, inside the task that tokenized it,
so nothing is shuffled. Documents longer than a sequence first fill whole
sequences. What is left of them and all others go, longest first, to the
sequence that costs least so far and still has room. A piece is cut only if
no sequence has room for all of it.

Sequences have a fixed length. Only a slice's last few are shorter: their
lengths are the powers of two that make up the rest, so no token is padding
and a trainer meets a dozen shapes at most.
"""

from __future__ import annotations

import codecs
import functools
import itertools
import os
import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import Split

from clickfold.llm.words import string_bytes, text_slices

#: Tokens at which attention within a piece costs as much as everything else; six times the width of a model of 1024.
EVEN_TOKENS = 6 * 1024
REMEMBERED_CHUNKS = 250_000
TOGETHER = 500
#: Bytes of text packed at once.
TEXT_BYTES = 12_000_000
PIECES = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"


def _byte_set(values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), np.frombuffer(values, np.uint8))


#: Bytes that can begin a special token or white space outside ASCII.
UNSURE = _byte_set(b"<\xc2\xe1\xe2\xe3")
LETTER = _byte_set(string.ascii_letters.encode())
#: Punctuation that belongs neither to a contraction nor to a special token.
PUNCTUATION = _byte_set(string.punctuation.encode().translate(None, b"'<>|"))


def _printable_bytes() -> str:
    """How byte-level models write each byte: printable ones as in Latin-1, all others as the characters from U+0100 on."""
    printable, others = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}, itertools.count(0x100)
    return "".join(chr(byte if byte in printable else next(others)) for byte in range(0x100))


PRINTABLE_BYTES = _printable_bytes()
LATIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ɏ]+$"


def separate_chunks(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Cut texts where a byte-level tokenizer starts anew; returns where each text's chunks start, and the chunks.

    It does so before a space that stands right before a word, around a last line break before a word, and
    between a letter and most punctuation. The chunks can be tokenized one by one, and many are equal.
    """
    bounds, buffer = string_bytes(pc.fill_null(texts, ""))
    data = np.frombuffer(buffer, np.uint8)
    begins = np.zeros(len(data) + 1, bool)
    begins[bounds] = True
    before_word = (data[1:] > 0x20) & ~UNSURE[data[1:]] & ~begins[1:-1]
    line = np.flatnonzero((data[:-1] == 0x0A) & before_word)
    cut = begins.copy()
    cut[:-2] |= (data[:-1] == 0x20) & before_word
    cut[line] = True
    cut[line + 1] = True
    cut[1:-1] |= LETTER[data[:-1]] & PUNCTUATION[data[1:]]
    cuts = np.flatnonzero(cut)
    chunks = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(buffer))
    return np.searchsorted(cuts, bounds), chunks


class ChunkTokenizer:
    """Ids of chunks, as bytes of 32-bit numbers. Words of Latin letters go straight to the tokenizer's model, many at a time."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.whole = Tokenizer.from_file(path)
        self.letters = Tokenizer(self.whole.model)
        self.letters.pre_tokenizer = Split(PRINTABLE_BYTES[0x0A], "isolated")
        self.known: dict[str, bytes] = {}
        self.line = self.ids("\n")
        probe = ["It", "'s", " a", "  ", "\n", "test", ",", " 12\n", "\n", "x"]
        if len(self.line) != 1 or self.ids("It's a  \ntest, 12\n\nx") != [i for chunk in probe for i in self.ids(chunk)]:
            raise ValueError("this tokenizer does not start anew at spaces, line breaks and punctuation")
        if self.together(["It", " mañana"]) != [self.bytes_of("It"), self.bytes_of(" mañana")]:
            raise ValueError("this tokenizer's model does not take letters and the space before them as they are")

    def ids(self, text: str) -> list[int]:
        return self.whole.encode(text, add_special_tokens=False).ids

    def bytes_of(self, text: str) -> bytes:
        return np.array(self.ids(text), np.uint32).tobytes()

    def together(self, words: list[str]) -> list[bytes]:
        """Ids of words of Latin letters, told apart by line breaks."""
        written = codecs.charmap_decode("\n".join(words).encode(), "strict", PRINTABLE_BYTES)[0]
        ids = np.array(self.letters.encode(written, add_special_tokens=False).ids, np.uint32)
        ends = np.append(np.flatnonzero(ids == self.line[0]), len(ids))
        data, starts = ids.tobytes(), np.concatenate([[0], ends[:-1] + 1])
        return [data[4 * a : 4 * b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]

    def __call__(self, chunks: pa.Array) -> list[bytes]:
        words = chunks.to_pylist()
        found = [self.known.get(word) for word in words]
        missing = np.array([ids is None for ids in found], bool)
        plain = pc.match_substring_regex(chunks, LATIN_WORD).to_numpy(zero_copy_only=False)
        for some in itertools.batched(np.flatnonzero(missing & plain).tolist(), TOGETHER):
            for i, ids in zip(some, self.together([words[i] for i in some]), strict=True):
                found[i] = ids
        for i in np.flatnonzero(missing & ~plain).tolist():
            found[i] = self.bytes_of(words[i])
        for i in np.flatnonzero(missing)[: REMEMBERED_CHUNKS - len(self.known)].tolist():
            self.known[words[i]] = found[i]
        return found


load_tokenizer = functools.cache(ChunkTokenizer)


def document_ids(texts: pa.Array, tokenizer: ChunkTokenizer, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """All ids of the texts, each closed with ``end_id``, and where each text's ids start."""
    starts, chunks = separate_chunks(texts)
    encoded = chunks.dictionary_encode()
    table = tokenizer(encoded.dictionary)
    values, sizes = np.frombuffer(b"".join(table), np.uint32), np.fromiter(map(len, table), np.int64, len(table)) // 4
    codes = encoded.indices.to_numpy()
    lengths = sizes[codes]
    ends = np.concatenate([[0], np.cumsum(lengths)])
    at = np.arange(ends[-1]) + np.repeat((np.cumsum(sizes) - sizes)[codes] - ends[:-1], lengths)
    bounds = ends[starts]
    return np.insert(values[at], bounds[1:], end_id), bounds + np.arange(len(bounds))


class Packed(NamedTuple):
    """Pieces by sequence and place in it: document, first token in it, length, sequence and offset there."""

    documents: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    sequences: np.ndarray
    offsets: np.ndarray


def pack(tokens: np.ndarray, capacity: int, even_tokens: int = EVEN_TOKENS) -> Packed:
    """Pack documents of ``tokens`` tokens into sequences of ``capacity``, a power of two, and a few of smaller powers of two."""
    full, rest = tokens // capacity, tokens % capacity
    whole, total = int(full.sum()), int(tokens.sum())
    documents = np.repeat(np.arange(len(tokens)), full)
    starts = (np.arange(whole) - np.repeat(np.cumsum(full) - full, full)) * capacity
    shorter = [1 << bit for bit in reversed(range(capacity.bit_length() - 1)) if total % capacity >> bit & 1]
    room = np.array([capacity] * (total // capacity - whole) + shorter, np.int64)
    cost = np.zeros(len(room))
    pieces = []
    for document in np.argsort(-rest, kind="stable")[: np.count_nonzero(rest)].tolist():
        left = int(rest[document])
        while left:
            open_cost = np.where(room >= left, cost, np.inf)
            sequence = int(open_cost.argmin())
            if room[sequence] < left:
                sequence = int(room.argmax())
            size = min(left, int(room[sequence]))
            pieces.append((document, int(tokens[document]) - left, size, sequence))
            room[sequence] -= size
            cost[sequence] += size * (1 + size / even_tokens)
            left -= size
    placed = np.array(pieces, np.int64).reshape(-1, 4)
    placed = placed[np.argsort(placed[:, 3], kind="stable")]
    ends = np.cumsum(placed[:, 2])
    first = np.searchsorted(placed[:, 3], placed[:, 3])
    offsets = ends - placed[:, 2] - (ends - placed[:, 2])[first]
    return Packed(
        np.concatenate([documents, placed[:, 0]]),
        np.concatenate([starts, placed[:, 1]]),
        np.concatenate([np.full(whole, capacity), placed[:, 2]]),
        np.concatenate([np.arange(whole), whole + placed[:, 3]]),
        np.concatenate([np.zeros(whole, np.int64), offsets]),
    )


def _packed(batches, path: str, end_id: int, capacity: int):
    sequences = TaskContext.get().partitionId() << 40
    for part in text_slices(batches, size=TEXT_BYTES):
        ids, bounds = document_ids(part.column("text"), load_tokenizer(path), end_id)
        tokens = np.diff(bounds)
        pieces = pack(tokens, capacity)
        ends = np.cumsum(pieces.lengths)
        at = np.arange(len(ids)) + np.repeat(bounds[pieces.documents] + pieces.starts - (ends - pieces.lengths), pieces.lengths)
        offsets = (4 * np.concatenate([[0], ends])).astype(np.int32)
        blobs = pa.BinaryArray.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(ids[at].astype("<u4").tobytes())])
        numbers = (pieces.starts, pieces.lengths, tokens[pieces.documents], sequences + pieces.sequences, pieces.offsets)
        starts, lengths, doc_tokens, sequence_ids, places = (pa.array(x, pa.int64()) for x in numbers)
        doc_ids = part.column("doc_id").take(pa.array(pieces.documents))
        yield pa.RecordBatch.from_arrays([doc_ids, starts, lengths, blobs, doc_tokens, sequence_ids, places], names=[c.split()[0] for c in PIECES.split(", ")])
        sequences += int(pieces.sequences.max(initial=-1)) + 1


def pack_documents(documents: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 2048) -> DataFrame:
    """Tokenize every whole text of ``documents``, each closed with ``end_id``, and pack the tokens into sequences.

    Returns a row per piece: ``doc_id``, the document's tokens before it
    (``start``), ``length``, its ``ids`` (little-endian unsigned 32-bit
    numbers), ``doc_tokens``, ``sequence_id`` and ``offset`` in the
    sequence. Pieces of a sequence lie next to each other, in order. A null
    or empty text has only the end id. Rows are packed one by one, so null
    and repeated ids change nothing. Other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(functools.partial(_packed, path=tokenizer_path, end_id=end_id, capacity=capacity), PIECES)
