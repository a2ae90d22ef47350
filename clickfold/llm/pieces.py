"""SentencePiece ids for whole documents, segmenting each distinct word once.

In a model none of whose pieces continues after a letter with the mark that
stands for a space, no merge can cross the start of a marked word. Texts are
therefore cut there; the distinct marked words of a slice of the input form
a table that the library encodes once, and each document's ids are read off
that table by position. The result is exactly that of encoding the whole text.
"""

from __future__ import annotations

import functools
import itertools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickfold.llm.words import text_slices

MARK = "▁"


@functools.cache
def load_model(path: str) -> sentencepiece.SentencePieceProcessor:
    """The model at ``path``; refuses one for which cutting at marks would change results."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    if any(MARK in model.id_to_piece(i).lstrip(MARK) for i in range(model.get_piece_size())):
        raise ValueError("this model has pieces that cross the start of a word")
    probe = "a  b\tﬁ Á "
    if model.normalize(probe) != MARK + probe.replace(" ", MARK):
        raise ValueError("this model rewrites texts before it cuts them into pieces")
    return model


def marked_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Cut texts before each run of spaces or marks; returns where each text's words start, and the words.

    A text that is not empty gets the leading space that the model would add. The words
    are slices of one buffer, not copies.
    """
    filled = pc.fill_null(texts, "").cast(pa.large_string())
    filled = pc.if_else(pc.equal(pc.binary_length(filled), 0), filled, pc.binary_join_element_wise(pa.scalar("", pa.large_string()), filled, pa.scalar(" ", pa.large_string())))
    bounds = np.frombuffer(filled.buffers()[1], np.int64)[: len(filled) + 1]
    data = np.frombuffer(filled.buffers()[2], np.uint8)
    space = np.flatnonzero(data == 0x20)
    # The mark itself can stand in a text, where it counts as a space.
    after_mark = (data[space - 3] == 0xE2) & (data[space - 2] == 0x96) & (data[space - 1] == 0x81)
    cut = np.zeros(len(data) + 1, bool)
    cut[space[(data[space - 1] != 0x20) & ~after_mark]] = True
    cut[bounds] = True
    cuts = np.flatnonzero(cut)
    words = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts.astype(np.int64)), filled.buffers()[2])
    return np.searchsorted(cuts, bounds), words


def _encoded(batches, model_path: str, end_id: int):
    model = load_model(model_path)
    for part in text_slices(batches):
        starts, words = marked_words(part.column("text"))
        table = words.dictionary_encode()
        # The library adds the first mark itself, except to an empty text: a single space at a text's end.
        ids = model.encode([word[1:] for word in table.dictionary.to_numpy(zero_copy_only=False)], num_threads=1)
        ids = [word or [model.piece_to_id(MARK)] for word in ids]
        values = np.fromiter(itertools.chain.from_iterable(ids), np.int32)
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        yield _joined(part, starts, table.indices.to_numpy(), values, sizes, end_id)


def _joined(part: pa.RecordBatch, starts: np.ndarray, codes: np.ndarray, values: np.ndarray, sizes: np.ndarray, end_id: int) -> pa.RecordBatch:
    """Read each document's ids off the table of words, and close it with the end id."""
    lengths = sizes[codes]
    ends = np.cumsum(lengths)
    at = np.arange(ends[-1] if len(ends) else 0) + np.repeat((np.cumsum(sizes) - sizes)[codes] - (ends - lengths), lengths)
    offsets = np.concatenate([[0], ends])[starts]
    all_ids = np.insert(values[at], offsets[1:], end_id)
    lists = pa.ListArray.from_arrays((offsets + np.arange(len(offsets))).astype(np.int32), pa.array(all_ids, pa.int32()))
    return pa.RecordBatch.from_arrays([part.column("doc_id"), lists], names=["doc_id", "ids"])


def encode_pieces(documents: DataFrame, model_path: str, end_id: int = 2) -> DataFrame:
    """``doc_id, ids`` for every row of ``documents``: the ids of its whole text, then ``end_id``.

    A null text is treated as empty and has only the end id. Rows are
    encoded one by one, so null and repeated ids change nothing. Other
    columns are ignored. ``model_path`` must be readable on every worker.
    """
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(functools.partial(_encoded, model_path=model_path, end_id=end_id), "doc_id bigint, ids array<int>")


def _decoded(batches, model_path: str):
    model = load_model(model_path)
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            part = batch.slice(start, 500)
            ids, offsets = part.column("ids").values.to_numpy(), part.column("ids").offsets.to_numpy()
            texts = pa.array([model.decode(ids[a:b].tolist()) for a, b in itertools.pairwise(offsets)], pa.string())
            yield part.append_column("text", texts)


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Add the decoded ``text`` to rows of ``doc_id, ids``."""
    return encoded.select("doc_id", "ids").mapInArrow(functools.partial(_decoded, model_path=model_path), "doc_id bigint, ids array<int>, text string")
