"""Packed sequences hold every token once and cost about the same. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from clickfold.llm import packing

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
#: Letters, kinds of white space, contractions and special tokens, to be put together at random.
PARTS = [*"aBéßİжñ漢1.,!<>|'-#$ \n\t\r\0\x1c", " ", " ", "  ", "\n\n", "\x85", " ", "　", "​", "'s", " the", "<|endoftext|>"]


def test_chunks_equal_the_library():
    rng = random.Random(1)
    texts = ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, 12))) for _ in range(20_000)] + [None]
    ids, bounds = packing.document_ids(pa.array(texts), packing.ChunkTokenizer(BYTES), 1)
    tokenizer = Tokenizer.from_file(BYTES)
    for text, found in zip(texts, np.split(ids, bounds[1:-1]), strict=True):
        assert found.tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def test_costs_are_balanced():
    tokens = np.random.default_rng(1).integers(1, 900, 4000)
    packed = packing.pack(tokens, 2048)
    size = np.bincount(packed.sequences, packed.lengths)
    cost = np.bincount(packed.sequences, packed.lengths * (1 + packed.lengths / packing.EVEN_TOKENS))[size == 2048]
    dealt = np.add.reduceat(tokens * (1.0 + tokens / packing.EVEN_TOKENS), np.arange(0, 4000, 4))
    assert cost.std() / cost.mean() < 0.02 < dealt.std() / dealt.mean()
    # Few documents are cut, and all but a few sequences are full.
    assert len(packed.lengths) < 4000 + len(size) and (size != 2048).sum() <= 11


@pytest.mark.parametrize("capacity", [8, 2048])
def test_every_token_lies_in_one_piece(spark, capacity):
    rng = random.Random(2)
    texts = [" ".join(rng.choice(["the", "word", "ñandú", "x1"]) for _ in range(rng.randint(0, 300))) for _ in range(80)]
    rows = [(i, text, "x") for i, text in enumerate([*texts, None, "", "same", "same", "long text " * 5000])]
    documents = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)
    tokenizer = Tokenizer.from_file(BYTES)
    pieces, sequences = defaultdict(dict), defaultdict(dict)
    for r in packing.pack_documents(documents, BYTES, 1, capacity).collect():
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length > 0
        pieces[r.doc_id][r.start] = (ids, r.doc_tokens)
        sequences[r.sequence_id][r.offset] = r.length
    for doc_id, text, _ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        found = [pieces[doc_id][start] for start in sorted(pieces[doc_id])]
        assert sum((part for part, _ in found), []) == ids and {total for _, total in found} == {len(ids)}
    for parts in sequences.values():
        ends = np.cumsum([parts[offset] for offset in sorted(parts)]).tolist()
        assert sorted(parts) == [0, *ends[:-1]] and ends[-1] <= capacity and ends[-1].bit_count() == 1


def test_rows_without_an_id(spark):
    rows = spark.createDataFrame([(None, "a"), (None, "a"), (1, "b")], "doc_id long, text string")
    assert sorted(str(r.doc_id) for r in packing.pack_documents(rows, BYTES, 1).collect()) == ["1", "None", "None"]
    assert packing.pack_documents(rows.filter("false"), BYTES, 1).count() == 0
