"""The corpus pipeline on odd rows, and on columns whose names its stages use themselves. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import sys
from pathlib import Path

import pytest
import sentencepiece

sys.path.insert(0, str(Path(__file__).resolve().parents[2]))

import corpus_pipeline

NAMES = ("_id", "_key", "_uses", "_copy", "row", "row_key", "kept", "component", "size", "uses")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{name} string" for name in NAMES)


def row(doc_id, text, lang="en", source="s"):
    return (doc_id, text, lang, source, len(text or ""), *"x" * len(NAMES))


def prose(seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(["river", "house", "old", "walks", "green", "seven"]) + str(rng.randint(0, 500)) for _ in range(80))


def test_stages_keep_clean_documents_and_their_columns(spark, tmp_path):
    rows = [row(i, prose(i), source=f"s{i % 3}") for i in range(60)]
    # An exact copy, a near copy, a short text, nothing, and a made-up password.
    rows += [row(60, prose(3)), row(61, prose(4) + " more"), row(62, "too short"), row(63, None), row(64, ""), row(65, prose(65) + " password: hunter2222"), rows[5]]
    rows += [row(None, prose(70), None, None)]
    documents, kept = spark.createDataFrame(rows, SCHEMA), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        documents = stage(spark, documents, str(tmp_path))
        assert documents.columns == spark.createDataFrame([], SCHEMA).columns
        documents = spark.createDataFrame(documents.collect(), SCHEMA)
        kept[name] = documents.collect()
    ids = {name: {r.doc_id for r in found} for name, found in kept.items()}
    assert ids["quality rules"] == {*range(62), 65, None}
    assert ids["near duplicates"] == {*range(60), 65, None} and len(kept["near duplicates"]) == 62
    assert [r.text for r in kept["secrets"] if r.doc_id == 65] == [prose(65) + " [removed]"]
    assert len(kept["source mix"]) > 70 and all(len(r.text) == r.n_chars for r in kept["source mix"])


@pytest.mark.parametrize("count", [0, 40])
def test_run_returns_piece_ids(spark, tmp_path, count):
    spark.createDataFrame([row(i, prose(i)) for i in range(count)], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert (len(found) > 0) == (count > 0) and all(r.ids == [*model.encode(prose(r.doc_id)), 2] for r in found)
