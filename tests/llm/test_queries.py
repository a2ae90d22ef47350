"""Every column of the corpus jobs over a folder of tables, against plain Python. All texts and secrets are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from clickfold.llm import queries

PARTS = [
    "password", "PassWd", "secret", "api_key", "apikey", "token", "user", "=", ": ", ' = "', "'", ":", " ", "\n", "hunter22", "abc", "abcdef", "A1b2C3d4E5f6G7h8I9j0K",
    "AKIA", "ABCDEFGHIJKLMNOP", "0123456789abcdef", "deadbeef", "https://db.example.net/x", "é", "#", "$<|>", "one two three four five six seven eight", "passage",
]


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    rng = random.Random(12)
    found = {n: "".join(rng.choice(PARTS) for _ in range(rng.randint(1, 60))) for n in range(150)}
    shared = " ".join(f"s{n}" for n in range(30))
    return found | {150: None, 151: "", 152: " \n", 153: f"a {shared} b", 154: f"{shared} c", 155: "x # y\nx # y\n" * 12}


@pytest.fixture(scope="module")
def root(spark, texts, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(n, text, "en", f"s{n % 3}") for n, text in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").repartition(3).write.parquet(f"{folder}/documents.parquet")
    return folder


def test_document_secrets(spark, root, texts):
    assigned = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
    kinds = ("assign", "access", "hex")
    seen = Counter()
    for row in queries.document_secrets(spark, root).collect():
        text = texts[row.doc_id] or ""
        spans = [(m.start(), 0, m.end()) for m in assigned.finditer(text) if len(m[2]) >= 6]
        spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        listed = [f"{kinds[kind]}:{start}:{end}" for start, kind, end in sorted(spans)]
        counts = [sum(kind == k for _, kind, _ in spans) for k in range(3)]
        assert [row.n_assign, row.n_access, row.n_hex] == counts
        assert row.base_sha256 == digest(",".join(listed))
        assert [s for s in row.spans.split(",") if s.split(":")[0] in kinds] == listed
        seen.update(dict(zip(kinds, counts)))
    assert min(seen[kind] for kind in kinds) > 5


def test_document_quality(spark, root, texts):
    failed = 0
    for row in queries.document_quality(spark, root).collect():
        text = texts[row.doc_id] or ""
        found = words(text)
        windows = [tuple(found[i : i + 8]) for i in range(len(found) - 7)]
        often = Counter(windows)
        repeated = {i + k for i, window in enumerate(windows) if often[window] > 1 for k in range(8)}
        lines = [line for line in text.split("\n") if words(line)]
        expected = {
            "n_words": len(found), "word_chars": sum(map(len, found)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
            "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(repeated),
            "base_failed": len(found) < 20 or 100 * len(repeated) > 30 * len(found),
        }
        assert {name: row[name] for name in expected} == expected
        assert not (row.kept and row.base_failed)
        failed += row.base_failed
    assert 0 < failed < len(texts)


def test_documents_without_repeats(spark, root, texts):
    first, expected = {}, {}
    for doc_id in sorted(texts):
        found = words(texts[doc_id])
        windows = [tuple(found[i : i + 13]) for i in range(len(found) - 12)]
        gone = {i + k for i, window in enumerate(windows) if first.setdefault(window, doc_id) < doc_id for k in range(13)}
        expected[doc_id] = (len(found), len(gone), digest(" ".join(w for i, w in enumerate(found) if i not in gone)))
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in queries.documents_without_repeats(spark, root).collect()} == expected
    assert expected[154][1] == 30


def test_token_id_files(spark, root, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], queries.WORD_TOKENIZER))
    expected, start = {}, 0
    for doc_id in sorted(texts):
        ids = [*tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids, queries.END_ID]
        expected[doc_id] = (start, len(ids), zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids)))
        start += len(ids)
    assert {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in queries.token_id_files(spark, root).collect()} == expected


def test_piece_ids(spark, root, texts):
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL))
    for row in queries.piece_ids(spark, root).collect():
        ids = model.encode(texts[row.doc_id] or "", add_eos=True)
        assert (row.n_tokens, row.ids_sha256, row.decoded_sha256) == (len(ids), digest(" ".join(map(str, ids))), digest(model.decode(ids)))


def test_source_mix(spark, root, texts):
    rows = queries.source_mix(spark, root).collect()
    sizes, taken = Counter(), Counter()
    for doc_id, text in texts.items():
        sizes[doc_id % 3] += len(words(text))
    for row in rows:
        assert (row.size, row.source_size) == (len(words(texts[row.doc_id])), sizes[row.doc_id % 3])
        assert 0 <= row.taken <= 2 * row.size
        taken[row.doc_id % 3] += row.taken
    targets = {row.doc_id % 3: row.target for row in rows}
    assert len(rows) == len(texts) and abs(sum(targets.values()) - 1.5 * sum(sizes.values())) < 1e-6
    assert all(target <= 2 * sizes[source] for source, target in targets.items())
