"""Secrets in documents, including credentials whose parts only mean something together.

Three kinds are reported wherever they stand: values assigned to a name such
as ``password``, cloud access identifiers, and long hexadecimal strings. A
user name, an opaque token or a service address is weak evidence on its own.
These are reported only where complementary parts stand close together,
found by an interval join of the parts' positions in the text.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickfold.llm.words import text_slices

NAMED = r"""["']?\x20*[:=]\x20*["']?"""
ASSIGN = re.compile(rf"(password|passwd|secret|token|api_?key){NAMED}([A-Za-z0-9+/_.=-]+)", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
IDENTIFIER = re.compile(rf"(?:access_?key_?id|client_?id|user_?name|user|login|account){NAMED}[A-Za-z0-9@._-]{{3,}}", re.I | re.A)
OPAQUE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[a-z0-9+/_=-]*[A-Z])(?=[A-Z0-9+/_=-]*[a-z])(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{20,}")
ENDPOINT = re.compile(r"""(?<![a-z0-9+])[a-z][a-z0-9+]{1,14}://[^\s"'<>]+""")
#: Kinds in the order in which spans with one start are listed; the first three are the base.
KINDS = ("assign", "access", "hex", "identifier", "opaque", "endpoint")
BASE = KINDS[:3]
#: Largest number of characters between parts of one credential.
SCOPE = 200
#: A text without a match of this pattern has no span of any kind that is reported.
ANY_PART = r"(?i:password|passwd|secret|token|api_?key)|AKIA|[0-9a-f]{24}|[A-Za-z0-9+/_=-]{20}"

SPANS = "array<struct<kind: string, start: bigint, end: bigint>>"


def _beside(spans: np.ndarray, others: np.ndarray, scope: int) -> np.ndarray:
    """For each span, whether one of ``others`` (sorted, not overlapping each other) lies within ``scope`` of it."""
    if not len(others):
        return np.zeros(len(spans), bool)
    at = np.searchsorted(others[:, 1], spans[:, 0] - scope)
    return (at < len(others)) & (others[np.minimum(at, len(others) - 1), 0] <= spans[:, 1] + scope)


def _array(spans: list[tuple[int, int]]) -> np.ndarray:
    return np.array(sorted(spans), np.int64).reshape(-1, 2)


def spans_of(text: str, scope: int = SCOPE) -> list[tuple[str, int, int]]:
    """All reported spans ``(kind, start, end)`` of a text, by start and then kind."""
    found = {
        "assign": [m.span() for m in ASSIGN.finditer(text) if len(m[2]) >= 6],
        "access": [m.span() for m in ACCESS.finditer(text)],
        "hex": [m.span() for m in HEX.finditer(text)],
    }
    base = _array([s for spans in found.values() for s in spans])
    # Spans of different kinds may overlap; merged, they can be searched by their ends.
    merged = base[:0] if not len(base) else np.stack([base[:, 0], np.maximum.accumulate(base[:, 1])], axis=1)

    def weak(pattern: re.Pattern) -> np.ndarray:
        spans = _array([m.span() for m in pattern.finditer(text)])
        return spans[~_beside(spans, merged, -1)]

    identifier, opaque, endpoint = weak(IDENTIFIER), weak(OPAQUE), weak(ENDPOINT)
    # An address may contain what looks like an opaque token.
    opaque = opaque[~_beside(opaque, endpoint, -1)]
    access = _array(found["access"])
    secrets = (_array(found["assign"]), _array(found["hex"]), opaque)
    by_secret = lambda spans: np.any([_beside(spans, x, scope) for x in secrets], axis=0)
    by_identifier = lambda spans: _beside(spans, access, scope) | _beside(spans, identifier, scope)
    found["identifier"] = identifier[by_secret(identifier)].tolist()
    found["opaque"] = opaque[by_identifier(opaque)].tolist()
    found["endpoint"] = endpoint[by_secret(endpoint) & by_identifier(endpoint)].tolist()
    return sorted(((k, a, b) for k in KINDS for a, b in found[k]), key=lambda s: (s[1], KINDS.index(s[0])))


def _scan(batches):
    for part in text_slices(batches):
        texts = part.column("text")
        suspect = pc.fill_null(pc.match_substring_regex(texts, ANY_PART), False).to_pylist()
        spans = [[{"kind": k, "start": a, "end": b} for k, a, b in spans_of(texts[i].as_py())] if hit else [] for i, hit in enumerate(suspect)]
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(spans, kind)], names=["doc_id", "spans"])


def find_credentials(documents: DataFrame) -> DataFrame:
    """``doc_id, spans`` for every row of ``documents``; a span has a kind, a start and an exclusive end in characters.

    A null text is treated as empty, and neither has spans. Rows are judged
    one by one, so null and repeated ids change nothing. Other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(_scan, f"doc_id bigint, spans {SPANS}")


def redact(text: str, mask: str = "[removed]") -> str:
    """The text with every reported span, or run of overlapping spans, replaced."""
    parts, done = [], 0
    for _, start, end in spans_of(text):
        if start >= done:
            parts += [text[done:start], mask]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def _redacted(batches):
    for batch in batches:
        for part in text_slices([batch]):
            texts = part.column("text")
            suspect = pc.fill_null(pc.match_substring_regex(texts, ANY_PART), False)
            changed = pa.array([redact(t) for t in texts.filter(suspect).to_pylist()], texts.type)
            yield part.set_column(part.schema.get_field_index("text"), "text", pc.replace_with_mask(texts, suspect, changed))


def without_credentials(documents: DataFrame) -> DataFrame:
    """``documents`` with all reported spans masked in ``text``; every other column and row stays as it is."""
    return documents.mapInArrow(_redacted, documents.schema)
