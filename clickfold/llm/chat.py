"""Conversations as training text, checked by reading the text back.

The grammar: a user's turn is ``[INST] text [/INST]``, an assistant's is a
space, the text and ``</s>``, any other role's is ``[ROLE name] text
[/ROLE]``. A conversation starts with ``<s>``. Control strings inside texts
are escaped, so that a tokenizer never takes them for marks: a backslash goes
behind their first character, and one more where backslashes already stand
there. Reading removes one of them, so escaping is reversible. Every
rendered conversation is parsed again and compared with its source.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CONTROL = r"(/?s>|/?INST\]|/?ROLE)"
PLAIN = re.compile(rf"([<\[])(\\*){CONTROL}")
ESCAPED = re.compile(rf"([<\[])\\(\\*){CONTROL}")
START = "<s>"
Turn = tuple[str, str]
Span = tuple[int, int]
FORMATTED = "conv_id bigint, formatted string, loss array<struct<start: bigint, end: bigint>>"


def escape(text: str) -> str:
    return PLAIN.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2\3", text)


def _render(turns: list[Turn]) -> tuple[str, list[Span]]:
    """The conversation's text, and where the assistant's texts lie in it."""
    parts, loss, size = [START], [], len(START)
    for role, text in turns:
        if role == "assistant":
            loss.append((size + 1, size + 1 + len(text)))
            part = f" {text}</s>"
        elif role == "user":
            part = f"[INST] {text} [/INST]"
        else:
            part = f"[ROLE {quote(role, safe='')}] {text} [/ROLE]"
        parts.append(part)
        size += len(part)
    return "".join(parts), loss


def parse(formatted: str) -> list[Turn]:
    """The turns of a rendered conversation; raises ``ValueError`` if the text does not follow the grammar."""
    if not formatted.startswith(START):
        raise ValueError("a conversation starts with " + START)
    at, turns = len(START), []
    while at < len(formatted):
        if formatted.startswith("[INST] ", at):
            role, begin, close = "user", at + 7, " [/INST]"
        elif formatted.startswith("[ROLE ", at):
            end = formatted.index("] ", at)
            role, begin, close = unquote(formatted[at + 6 : end]), end + 2, " [/ROLE]"
        elif formatted.startswith(" ", at):
            role, begin, close = "assistant", at + 1, "</s>"
        else:
            raise ValueError(f"no turn starts at character {at}")
        end = formatted.index(close, begin)
        turns.append((role, unescape(formatted[begin:end])))
        at = end + len(close)
    return turns


def _reads_back(formatted: str, turns: list[Turn]) -> bool:
    try:
        return parse(formatted) == turns
    except ValueError:
        return False


def format_turns(turns: list[Turn]) -> tuple[str, list[Span]]:
    """Render turns with escaped texts, and prove that the rendering reads back as the same turns."""
    formatted, loss = _render([(role, escape(text)) for role, text in turns])
    if not _reads_back(formatted, turns):
        raise ValueError("a conversation cannot be read back from its formatted text")
    return formatted, loss


def _conversations(batches) -> Iterator[tuple[int | None, list[Turn]]]:
    """Rows come sorted by conversation; one conversation is held at a time."""
    current, turns = None, []
    for batch in batches:
        for conversation, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
            if turns and conversation != current:
                yield current, turns
                turns = []
            current = conversation
            turns.append((role, text))
    if turns:
        yield current, turns


def _formatted(batches):
    rows = []

    def batch():
        ids, texts, loss = zip(*rows)
        spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        masks = [[{"start": a, "end": b} for a, b in x] for x in loss]
        return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(texts, pa.string()), pa.array(masks, spans)], names=["conv_id", "formatted", "loss"])

    size = 0
    for conversation, turns in _conversations(batches):
        rows.append((conversation, *format_turns(turns)))
        size += len(rows[-1][1])
        if size > 4_000_000:
            yield batch()
            rows, size = [], 0
    if rows:
        yield batch()


def format_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id, formatted, loss`` per conversation of ``turns`` (``conv_id, turn, role, text``).

    ``loss`` lists the spans of ``formatted`` that hold the assistant's
    texts. Turns are ordered by ``turn``, ties by role and text; repeated rows are
    repeated turns. A null role or text is treated as empty. Rows without a
    ``conv_id`` form one conversation. Other columns are ignored.
    """
    rows = turns.select(
        F.col("conv_id").cast("bigint").alias("conv_id"),
        F.col("turn").cast("bigint").alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(_formatted, FORMATTED)


def _read(batches):
    for batch in batches:
        turns, texts = [], []
        for formatted, loss in zip(batch.column("formatted").to_pylist(), batch.column("loss").to_pylist()):
            turns.append([{"role": role, "text": text} for role, text in parse(formatted)])
            texts.append("".join(unescape(formatted[span["start"] : span["end"]]) for span in loss))
        kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), batch.column("formatted"), pa.array(turns, kind), pa.array(texts, pa.string())],
            names=["conv_id", "formatted", "turns", "loss_text"],
        )


def read_conversations(formatted: DataFrame) -> DataFrame:
    """``conv_id, formatted, turns, loss_text``: the turns parsed from the text, and all text under the loss mask, unescaped."""
    return formatted.mapInArrow(_read, "conv_id bigint, formatted string, turns array<struct<role: string, text: string>>, loss_text string")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back, and return sizes and SHA-256 digests of what was read."""
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read_conversations(format_conversations(turns)).select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(lines.cast("binary"), 256).alias("turns_sha256"),
        F.length("loss_text").cast("bigint").alias("loss_chars"),
        F.sha2(F.col("loss_text").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
