"""Chat formatting with a grammar round trip.

A conversation becomes one string: each turn is an opening mark, its text and a closing mark.

    [INST] question [/INST]      user
    [SYS] rules [/SYS]           system
    [BOT] answer </s>            assistant
    [ROLE name] text [/ROLE]     any other role; without a name for a null one

The rendered string is parsed again by a deterministic parser of this grammar.  A turn whose text does not come back
as it was (it holds something like a mark) is escaped, and the parse must then give exactly the source.  Escaping puts one
backslash before each mark-like string; parsing takes one away, so texts that already hold such backslashes survive.

Turns are ordered by turn number, then role and text, nulls first; repeated rows are kept.  Null texts are empty.  Rows with
a null conversation id form one conversation.  A conversation is one string, so it is put together in one task, which reads its
turns as a stream.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN = {"user": "[INST]", "system": "[SYS]", "assistant": "[BOT]"}
CLOSE = {"user": "[/INST]", "system": "[/SYS]", "assistant": "</s>"}
_MARK = r"(?:\[/?(?:INST|SYS|BOT|ROLE)\b|</s>)"
_ESCAPABLE = re.compile(rf"(?<!\\)(\\*)(?={_MARK})")
_ESCAPED = re.compile(rf"\\(\\*)(?={_MARK})")
_BARE = re.compile(rf"(?<!\\){_MARK}")
_TOKEN = re.compile(r"(?:\[(INST|SYS|BOT)\] |\[ROLE( [0-9a-f]*)?\] )")
_END = {"INST": "[/INST]", "SYS": "[/SYS]", "BOT": "</s>", "ROLE": "[/ROLE]"}
_ROLE = {"INST": "user", "SYS": "system", "BOT": "assistant"}

FORMATTED = "conv_id long, formatted string, loss_starts array<long>, loss_ends array<long>"


def escape(text: str) -> str:
    return _ESCAPABLE.sub(r"\\\1", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def _marks(role: str | None) -> tuple[str, str]:
    """Opening and closing of a turn; other roles' names are written in hexadecimal, which needs no escape."""
    if role in OPEN:
        return f"{OPEN[role]} ", f" {CLOSE[role]}"
    name = "" if role is None else f" {role.encode().hex()}"
    return f"[ROLE{name}] ", " [/ROLE]"


def parse(formatted: str) -> list[tuple[str | None, str]] | None:
    """The turns of a formatted conversation, or None where it does not follow the grammar."""
    turns, at = [], 0
    while at < len(formatted):
        start = _TOKEN.match(formatted, at)
        if not start:
            return None
        kind = start[1] or "ROLE"
        end = formatted.find(f" {_END[kind]}", start.end())
        if end < 0:
            return None
        role = _ROLE.get(kind) or (None if start[2] is None else bytes.fromhex(start[2][1:]).decode())
        turns.append((role, unescape(formatted[start.end():end])))
        at = end + len(_END[kind]) + 1
    return turns


def render(turns: list[tuple[str | None, str]]) -> tuple[str, list[int], list[int]]:
    """The formatted conversation, and where the texts to learn from (the assistant's) start and end in it."""
    parts, starts, ends, at = [], [], [], 0
    for role, text in turns:
        before, after = _marks(role)
        for body in (text, escape(text)):
            if not _BARE.search(body) and parse(before + body + after) == [(role, text)]:
                break
        else:
            raise ValueError(f"turn does not survive formatting: {role!r}")
        if role == "assistant":
            starts.append(at + len(before))
            ends.append(at + len(before) + len(body))
        parts += (before, body, after)
        at += len(before) + len(body) + len(after)
    formatted = "".join(parts)
    if parse(formatted) != turns:
        raise ValueError("conversation does not survive formatting")
    return formatted, starts, ends


def format_conversations(turns: DataFrame) -> DataFrame:
    """``(conv_id, formatted, loss_starts, loss_ends)`` per conversation of ``(conv_id, turn, role, text)``.

    The loss spans count code points of ``formatted`` and cover the assistant's texts as written there.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        for conv_id, own in groupby(rows, key=lambda r: r[0]):
            formatted, starts, ends = render([(role, text or "") for _, role, text in own])
            yield pa.RecordBatch.from_arrays(
                [pa.array([conv_id], pa.int64()), pa.array([formatted]), pa.array([starts], pa.list_(pa.int64())),
                 pa.array([ends], pa.list_(pa.int64()))], ["conv_id", "formatted", "loss_starts", "loss_ends"])

    return (turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", F.col("role").cast("string").alias("role"),
                         F.col("text").cast("string").alias("text"))
            .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .select("conv_id", "role", "text").mapInArrow(run, FORMATTED))


def digests(formatted: DataFrame) -> DataFrame:
    """What a reader finds in formatted conversations: turns, and the text under the loss mask, as counts and hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                text = row["formatted"]
                turns = parse(text)
                told = "".join(f"{role or ''}\n{said}\n" for role, said in turns)
                loss = "".join(unescape(text[a:b]) for a, b in zip(row["loss_starts"], row["loss_ends"], strict=True))
                out.append((row["conv_id"], len(turns), hashlib.sha256(told.encode()).hexdigest(), len(loss),
                            hashlib.sha256(loss.encode()).hexdigest(), len(text)))
            yield pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in out], schema)

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    schema = pa.schema(list(zip(names, kinds, strict=True)))
    return formatted.mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                     "loss_sha256 string, formatted_chars long")
