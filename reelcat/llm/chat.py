"""Chat formatting with a grammar that reads its own output back.

A conversation is written turn by turn::

    ### User:
    What is a hash?
    </turn>
    ### Assistant:
    ...

A heading or ``</turn>`` marks a turn only without a backslash before it.  The
reader takes one backslash off every marked string inside a text.  Each turn is
first written as it is, then read back; while what comes back differs from the
source, a backslash goes before the conflicting strings.

Roles other than plain lower-case words are percent-encoded in the heading, so
every role comes back as it was.  A NULL role or text counts as empty.  Turns
are in order of their number; equal numbers by role and text, NULL first.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARK = re.compile(r"(\\*)(### [^\s:]*:|</turn>)")
HEAD = re.compile(r"### ([^\s:]*):\n")
ASSISTANT = "assistant"


def heading(role: str) -> str:
    """``user`` is headed ``### User:``; capitals in a role are encoded."""
    name = "".join(f"%{ord(c):02X}" if c.isascii() and c.isupper() else quote(c, safe="") for c in role)
    return f"### {name[:1].upper()}{name[1:]}:"


def role_of(name: str) -> str:
    return unquote(name[:1].lower() + name[1:])


def read_turns(formatted: str) -> list[tuple[str, str, int, int]]:
    """The turns of formatted text: role, text, and where the text, as it is
    written, starts and ends."""
    turns, at = [], 0
    while at < len(formatted):
        head = HEAD.match(formatted, at)
        if not head:
            raise ValueError(f"no heading at {at}")
        start = head.end()
        end = next((m.start() for m in MARK.finditer(formatted, start) if not m[1]), -1)
        if end <= start or not formatted.startswith("\n</turn>\n", end - 1):
            raise ValueError(f"the turn at {at} has no end")
        written = formatted[start:end - 1]
        turns.append((role_of(head[1]), MARK.sub(lambda m: m[0][1:], written), start, end - 1))
        at = end + len("</turn>\n")
    return turns


def write_turn(role: str, text: str) -> str:
    """One formatted turn that reads back as exactly this role and text."""
    written = text
    for _ in range(2):
        formatted = f"{heading(role)}\n{written}\n</turn>\n"
        try:
            if [t[:2] for t in read_turns(formatted)] == [(role, text)]:
                return formatted
        except ValueError:
            pass
        written = MARK.sub(lambda m: "\\" + m[0], written)
    raise ValueError("the turn can't be read back")


def format_turns(conversations: DataFrame) -> DataFrame:
    """Each turn of ``conversations`` (conv_id, turn, role, text) as formatted
    text, with the part under the loss mask (the assistants' texts).

    Returns ``conv_id``, ``formatted``, ``loss_start`` and ``loss_end`` (code
    points within ``formatted``, equal if no part is under the mask).  The rows
    of a conversation are in one partition, one after the other, and their
    texts follow each other without anything between.  No conversation is ever
    held as a whole, so it may be of any length."""
    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns = [write_turn(role or "", text or "") for role, text in
                     zip(batch.column("role").to_pylist(), batch.column("text").to_pylist(), strict=True)]
            masks = [(start, end) if role == ASSISTANT else (0, 0)
                     for t in turns for role, _, start, end in read_turns(t)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), pa.array(turns, pa.string()), pa.array([m[0] for m in masks], pa.int64()),
                 pa.array([m[1] for m in masks], pa.int64())], names=["conv_id", "formatted", "loss_start", "loss_end"])

    rows = conversations.select("conv_id", "turn", "role", "text").repartition(F.col("conv_id"))
    return (rows.sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInArrow(written, "conv_id long, formatted string, loss_start long, loss_end long"))


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """Read formatted turns back, as ``format_turns`` returns them, and sum up
    each conversation: its turns, a digest of them, the length and a digest of
    the text under the loss mask, and its formatted length."""
    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        done, conv = [], None

        def close() -> None:
            if conv:
                done.append([conv[0], conv[1], conv[2].hexdigest(), conv[3], conv[4].hexdigest(), conv[5]])

        for batch in batches:
            for conv_id, text, start, end in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if conv is None or conv[0] != conv_id:
                    close()
                    conv = [conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, said, *_ in read_turns(text):
                    conv[1] += 1
                    conv[2].update(f"{role}\n{said}\n".encode())
                learned = MARK.sub(lambda m: m[0][1:], text[start:end])
                conv[3] += len(learned)
                conv[4].update(learned.encode())
                conv[5] += len(text)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in
                                              zip(list(zip(*done)) or [[]] * 6, types, strict=True)], names=names)
            done = []
        close()
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types, strict=True)], names=names)

    return formatted.mapInArrow(digested, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                          "loss_sha256 string, formatted_chars long")
