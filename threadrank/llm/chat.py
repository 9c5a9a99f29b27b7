"""Rebuild chats from an event log and format them for training.

The log holds one row per event of a message: a streamed piece of text, an edit
that replaces the text, or a regeneration that starts it over. The log is
partitioned by conversation and sorted, so that the events of a message follow
each other in order, and one pass folds them into its final text and formats it.
Memory holds one message at a time, however long a conversation is.

Format: ``[INST] role``, a line break, the text and `` [/INST]`` for what the
model reads; the text and ``</s>`` for what the assistant says. A control string
inside a text gets a backslash after its first character, and one that already
has backslashes there gets one more, so the text can be restored exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame

from threadrank.llm.words import small_batches

ASSISTANT = "assistant"
OPEN, CLOSE, END = "[INST] ", " [/INST]", "</s>"
CONTROL = re.compile(r"([<\[])(\\*)(s>|/s>|INST\]|/INST\])")
ESCAPED = re.compile(r"([<\[])(\\*)\\(s>|/s>|INST\]|/INST\])")
FORMATTED = "conv_id {id}, position long, formatted string, loss_start int, loss_end int"


def escape(text: str) -> str:
    """The text with its control strings broken by a backslash."""
    return CONTROL.sub(r"\1\2\\\3", text)


def unescape(text: str) -> str:
    """What :func:`escape` was given."""
    return ESCAPED.sub(r"\1\2\3", text)


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """A formatted turn and the span in it that the loss covers: the assistant's text."""
    if role == ASSISTANT:
        body = escape(text)
        return body + END, 0, len(body)
    name = escape(role.replace("\\", "\\\\").replace("\n", "\\n"))
    return f"{OPEN}{name}\n{escape(text)}{CLOSE}", 0, 0


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and text of a formatted turn."""
    if not formatted.startswith(OPEN):
        return ASSISTANT, unescape(formatted[: -len(END)])
    name, text = formatted[len(OPEN) : -len(CLOSE)].split("\n", 1)
    role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(name))
    return role, unescape(text)


def fold(events: Iterable[tuple[str | None, str | None]]) -> str:
    """The final text of a message from its ``(kind, text)`` events in order.

    ``delta`` adds text, ``edit`` replaces it and ``regenerate`` discards it; both
    of the latter may bring text of their own. Events of other kinds are ignored.
    """
    parts: list[str] = []
    for kind, text in events:
        if kind in ("edit", "regenerate"):
            parts.clear()
        if kind in ("delta", "edit", "regenerate"):
            parts.append(text or "")
    return "".join(parts)


def _fold_log(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Format every message of a sorted log; the last one of a batch may go on in the next."""
    current, role, events, position, kind_of_id = None, None, [], 0, None

    def closed() -> tuple:
        return (current[0], position, *format_turn(role or "", fold(events)))

    for batch in batches:
        kind_of_id, rows = batch.schema.field("conv_id").type, []
        for conv, turn, message, name, kind, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if current != (conv, turn, message):
                if current:
                    rows.append(closed())
                position = position + 1 if current and current[0] == conv else 0
                current, role, events = (conv, turn, message), None, []
            if kind in ("edit", "regenerate"):
                events.clear()
            events.append((kind, text))
            role = role if role is not None else name
        yield _formatted(rows, kind_of_id)
    if current:
        yield _formatted([closed()], kind_of_id)


def _formatted(rows: list[tuple], kind_of_id: pa.DataType) -> pa.RecordBatch:
    kinds = [kind_of_id, pa.int64(), pa.string(), pa.int32(), pa.int32()]
    columns = list(zip(*rows, strict=True)) or [[]] * 5
    return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["conv_id", "position", "formatted", "loss_start", "loss_end"])


def format_conversations(log: DataFrame) -> DataFrame:
    """The final, formatted turns of every conversation of an event log.

    ``log`` has ``conv_id, turn, message_id, seq, kind, role, text``: messages are
    ordered by turn, then message id; events by ``seq``. The result has one row
    per message: ``conv_id, position, formatted, loss_start, loss_end``, positions
    counting from 0. The turns of a conversation follow each other in one
    partition; joined in order they are its training text, and the loss covers
    the characters from ``loss_start`` up to ``loss_end`` of each. Null texts and
    roles count as empty; a null conversation id is a conversation of its own.
    """
    small_batches(log.sparkSession)
    kind = dict(log.dtypes)["conv_id"]
    return (
        log.select("conv_id", "turn", "message_id", "role", "kind", "text", "seq")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "message_id", "seq")
        .drop("seq")
        .mapInArrow(_fold_log, FORMATTED.format(id=kind))
    )


@dataclass
class Digest:
    """Running digests of one conversation, read back from its formatted turns."""

    conv_id: object
    n_turns: int = 0
    loss_chars: int = 0
    formatted_chars: int = 0
    turns: object = field(default_factory=hashlib.sha256)
    loss: object = field(default_factory=hashlib.sha256)

    def add(self, formatted: str, start: int, end: int) -> None:
        role, text = read_turn(formatted)
        self.turns.update(f"{role}\n{text}\n".encode())
        learned = unescape(formatted[start:end])
        self.loss.update(learned.encode())
        self.n_turns += 1
        self.loss_chars += len(learned)
        self.formatted_chars += len(formatted)

    def row(self) -> tuple:
        return self.conv_id, self.n_turns, self.turns.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.formatted_chars


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    at, names = None, ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = [None, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]

    def batch_of(done: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*done, strict=True)) or [[]] * 6
        return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    for batch in batches:
        kinds[0], done = batch.schema.field("conv_id").type, []
        for conv, _, formatted, start, end in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if at is None or at.conv_id != conv:
                if at is not None:
                    done.append(at.row())
                at = Digest(conv)
            at.add(formatted, start, end)
        yield batch_of(done)
    if at is not None:
        yield batch_of([at.row()])


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """Turn counts and digests of roles, texts and learned text, read back from :func:`format_conversations`."""
    kind = dict(formatted.dtypes)["conv_id"]
    return formatted.mapInArrow(
        _digest, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )


def chat_digests(log: DataFrame) -> DataFrame:
    """Format every conversation of an event log and describe what came out."""
    return digest_conversations(format_conversations(log))
