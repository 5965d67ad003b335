"""Conversations of typed content parts as training text.

A message holds parts of type text, image, audio or document. A visitor flattens
them: texts are escaped and joined, an attachment leaves a numbered placeholder and
an entry with its reference and the tokens it will take once a model expands it.
Messages become turns of a template whose control strings cannot occur in a text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What a message is made of. ``amount`` is 1,000 pixels, seconds or pages.
PARTS = "array<struct<type: string, text: string, ref: string, amount: double>>"
ATTACHMENTS = "array<struct<number: int, type: string, ref: string, tokens: long>>"

BEGIN, END = "<|begin|>", "<|end|>\n"
#: Control strings of this and other common templates; texts may not contain them.
_CONTROL = r"\||/?s>|/?INST\]|/?SYS>>"
_ESCAPE = re.compile(rf"([<\[])(\\*)(?={_CONTROL})")
_UNESCAPE = re.compile(rf"([<\[])\\(\\*)(?={_CONTROL})")
_TURN = re.compile(r"<\|begin\|>(.*?)<\|text\|>(.*)<\|end\|>\n", re.DOTALL)

TOKENS_PER_UNIT = {"image": 1.28, "audio": 25.0, "document": 800.0}


def escape(text: str) -> str:
    """Break every control string by a backslash after its first character."""
    return _ESCAPE.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    """Inverse of :func:`escape`."""
    return _UNESCAPE.sub(r"\1\2", text)


@dataclass
class Flattener:
    """Visits the parts of one message in order and collects text and attachments.

    Texts that follow each other are escaped as one, so that no control string can be put
    together from their ends.
    """

    pieces: list[str] = field(default_factory=list)
    attachments: list[dict] = field(default_factory=list)
    texts: list[str] = field(default_factory=list)

    def visit(self, part: dict | None) -> None:
        if part is None:
            return
        kind = part["type"] or "text"
        if kind == "text":
            self.texts.append(part["text"] or "")
        elif kind in TOKENS_PER_UNIT:
            self.attach(kind, part)
        else:
            raise ValueError(f"unknown content part: {kind}")

    def body(self) -> str:
        """Everything visited so far."""
        self.pieces.append(escape("".join(self.texts)))
        self.texts.clear()
        return "".join(self.pieces)

    def attach(self, kind: str, part: dict) -> None:
        number = len(self.attachments)
        tokens = max(1, round((part["amount"] or 0) * TOKENS_PER_UNIT[kind]))
        self.attachments.append({"number": number, "type": kind, "ref": part["ref"], "tokens": tokens})
        self.pieces += [escape("".join(self.texts)), f"<|{kind}:{number}|>"]
        self.texts.clear()


def text_part(text: Column) -> Column:
    """The parts of a message that has nothing but a text."""
    empty = F.lit(None).cast("string")
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), empty.alias("ref"),
                            F.lit(None).cast("double").alias("amount"))).cast(PARTS)


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for role, parts in zip(batch["role"].to_pylist(), batch["parts"].to_pylist()):
            flat = Flattener()
            for part in parts or ():
                flat.visit(part)
            head, body = f"{BEGIN}{escape(role or '')}<|text|>", flat.body()
            learned = len(body) if role == "assistant" else 0
            rows.append({"formatted": head + body + END, "loss_start": len(head), "loss_end": len(head) + learned,
                         "attachments": flat.attachments,
                         "attachment_tokens": sum(a["tokens"] for a in flat.attachments)})
        kinds = pa.schema([
            ("formatted", pa.string()), ("loss_start", pa.int64()), ("loss_end", pa.int64()),
            ("attachments", pa.list_(pa.struct([("number", pa.int32()), ("type", pa.string()), ("ref", pa.string()),
                                                ("tokens", pa.int64())]))), ("attachment_tokens", pa.int64())])
        made = pa.RecordBatch.from_pylist(rows, kinds)
        yield pa.RecordBatch.from_arrays([batch["conv_id"], batch["turn"], *made.columns],
                                         ["conv_id", "turn", *kinds.names])


def format_messages(messages: DataFrame) -> DataFrame:
    """One formatted turn per message of ``messages`` (``conv_id``, ``turn``, ``role``, ``parts``).

    A conversation's training text is its ``formatted`` turns in order; keeping them
    in rows of their own lets one conversation be of any length. ``loss_start`` and
    ``loss_end`` mark the characters to learn from: the content of assistant turns.
    ``attachments`` has the references behind the placeholders and
    ``attachment_tokens`` the tokens they expand to. A null role, text or list of
    parts counts as empty; repeated rows are turns of their own.
    """
    kinds = dict(messages.dtypes)
    return messages.select("conv_id", "turn", "role", "parts").mapInArrow(
        _format, f"conv_id {kinds['conv_id']}, turn {kinds['turn']}, formatted string, loss_start long, loss_end long, "
                 f"attachments {ATTACHMENTS}, attachment_tokens long")


def parse_turn(formatted: str) -> tuple[str, str]:
    """Role and text of a formatted turn; attachments stay placeholders."""
    role, text = _TURN.fullmatch(formatted).groups()
    return unescape(role), unescape(text)


class _Digest:
    """Running digests of one conversation."""

    def __init__(self, conv_id: int):
        self.conv_id, self.turns, self.loss = conv_id, hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.formatted_chars = 0

    def add(self, formatted: str, loss_start: int, loss_end: int) -> None:
        role, text = parse_turn(formatted)
        learned = unescape(formatted[loss_start:loss_end])
        self.turns.update(f"{role}\n{text}\n".encode())
        self.loss.update(learned.encode())
        self.n_turns += 1
        self.loss_chars += len(learned)
        self.formatted_chars += len(formatted)

    def row(self) -> dict:
        return {"conv_id": self.conv_id, "n_turns": self.n_turns, "turns_sha256": self.turns.hexdigest(),
                "loss_chars": self.loss_chars, "loss_sha256": self.loss.hexdigest(),
                "formatted_chars": self.formatted_chars}


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                       ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
    now = None
    for batch in batches:
        done = []
        for conv_id, *turn in zip(*(batch[c].to_pylist() for c in ("conv_id", "formatted", "loss_start", "loss_end"))):
            if now is None or now.conv_id != conv_id:
                done += [now.row()] if now else []
                now = _Digest(conv_id)
            now.add(*turn)
        yield pa.RecordBatch.from_pylist(done, kinds)
    if now:
        yield pa.RecordBatch.from_pylist([now.row()], kinds)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted turns back and digest each conversation's turns and learned text.

    Turns are read in order of ``turn``, equal ones in order of their text. They
    pass through the task as a stream, so a long conversation needs no memory.
    """
    ordered = formatted.select("conv_id", "turn", "formatted", "loss_start", "loss_end") \
        .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
    return ordered.mapInArrow(_digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                       "loss_sha256 string, formatted_chars long")
