"""Chat turns with typed content parts, formatted as one training text with a loss mask.

A turn is written as ``<|turn|>role<|says|>content<|end|>``. A visitor flattens its parts in order: text
is written out, and images, audio and documents become placeholders, each with its reference and the
number of tokens that the model will expand it to. Control strings inside roles and texts are escaped
by a backslash after their first character, which reading back removes.

Turns are formatted where they are stored. Only then do they move to their conversation, in order,
where they are read one after another, so a conversation of any length needs little memory.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator, Mapping
from itertools import groupby
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"

#: The type of a content part; only the fields that its kind needs are set.
PART = "struct<kind:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>"

#: Control strings of this template and of others that models know, with any backslashes already there.
_CONTROL = re.compile(r"([<\[])(\\*)(\|[a-z_]+\|>|/?s>|/?INST\])")


def escape(text: str) -> str:
    """Add a backslash inside every control string."""
    return _CONTROL.sub(r"\1\2\\\3", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return _CONTROL.sub(lambda m: m[1] + m[2][1:] + m[3], text)


class Attachment(NamedTuple):
    """``at`` is the placeholder's position in the turn's formatted text."""

    kind: str
    ref: str | None
    at: int
    tokens: int


class Flattener:
    """Visits the parts of one turn in order and gathers text, loss spans and attachments."""

    #: Pixels along the side of an image patch, audio tokens a second, tokens a document page.
    PATCH, AUDIO_RATE, PAGE = 28, 25, 700

    def __init__(self, head: str, trained: bool):
        self.text, self.trained = head, trained
        self.loss: list[tuple[int, int]] = []
        self.attachments: list[Attachment] = []

    def visit(self, part: Mapping[str, Any]) -> None:
        """Handle one part by its kind. An unknown kind is an error, as dropping content would go unseen."""
        handler = {"text": self.visit_text, "image": self.visit_image, "audio": self.visit_audio,
                   "document": self.visit_document}.get(part["kind"])
        if handler is None:
            raise ValueError(f"unknown content part: {part['kind']!r}")
        handler(part)

    def visit_text(self, part: Mapping[str, Any]) -> None:
        start = len(self.text)
        self.text += escape(part["text"] or "")
        if self.trained and len(self.text) > start:
            self.loss.append((start, len(self.text)))

    def visit_image(self, part: Mapping[str, Any]) -> None:
        self._attach(part, math.ceil((part["width"] or 0) / self.PATCH) * math.ceil((part["height"] or 0) / self.PATCH))

    def visit_audio(self, part: Mapping[str, Any]) -> None:
        self._attach(part, math.ceil((part["seconds"] or 0) * self.AUDIO_RATE))

    def visit_document(self, part: Mapping[str, Any]) -> None:
        self._attach(part, (part["pages"] or 0) * self.PAGE)

    def _attach(self, part: Mapping[str, Any], tokens: int) -> None:
        self.attachments.append(Attachment(part["kind"], part["ref"], len(self.text), tokens))
        self.text += f"<|{part['kind']}|>"


def text_part(text: str | Column) -> Column:
    """Wrap a text column as the only content part of its turn."""
    text = F.col(text) if isinstance(text, str) else text
    fields = [F.lit("text").alias("kind"), text.alias("text")]
    fields += [F.lit(None).cast(kind).alias(name) for name, kind in
               (("ref", "string"), ("width", "int"), ("height", "int"), ("seconds", "double"), ("pages", "int"))]
    return F.array(F.struct(*fields))


def format_turn(role: str | None, parts: list[Mapping[str, Any]] | None) -> Flattener:
    """Format one turn. A null role is the empty role; only the assistant's texts are trained on."""
    flat = Flattener(f"{TURN}{escape(role or '')}{SAYS}", role == "assistant")
    for is_text, run in groupby(parts or [], lambda part: part["kind"] == "text"):
        # Successive texts are escaped as one, as a control string may be spread over them.
        for part in [{"kind": "text", "text": "".join(x["text"] or "" for x in run)}] if is_text else run:
            flat.visit(part)
    flat.text += END
    return flat


def read_turn(formatted: str) -> tuple[str, str]:
    """Return role and content of a formatted turn; placeholders stay in the content."""
    role, found, content = formatted.removeprefix(TURN).removesuffix(END).partition(SAYS)
    if not (found and formatted.startswith(TURN) and formatted.endswith(END)):
        raise ValueError(f"not a formatted turn: {formatted[:80]!r}")
    return unescape(role), unescape(content)


def format_turns(df: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                 parts: str = "parts") -> DataFrame:
    """Return ``conversation, turn, formatted, loss, attachments`` for each row of ``df``.

    ``loss`` lists the spans of ``formatted`` to train on; ``attachments`` the references behind its
    placeholders, in order, with the tokens that each stands for.
    """
    loss = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
    attached = pa.list_(pa.struct([("kind", pa.string()), ("ref", pa.string()), ("at", pa.int64()), ("tokens", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat = [format_turn(r, p) for r, p in zip(batch.column("role").to_pylist(), batch.column("parts").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("conversation"), batch.column("turn"), pa.array([x.text for x in flat], pa.string()),
                 pa.array([[{"start": a, "stop": b} for a, b in x.loss] for x in flat], loss),
                 pa.array([[a._asdict() for a in x.attachments] for x in flat], attached)],
                ["conversation", "turn", "formatted", "loss", "attachments"])

    return df.select(F.col(conversation).cast("bigint").alias("conversation"), F.col(turn).cast("bigint").alias("turn"),
                     F.col(role).alias("role"), F.col(parts).alias("parts")).mapInArrow(
        run, "conversation bigint, turn bigint, formatted string, loss array<struct<start:bigint,stop:bigint>>, "
             "attachments array<struct<kind:string,ref:string,at:bigint,tokens:bigint>>")


class _Digest:
    """What reading one conversation's formatted turns gives so far."""

    def __init__(self, conversation: int | None):
        self.conversation, self.turns, self.loss_chars, self.chars = conversation, 0, 0, 0
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, formatted: str, loss: list[Mapping[str, int]]) -> None:
        role, text = read_turn(formatted)
        self.turns += 1
        self.chars += len(formatted)
        self.all.update(f"{role}\n{text}\n".encode())
        for span in loss:
            trained = unescape(formatted[span["start"]:span["stop"]])
            self.loss_chars += len(trained)
            self.loss.update(trained.encode())

    def row(self) -> tuple:
        return self.conversation, self.turns, self.all.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Read formatted turns back and return one row for each conversation.

    ``turns_sha256`` digests role and text of every turn, ``loss_sha256`` the text to train on, both
    without escapes. Turns come in the order of ``turn``, nulls first; equal ones in that of their text.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_: _Digest | None = None
        for batch in batches:
            done = []
            for conversation, text, loss in zip(*(batch.column(c).to_pylist() for c in ("conversation", "formatted", "loss")), strict=True):
                if open_ is None or open_.conversation != conversation:
                    done += [open_.row()] if open_ else []
                    open_ = _Digest(conversation)
                open_.add(text, loss)
            yield _rows(done)
        if open_:
            yield _rows([open_.row()])

    def _rows(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)], names)

    return (formatted.select("conversation", "turn", "formatted", "loss").repartition("conversation")
            .sortWithinPartitions("conversation", "turn", "formatted")
            .mapInArrow(run, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format a table of text turns (``conv_id, turn, role, text``) and read the result back."""
    return read_conversations(format_turns(turns.withColumn("parts", text_part("text"))))
