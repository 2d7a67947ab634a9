"""Conversations as training text, with a loss mask and placeholders for attachments.

A message is plain text or a list of typed parts: text, images, audio and documents.  A visitor
walks over the parts and leaves one text, in which each attachment is a placeholder at its place.
It notes what every placeholder refers to and how many tokens the attachment takes up in the model.

The template puts each turn between marks and names its role in the first line.  A control string
inside a text gets a backslash after its first character, and one that already has backslashes
there gets one more, so marks are never mistaken and reading the text back restores every message.

Turns are dealt out by conversation and by blocks of turn numbers.  So a usual conversation is
one section of text, and an endless one many sections of bounded size in different tasks.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Marks around turns that are only read, and around turns to learn from.
PROMPT_MARKS, ANSWER_MARKS = ("[INST]", "[/INST]"), ("<s>", "</s>")
PLACEHOLDERS = {"image": "<image>", "audio": "<audio>", "document": "<document>"}
#: Turn numbers from one multiple of this to the next share a section.
SECTION_TURNS = 1000

PARTS = "array<struct<kind:string,text:string,reference:string,width:int,height:int,seconds:double,pages:int>>"
SECTIONS = (
    "conv_id long, section long, text string, n_turns long, loss array<struct<start:long,end:long>>, "
    "attachments array<struct<kind:string,reference:string,at:long,tokens:long>>"
)

_RESTS = "|".join(re.escape(mark[1:]) for mark in (*PROMPT_MARKS, *ANSWER_MARKS, *PLACEHOLDERS.values()))
_CONTROL = re.compile(rf"([<\[]\\*)({_RESTS})")
_ESCAPED = re.compile(rf"([<\[]\\*)\\({_RESTS})")
_TURN = re.compile(r"(\[INST\]|<s>)([^\n]*)\n(.*?)(?:\[/INST\]|</s>)", re.DOTALL)


def escaped(text: str) -> str:
    """``text`` without control strings; :func:`restored` is the way back."""
    return _CONTROL.sub(lambda found: f"{found[1]}\\{found[2]}", text)


def restored(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def _header(role: str) -> str:
    """The role in one line."""
    return escaped(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _role(header: str) -> str:
    return re.sub(r"\\(.)", lambda found: "\n" if found[1] == "n" else found[1], restored(header))


@dataclass(frozen=True)
class Expansion:
    """How many tokens attachments take up: one a square of pixels, a share of a second, a fixed number a page."""

    square: int = 28
    tokens_per_second: float = 25.0
    tokens_per_page: int = 700


@dataclass
class PartVisitor:
    """Flattens the parts of one message.

    Neighbouring texts are joined before they are escaped, so no control string can form where
    they meet.  Parts of an unknown kind count as text.  Attachments of unknown size take one token.
    """

    expansion: Expansion
    pieces: list[str] = field(default_factory=list)
    waiting: list[str] = field(default_factory=list)
    attachments: list[dict] = field(default_factory=list)
    length: int = 0

    def visit(self, part: dict) -> None:
        getattr(self, f"visit_{part['kind']}" if part["kind"] in PLACEHOLDERS else "visit_text")(part)

    def visit_text(self, part: dict) -> None:
        self.waiting.append(part["text"] or "")

    def visit_image(self, part: dict) -> None:
        squares = [-(-(part[side] or 0) // self.expansion.square) for side in ("width", "height")]
        self._attach(part, math.prod(squares))

    def visit_audio(self, part: dict) -> None:
        self._attach(part, math.ceil((part["seconds"] or 0) * self.expansion.tokens_per_second))

    def visit_document(self, part: dict) -> None:
        self._attach(part, (part["pages"] or 0) * self.expansion.tokens_per_page)

    def _put(self, piece: str) -> None:
        self.pieces.append(piece)
        self.length += len(piece)

    def _attach(self, part: dict, tokens: int) -> None:
        self.flush()
        self.attachments.append({"kind": part["kind"], "reference": part["reference"], "at": self.length, "tokens": max(1, tokens)})
        self._put(PLACEHOLDERS[part["kind"]])

    def flush(self) -> None:
        if self.waiting:
            self._put(escaped("".join(self.waiting)))
            self.waiting.clear()

    def flattened(self) -> str:
        self.flush()
        return "".join(self.pieces)


class _Section:
    """The text of one section while its turns come in."""

    def __init__(self, conv_id: int, section: int) -> None:
        self.key = (conv_id, section)
        self.pieces, self.length, self.n_turns, self.loss, self.attachments = [], 0, 0, [], []

    def add(self, role: str, parts: list[dict], learn: bool, expansion: Expansion) -> None:
        visitor = PartVisitor(expansion)
        for part in parts:
            visitor.visit(part)
        text = visitor.flattened()
        before, after = ANSWER_MARKS if learn else PROMPT_MARKS
        header = f"{before}{_header(role)}\n"
        start = self.length + len(header)
        if learn:
            self.loss.append({"start": start, "end": start + len(text)})
        self.attachments += [found | {"at": start + found["at"]} for found in visitor.attachments]
        self.pieces += (header, text, after)
        self.length = start + len(text) + len(after)
        self.n_turns += 1

    def row(self) -> tuple:
        return (*self.key, "".join(self.pieces), self.n_turns, self.loss, self.attachments)


def format_conversations(
    turns: DataFrame, answer_role: str = "assistant", expansion: Expansion = Expansion(), parts_col: str | None = None
) -> DataFrame:
    """Sections of text from rows ``conv_id, turn, role, text``; see ``SECTIONS`` for the columns.

    ``loss`` holds the code points to learn from: the messages of ``answer_role``, without marks.
    Where the column ``parts_col`` (see ``PARTS``) is not null, it takes the place of ``text``.
    Turns go by number, those without one first; equal numbers by role and text.  Repeated rows
    are turns of their own.  Null texts and roles are empty.  Other columns are left out.
    """
    parts = F.lit(None).cast(PARTS) if parts_col is None else F.col(parts_col).cast(PARTS)
    section = F.floor(F.coalesce("turn", F.lit(0)) / SECTION_TURNS).cast("long")
    rows = turns.select(F.col("conv_id").cast("long"), section.alias("section"), "turn", "role", "text", parts.alias("parts"))
    dealt = rows.repartition("conv_id", "section").sortWithinPartitions("conv_id", "section", "turn", "role", "text")

    def write(batches: Iterator) -> Iterator:
        import pandas as pd

        names = [column.split(" ")[0] for column in SECTIONS.split(", ")]
        current = None
        for batch in batches:
            done = []
            for conv_id, section, role, text, given in zip(batch["conv_id"], batch["section"], batch["role"], batch["text"], batch["parts"]):
                if current is None or current.key != (conv_id, section):
                    done += [] if current is None else [current.row()]
                    current = _Section(conv_id, section)
                message = [{"kind": "text", "text": text}] if given is None else given
                current.add(role or "", message, role == answer_role, expansion)
            if done:
                yield pd.DataFrame(done, columns=names)
        if current is not None:
            yield pd.DataFrame([current.row()], columns=names)

    return dealt.mapInPandas(write, SECTIONS)


def read_section(text: str) -> Iterator[tuple[str, str]]:
    """``(role, message)`` of each turn in a section, as they were before formatting."""
    for found in _TURN.finditer(text):
        yield _role(found[2]), restored(found[3])


def conversation_digests(sections: DataFrame) -> DataFrame:
    """What a reader gets back from formatted text: one row of counts and digests per conversation.

    ``turns_sha256`` is over role, line break, message, line break of every turn, ``loss_sha256``
    over the messages under the loss mask.  A digest runs over the sections in order, one at a time.
    """

    def read(batches: Iterator) -> Iterator:
        import pandas as pd

        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "n_attachments", "attachment_tokens"]
        current = None
        row = lambda: (current[0], current[1], turns.hexdigest(), current[2], loss.hexdigest(), *current[3:])
        for batch in batches:
            done = []
            for conv_id, text, spans, attachments in zip(batch["conv_id"], batch["text"], batch["loss"], batch["attachments"]):
                if current is None or current[0] != conv_id:
                    done += [] if current is None else [row()]
                    current, turns, loss = [conv_id, 0, 0, 0, 0, 0], hashlib.sha256(), hashlib.sha256()
                for role, message in read_section(text):
                    current[1] += 1
                    turns.update(f"{role}\n{message}\n".encode())
                for span in spans:
                    learnt = restored(text[span["start"] : span["end"]])
                    current[2] += len(learnt)
                    loss.update(learnt.encode())
                current[3] += len(text)
                current[4] += len(attachments)
                current[5] += sum(found["tokens"] for found in attachments)
            if done:
                yield pd.DataFrame(done, columns=names)
        if current is not None:
            yield pd.DataFrame([row()], columns=names)

    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, n_attachments long, attachment_tokens long"
    ordered = sections.repartition("conv_id").sortWithinPartitions("conv_id", "section")
    return ordered.select("conv_id", "text", "loss", "attachments").mapInPandas(read, schema)
