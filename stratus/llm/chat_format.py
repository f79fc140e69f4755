"""Format conversations as training text with a loss mask, and read that text back.

A turn consists of typed parts: text, images, audio and documents.  A visitor turns them into one string in which
attachments stand as placeholders, and records what each placeholder refers to and how many tokens it will take.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.llm.ordering import number_within
from stratus.llm.words import map_arrow

#: Strings that structure the text.  A user turn is ``[INST]...[/INST]``, an assistant turn ``...</s>``, any other
#: ``[TURN]role[/TURN]...[END]``; the rest stand for attachments.
CONTROL = r"(?:/?INST|/?TURN|END|IMAGE|AUDIO|DOCUMENT)\]|/?s>"
#: A control string inside a text gets a backslash after its bracket, also when it has some already.
PLAIN = re.compile(rf"([\[<])(\\*(?:{CONTROL}))")
ESCAPED = re.compile(rf"([\[<])\\(\\*(?:{CONTROL}))")
#: Turns that are put into one string; only longer conversations come in several.
MOST_TURNS = 512

PARTS = "array<struct<kind: string, text: string, ref: string, width: int, height: int, seconds: double, pages: int>>"
SPANS = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
ATTACHMENTS = pa.list_(pa.struct([("kind", pa.string()), ("ref", pa.string()), ("at", pa.int64()),
                                  ("tokens", pa.int64())]))


def escape(text: str) -> str:
    """``text`` without control strings; ``unescape`` restores it."""
    return PLAIN.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2", text)


@dataclass(frozen=True)
class TokenRates:
    """How many tokens a model makes of attachments."""
    patch: int = 28           # side of the square of pixels that becomes one token
    per_second: float = 25.0  # of audio
    per_page: int = 1024      # of a document


@dataclass
class PartVisitor:
    """Writes the parts of turns one after the other, and notes masks and attachments on the way."""
    rates: TokenRates
    written: list[str] = field(default_factory=list)
    length: int = 0
    loss: list[dict] = field(default_factory=list)
    attachments: list[dict] = field(default_factory=list)

    def write(self, text: str) -> None:
        self.written.append(text)
        self.length += len(text)

    def turn(self, role: str, parts: list[dict]) -> None:
        if role == "assistant":
            self.content(parts, True)
            self.write("</s>")
        elif role == "user":
            self.write("[INST]")
            self.content(parts, False)
            self.write("[/INST]")
        else:
            self.write(f"[TURN]{escape(role)}[/TURN]")
            self.content(parts, False)
            self.write("[END]")

    def content(self, parts: list[dict], learned: bool) -> None:
        """Visit the parts; neighbouring texts are joined first, as a control string could span them."""
        text = ""
        for part in parts:
            visit = {"image": self.image, "audio": self.audio, "document": self.document}.get(part["kind"])
            if visit is None:
                text += part["text"] or ""
            else:
                self.text(text, learned)
                text = ""
                visit(part)
        self.text(text, learned)

    def text(self, text: str, learned: bool) -> None:
        start = self.length
        self.write(escape(text))
        if learned and text:
            self.loss.append({"start": start, "stop": self.length})

    def image(self, part: dict) -> None:
        across, down = (math.ceil((part[side] or 0) / self.rates.patch) for side in ("width", "height"))
        self.attach("image", part, across * down)

    def audio(self, part: dict) -> None:
        self.attach("audio", part, math.ceil((part["seconds"] or 0) * self.rates.per_second))

    def document(self, part: dict) -> None:
        self.attach("document", part, (part["pages"] or 0) * self.rates.per_page)

    def attach(self, kind: str, part: dict, tokens: int) -> None:
        self.attachments.append({"kind": kind, "ref": part["ref"], "at": self.length, "tokens": tokens})
        self.write(f"[{kind.upper()}]")


def text_part(text: Column | str) -> Column:
    """The parts of a turn that is only text."""
    column = F.col(text) if isinstance(text, str) else text
    return F.array(F.struct(F.lit("text"), column, *[F.lit(None)] * 5)).cast(PARTS)


def format_chats(turns: DataFrame, rates: TokenRates = TokenRates()) -> DataFrame:
    """Conversations as text: ``turns`` has ``conv_id``, ``turn``, ``role`` and ``parts``, a ``PARTS`` array.

    Returns ``conv_id, piece, turns, text, loss, attachments``.  A conversation of up to ``MOST_TURNS`` turns is one
    piece; the pieces of longer ones, joined in order, are its text.  ``loss`` are the spans of characters that
    assistants wrote.  Each attachment has its ``kind``, ``ref``, place ``at`` in the text and the ``tokens`` that
    its placeholder grows to.

    Null roles, parts and texts count as empty; parts of unknown kind are taken as text.  Null turn numbers come
    first, turns that share a number are ordered by role and content, and repeated rows stay.  Rows without a
    ``conv_id`` form one conversation.  Other columns are ignored; no rows give no rows.
    """
    wanted = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), "parts")
    numbered = number_within(wanted, "conv_id", ["turn", "role", "parts"])
    pieces = (numbered.groupBy("conv_id", F.floor(F.col("place") / MOST_TURNS).alias("piece"))
              .agg(F.sort_array(F.collect_list(F.struct("place", "role", "parts"))).alias("turns")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                visitor, own = PartVisitor(rates), batch.column("turns")[row].as_py()
                for turn in own:
                    visitor.turn(turn["role"], turn["parts"] or [])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("conv_id").slice(row, 1), batch.column("piece").slice(row, 1),
                     pa.array([len(own)], pa.int64()), pa.array(["".join(visitor.written)]),
                     pa.array([visitor.loss], SPANS), pa.array([visitor.attachments], ATTACHMENTS)],
                    ["conv_id", "piece", "turns", "text", "loss", "attachments"])

    return map_arrow(pieces, run, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, piece long, turns long, "
                     "text string, loss array<struct<start: long, stop: long>>, "
                     "attachments array<struct<kind: string, ref: string, at: long, tokens: long>>")


def read_turns(text: str) -> Iterator[tuple[str, str]]:
    """Role and text of each turn in a formatted text; attachments stay as placeholders."""
    at = 0
    while at < len(text):
        role, end = "assistant", "</s>"
        if text.startswith("[INST]", at):
            role, end, at = "user", "[/INST]", at + len("[INST]")
        elif text.startswith("[TURN]", at):
            stop = text.index("[/TURN]", at)
            role, end, at = unescape(text[at + len("[TURN]"):stop]), "[END]", stop + len("[/TURN]")
        stop = text.index(end, at)
        yield role, unescape(text[at:stop])
        at = stop + len(end)
