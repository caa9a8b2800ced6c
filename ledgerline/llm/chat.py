"""Conversations as training text: marked turns, and which text the loss counts.

A declarative template says how turns are marked and which role may follow which. A small state machine walks through
each conversation, checks the order of turns and emits text segments, each with a loss
flag: marks and other roles' texts are context, the assistant's texts are learnt.
Control strings that occur inside a text are escaped so that no turn can forge a mark, and reading back undoes it.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """``marks``: what stands before and after a role's text. ``follows``: the roles that may follow each; "" is the start.

    Each opening mark must belong to one role, and no mark may hold ``escape``.
    """

    marks: tuple[tuple[str, str, str], ...] = (
        ("system", "[SYS]", "[/SYS]"),
        ("user", "[INST]", "[/INST]"),
        ("assistant", "<s>", "</s>"),
    )
    follows: tuple[tuple[str, tuple[str, ...]], ...] = (
        ("", ("system", "user")),
        ("system", ("user",)),
        ("user", ("assistant",)),
        ("assistant", ("user",)),
    )
    learnt: tuple[str, ...] = ("assistant",)
    escape: str = "\\"
    # Turns of other roles name their role in the opening mark.
    other: tuple[str, str, str] = ("[ROLE:", ":ROLE]", "[/ROLE]")

    @cached_property
    def controls(self) -> list[str]:
        """All marks, the longest first, then the escape sign."""
        marks = {m for _, *marks in self.marks for m in marks} | set(self.other)
        return [*sorted(marks, key=lambda m: (-len(m), m)), self.escape]

    @cached_property
    def _control(self) -> re.Pattern:
        return re.compile("|".join(map(re.escape, self.controls)))

    @cached_property
    def turn(self) -> re.Pattern:
        """A whole turn: its opening mark, text and closing mark."""
        frames = [(re.escape(a), re.escape(b)) for _, a, b in self.marks]
        frames.append((re.escape(self.other[0]) + ".*?" + re.escape(self.other[1]), re.escape(self.other[2])))
        return re.compile("|".join(f"({a})(.*?){b}" for a, b in frames), re.DOTALL)

    @cached_property
    def closings(self) -> tuple[str, ...]:
        return (*(after for _, _, after in self.marks), self.other[2])

    def escaped(self, text: str) -> str:
        """``text`` with each control string replaced by the escape sign, its number and a semicolon."""
        return self._control.sub(lambda m: f"{self.escape}{self.controls.index(m[0])};", text)

    def unescaped(self, text: str) -> str:
        return re.sub(rf"{re.escape(self.escape)}(\d+);", lambda m: self.controls[int(m[1])], text)

    def frame(self, role: str) -> tuple[str, str]:
        """Opening and closing mark of a role's turn."""
        for name, before, after in self.marks:
            if name == role:
                return before, after
        return self.other[0] + self.escaped(role) + self.other[1], self.other[2]

    def role(self, opening: str) -> str:
        """The role that an opening mark stands for."""
        for name, before, _ in self.marks:
            if before == opening:
                return name
        return self.unescaped(opening[len(self.other[0]) : len(opening) - len(self.other[1])])


def _streamed(df: DataFrame, order: list[str], work: Callable, schema: str) -> DataFrame:
    """Run ``work`` over (conv_id, rows) in order. Rows stream by, so a conversation of any length fits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, out = None, []
        for batch in batches:
            for row in batch.to_pylist():
                if state is None or row["conv_id"] != state.conv_id:
                    out += state.end() if state else []
                    state = work(row["conv_id"])
                out += state.take(row)
            if out:
                yield pa.RecordBatch.from_pylist(out, out_schema)
            out = []
        if state and (out := state.end()):
            yield pa.RecordBatch.from_pylist(out, out_schema)

    kinds = {"bigint": pa.int64(), "string": pa.string(), "boolean": pa.bool_()}
    out_schema = pa.schema([(name, kinds[kind]) for name, kind in (f.split() for f in schema.split(", "))])
    return df.repartition("conv_id").sortWithinPartitions("conv_id", *order).mapInArrow(run, schema)


class _Writer:
    """Formats one conversation; its state is the role of the turn before."""

    def __init__(self, conv_id: int | None, template: Template):
        self.conv_id, self.template, self.last, self.position = conv_id, template, "", 0
        self.follows = dict(template.follows)

    def take(self, row: dict) -> list[dict]:
        role, text = row["role"] or "", row["text"] or ""
        valid = role in self.follows.get(self.last, ())
        before, after = self.template.frame(role)
        pieces = ((before, False), (self.template.escaped(text), role in self.template.learnt), (after, False))
        out = [{"conv_id": self.conv_id, "position": self.position + k, "segment": s, "loss": loss, "valid": valid} for k, (s, loss) in enumerate(pieces)]
        self.last, self.position = role, self.position + 3
        return out

    def end(self) -> list[dict]:
        return []


def format_conversations(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """Text segments of conversations; joined by ``position``, they are the formatted text.

    ``turns`` has conv_id, turn, role and text. Returns ``conv_id``,
    ``position``, ``segment``, ``loss`` (whether it is learnt) and ``valid`` (whether its turn may stand
    where it does). Turns that break the order are formatted too, so nothing gets lost. Null texts and roles
    count as empty, and repeated turns stay repeated. Turns with an equal number stand in the order of role
    and text, and those without a conv_id form one conversation.
    """
    rows = turns.select("conv_id", "turn", "role", "text")
    schema = "conv_id bigint, position bigint, segment string, loss boolean, valid boolean"
    return _streamed(rows, ["turn", "role", "text"], lambda conv: _Writer(conv, template), schema)


class _Reader:
    """Reads one formatted conversation back and digests it."""

    def __init__(self, conv_id: int | None, template: Template):
        self.conv_id, self.template = conv_id, template
        self.turns, self.learnt = hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.chars = 0
        self.valid, self.text = True, []

    def take(self, row: dict) -> list[dict]:
        segment = row["segment"]
        self.chars += len(segment)
        self.valid &= row["valid"]
        if row["loss"]:
            text = self.template.unescaped(segment)
            self.loss_chars += len(text)
            self.learnt.update(text.encode())
        self.text.append(segment)
        if segment.endswith(self.template.closings) and (turn := self.template.turn.fullmatch("".join(self.text))):
            opening, text = (g for g in turn.groups() if g is not None)
            self.turns.update(f"{self.template.role(opening)}\n{self.template.unescaped(text)}\n".encode())
            self.n_turns += 1
            self.text = []
        return []

    def end(self) -> list[dict]:
        return [{
            "conv_id": self.conv_id, "n_turns": self.n_turns, "turns_sha256": self.turns.hexdigest(), "loss_chars": self.loss_chars,
            "loss_sha256": self.learnt.hexdigest(), "formatted_chars": self.chars, "valid": self.valid,
        }]


def conversation_digests(segments: DataFrame, template: Template = Template()) -> DataFrame:
    """What each formatted conversation holds once its marks and escapes are undone.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, line break, text, line break for each turn),
    ``loss_chars`` and ``loss_sha256`` (of the text that is learnt), ``formatted_chars`` and ``valid`` (whether all
    turns stand in a valid order). Lengths are in code points.
    """
    schema = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint, valid boolean"
    return _streamed(segments, ["position"], lambda conv: _Reader(conv, template), schema)
