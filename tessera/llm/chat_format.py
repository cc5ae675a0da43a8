"""Conversations as training text, with the parts to learn from marked.

A template says for each role how its turns open and close, whether they are
learned from and which roles they may follow.  Turns become text segments with
a flag each: the loss counts only segments where it is set.  Control strings
inside the texts are escaped, so the turns can be read back exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: The state before the first turn.
START = "start"
_ROWS = 2000


@dataclass(frozen=True)
class Turn:
    """How the turns of one role are written: what stands before and after
    the text, the roles they may follow, and whether the text is learned."""

    opening: str
    closing: str
    after: tuple[str, ...]
    learned: bool = False


@dataclass(frozen=True)
class Template:
    """Turns by role.  At most one role may have an empty opening.

    ``controls`` are the strings that only the template may write.  Their
    first character must not occur in the rest of any of them, and none may
    hold a backslash.  Turns of a role that isn't listed are written with the
    role's name, see UNLISTED."""

    turns: dict[str, Turn]
    controls: tuple[str, ...]

    def __post_init__(self):
        rests = "".join(c[1:] for c in self._all_controls)
        if "\\" in "".join(self._all_controls) or any(c[0] in rests for c in self._all_controls):
            raise ValueError("a control string holds a backslash or another one's first character")

    @property
    def _all_controls(self) -> tuple[str, ...]:
        return (*self.controls, *UNLISTED)

    @cached_property
    def _places(self) -> tuple[re.Pattern, re.Pattern]:
        first = "".join(sorted({re.escape(c[0]) for c in self._all_controls}))
        rest = "|".join(re.escape(c[1:]) for c in self._all_controls)
        return re.compile(rf"([{first}])(?=\\*(?:{rest}))"), re.compile(rf"([{first}])\\(?=\\*(?:{rest}))")

    def escape(self, text: str) -> str:
        """Put a backslash after the first character of every control string,
        and one more where there are backslashes already."""
        return self._places[0].sub(r"\1\\", text)

    def unescape(self, text: str) -> str:
        """Undo :meth:`escape`."""
        return self._places[1].sub(r"\1", text)

    def step(self, state: str, role: str) -> tuple[str, bool]:
        """The state after a turn, and whether the turn may stand there.  The
        state is the role of the last turn that the template lists."""
        turn = self.turns.get(role)
        return (role, state in turn.after) if turn else (state, False)

    def write(self, role: str, text: str) -> list[tuple[str, bool]]:
        """The segments of a turn, with whether they are learned."""
        turn, text = self.turns.get(role), self.escape(text)
        if turn is None:
            opening, middle, closing = UNLISTED
            return [(opening + self.escape(role) + middle + text + closing, False)]
        if not turn.learned:
            return [(turn.opening + text + turn.closing, False)]
        return [part for part in ((turn.opening, False), (text, True), (turn.closing, False)) if part[0]]

    def read(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Role and text of every turn in formatted text."""
        at = 0
        openings = sorted(((turn.opening, role) for role, turn in self.turns.items()), reverse=True)
        while at < len(formatted):
            if formatted.startswith(UNLISTED[0], at):
                end = formatted.index(UNLISTED[2], at)
                role, text = formatted[at + len(UNLISTED[0]) : end].split(UNLISTED[1])
                yield self.unescape(role), self.unescape(text)
                at = end + len(UNLISTED[2])
                continue
            opening, role = next(x for x in openings if formatted.startswith(x[0], at))
            end = formatted.index(self.turns[role].closing, at + len(opening))
            yield role, self.unescape(formatted[at + len(opening) : end])
            at = end + len(self.turns[role].closing)


#: Before the role, between role and text, and after the text of a turn whose
#: role a template doesn't list.
UNLISTED = ("[TURN]", "[TEXT]", "[/TURN]")

#: Instructions in brackets, answers up to an end mark.
INSTRUCT = Template(
    turns={
        "system": Turn("[SYSTEM] ", " [/SYSTEM]", after=(START,)),
        "user": Turn("[INST] ", " [/INST]", after=(START, "system", "assistant")),
        "assistant": Turn("", "</s>", after=("user",), learned=True),
    },
    controls=("<s>", "</s>", "[SYSTEM]", "[/SYSTEM]", "[INST]", "[/INST]"),
)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while held := list(islice(rows, _ROWS)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _map_rows(df: DataFrame, fn, schema: str) -> DataFrame:
    """Apply ``fn``, from an iterator of tuples to one, to each partition."""
    fields = StructType.fromDDL(schema)
    arrow = to_arrow_schema(fields)
    return df.mapInArrow(lambda batches: _batches(fn(_rows(batches)), arrow), fields)


def format_conversations(
    turns: DataFrame,
    template: Template = INSTRUCT,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """``(id, segment, turn, text, loss, in_order)``: every conversation as
    numbered segments of text, in order and side by side.

    ``turn`` counts the turns from 0 in the order of ``turn_col`` (NULL first;
    ties by role, then text).  ``loss`` marks the segments to learn from, and
    ``in_order`` is false for a turn that the template doesn't allow after the
    ones before it; such turns are written all the same.  A NULL text or role
    counts as empty, NULL ids are one conversation, repeated rows are turns of
    their own, and an empty table gives no segments.  Turns pass through one at
    a time, so a conversation may have any length."""
    named = turns.select(
        F.col(id_col).alias(id_col),
        F.col(turn_col).alias("__turn"),
        F.coalesce(F.col(role_col).cast("string"), F.lit("")).alias("__role"),
        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("__text"),
    )
    ordered = named.repartition(id_col).sortWithinPartitions(id_col, "__turn", "__role", "__text")

    def write(rows):
        for name, conversation in groupby(rows, key=lambda row: row[0]):
            state, segment = START, 0
            for number, (_, _, role, text) in enumerate(conversation):
                state, allowed = template.step(state, role)
                for part, learned in template.write(role, text):
                    yield name, segment, number, part, learned, allowed
                    segment += 1

    key = f"`{id_col}` {named.schema[id_col].dataType.simpleString()}"
    return _map_rows(ordered, write, f"{key}, segment long, turn long, text string, loss boolean, in_order boolean")


def read_conversations(segments: DataFrame, fn, schema: str, template: Template = INSTRUCT) -> DataFrame:
    """Read formatted conversations back, one row for each.

    ``segments`` come as :func:`format_conversations` gives them; stored ones
    must be partitioned by id and sorted by id and segment again.  ``fn`` gets
    an iterator over ``(turns, segments)`` of every turn, where ``turns`` are
    the roles and texts in its formatted text, and returns a tuple for the
    columns of ``schema`` that follow the id."""
    id_col = segments.columns[0]

    def turns_of(conversation):
        expected = 0
        for _, rows in groupby(conversation, key=lambda row: row[2]):
            parts = []
            for _, segment, _, text, loss, in_order in rows:
                if segment != expected:
                    raise ValueError(f"segment {segment} came where {expected} was due")
                expected += 1
                parts.append((text, loss, in_order))
            yield list(template.read("".join(text for text, _, _ in parts))), parts

    def read(rows):
        for name, conversation in groupby(rows, key=lambda row: row[0]):
            yield name, *fn(turns_of(conversation))

    key = f"`{id_col}` {segments.schema[id_col].dataType.simpleString()}"
    return _map_rows(segments, read, f"{key}, {schema}")
