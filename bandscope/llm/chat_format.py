r"""Chat records of many layouts as one training format.

Corpora keep conversations as prompts with completions, as instructions, as
lists of messages or as one turn per row.  A table's layout is recognised by its
schema: the paths of its nested fields are hashed, and the fingerprint names the
declarative mapping that reads its turns.  No row is looked at for that.

Turns are then written in one template.  ``[INST]``, ``[/INST]``, ``</s>`` and
the marks of other roles are control strings; where one occurs inside a text, a
backslash after its first character disarms it, and one more is added where
there were some already, so that reading back restores every text exactly.

A conversation is written turn by turn, never gathered into one value, so its
length has no bound.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType


class Layout(NamedTuple):
    """``fields`` are the nested field paths of a layout, ``turns`` the SQL for its array of (role, text)."""

    fields: tuple[str, ...]
    turns: str


def _pair(user: str, assistant: str) -> str:
    return f"array(struct('user' as role, {user} as text), struct('assistant' as role, {assistant} as text))"


_TASK = "concat_ws('\n\n', instruction, nullif(input, ''))"
_SPEAKER = "case m.`from` when 'human' then 'user' when 'gpt' then 'assistant' else m.`from` end"

LAYOUTS = [
    Layout(("role", "text"), "array(struct(role, text))"),
    Layout(("role", "content"), "array(struct(role, content as text))"),
    Layout(("messages[].role", "messages[].content"), "transform(messages, m -> struct(m.role as role, m.content as text))"),
    Layout(
        ("conversations[].from", "conversations[].value"),
        f"transform(conversations, m -> struct({_SPEAKER} as role, m.value as text))",
    ),
    Layout(("prompt", "completion"), _pair("prompt", "completion")),
    Layout(("prompt", "response"), _pair("prompt", "response")),
    Layout(("instruction", "output"), _pair("instruction", "output")),
    Layout(("instruction", "input", "output"), _pair(_TASK, "output")),
]


def fingerprint(fields: Iterable[str]) -> str:
    """Hash of a set of nested field paths."""
    return hashlib.sha256("\n".join(sorted(fields)).encode()).hexdigest()[:16]


BY_FINGERPRINT = {fingerprint(layout.fields): layout for layout in LAYOUTS}
KNOWN_FIELDS = {path for layout in LAYOUTS for path in layout.fields}


def field_paths(kind: DataType, path: str) -> list[str]:
    """Paths of all fields under ``path``; ``[]`` stands for the elements of an array."""
    if isinstance(kind, ArrayType):
        return field_paths(kind.elementType, f"{path}[]")
    if isinstance(kind, StructType):
        return [p for f in kind.fields for p in field_paths(f.dataType, f"{path}.{f.name}")]
    return [path]


def find_layout(schema: StructType) -> Layout:
    """The layout whose fingerprint the columns of ``schema`` have.

    Fields that no layout knows do not count.  If the rest has no known
    fingerprint, columns are left out, as few as possible.
    """
    columns = [[p for p in field_paths(f.dataType, f.name) if p in KNOWN_FIELDS] for f in schema.fields]
    columns = [paths for paths in columns if paths]
    for size in range(len(columns), 0, -1):
        for chosen in combinations(columns, size):
            layout = BY_FINGERPRINT.get(fingerprint(p for paths in chosen for p in paths))
            if layout:
                return layout
    raise ValueError(f"no chat layout is known for the columns {schema.fieldNames()}")


def canonical_turns(records: DataFrame, *, id_col: str = "conv_id", turn_col: str = "turn") -> DataFrame:
    """The turns of all records: ``conv_id``, ``turn``, ``part`` (place within the record), ``role`` and ``text``.

    Records of one id are one conversation, ordered by ``turn_col`` where the
    table has it.  Null roles and texts count as empty; a record without turns
    gives no row.  Other columns are not read.
    """
    layout = find_layout(records.schema)
    turn = F.col(turn_col).cast("long") if turn_col in records.columns else F.lit(0).cast("long")
    return records.select(
        F.col(id_col).alias("conv_id"), turn.alias("turn"), F.posexplode(F.expr(layout.turns)).alias("part", "_turn")
    ).select("conv_id", "turn", "part", *(F.coalesce(f"_turn.{c}", F.lit("")).alias(c) for c in ("role", "text")))


#: A control string's first character, with the backslashes and the rest of the string after it.
_OPENING, _REST = r"([\[<])", r"(?=\\*+(?:(?:/?INST|/?ROLE|TEXT)\]|/?s>))"
DISARMED = re.compile(_OPENING + r"\\" + _REST)
TURN = re.compile(
    r"\[INST\](?P<user>.*?)\[/INST\]|\[ROLE\](?P<role>.*?)\[TEXT\](?P<other>.*?)\[/ROLE\]|(?P<assistant>.*?)</s>", re.DOTALL
)


def disarm(text: str) -> Column:
    """The text column with its control strings escaped."""
    return F.regexp_replace(text, _OPENING + _REST, r"$1\\")


def rearm(text: str) -> str:
    """An escaped text as it was."""
    return DISARMED.sub(r"\1", text)


def format_turns(turns: DataFrame) -> DataFrame:
    """Canonical turns in the training template, one row each.

    Returns ``conv_id``, ``turn``, ``part``, ``formatted`` and the stretch of it
    that is trained on, ``loss_start`` and ``loss_length`` in code points: an
    assistant's text, and nothing of other turns.  The text of a conversation is
    its rows joined in the order of ``turn`` and ``part``.
    """
    body = turns.withColumns({"_text": disarm("text"), "_role": disarm("role")})
    is_assistant = F.col("role") == "assistant"
    return body.select(
        "conv_id",
        "turn",
        "part",
        F.when(is_assistant, F.concat("_text", F.lit("</s>")))
        .when(F.col("role") == "user", F.concat(F.lit("[INST]"), "_text", F.lit("[/INST]")))
        .otherwise(F.concat(F.lit("[ROLE]"), "_role", F.lit("[TEXT]"), "_text", F.lit("[/ROLE]")))
        .alias("formatted"),
        F.lit(0).alias("loss_start"),
        F.when(is_assistant, F.char_length("_text")).otherwise(0).alias("loss_length"),
    )


def read_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """The (role, text) turns of formatted text, of one turn or a whole conversation."""
    for turn in TURN.finditer(formatted):
        role = turn.lastgroup
        if role == "other":
            yield rearm(turn["role"]), rearm(turn["other"])
        else:
            yield role, rearm(turn[role])
