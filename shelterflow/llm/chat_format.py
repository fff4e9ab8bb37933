"""Convert chat records of different layouts into one, and write them in a chat template.

A table's layout is told by its fingerprint, a hash of its nested field paths. The
fingerprint selects a declared mapping to canonical turns (role, text). A new layout
is one more entry in ``LAYOUTS``; nothing else changes. In a table that unites several
layouts, each row is read by the layout whose fields it fills.

The template puts each turn between control strings::

    <|im_start|>role
    text<|im_end|>

Control strings inside a text are escaped: every ``<|``, also one with backslashes
between its two signs, gets one more backslash there, and reading takes one away.
Roles are URL-encoded, which leaves usual role names as they are.

The loss mask covers the texts of assistant turns. It is kept as run lengths, one
entry for each turn: code points to skip, to learn, and to skip again. Their sum is
the length of the formatted text.

Null roles and texts are empty. Turns are in order of their number, those without one
first; turns that share a number, repeated rows included, are ordered by role and text.
Rows without a conversation id form one conversation. A conversation is one value of
the result, so its turns meet in one task. Fields that no layout names are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

START, END = "<|im_start|>", "<|im_end|>\n"
LEARNED = "assistant"

#: Field paths of a layout -> (conversation id, canonical turns) as SQL. A layout with one
#: row for each turn gives a single turn and its number, and is gathered by conversation.
LAYOUTS = {
    ("conv_id", "turn", "role", "text"):
        ("conv_id", "named_struct('turn', turn, 'role', role, 'text', text)"),
    ("id", "messages[].role", "messages[].content"):
        ("id", "transform(messages, m -> named_struct('role', m.role, 'text', m.content))"),
    ("id", "conversations[].from", "conversations[].value"):
        ("id", "transform(conversations, m -> named_struct('role', "
               "CASE m.from WHEN 'human' THEN 'user' WHEN 'gpt' THEN 'assistant' ELSE m.from END, "
               "'text', m.value))"),
    ("id", "prompt", "response"):
        ("id", "array(named_struct('role', 'user', 'text', prompt), "
               "named_struct('role', 'assistant', 'text', response))"),
    ("id", "instruction", "input", "output"):
        ("id", "array(named_struct('role', 'user', 'text', "
               "concat_ws('\\n\\n', instruction, nullif(input, ''))), "
               "named_struct('role', 'assistant', 'text', output))"),
}


def field_paths(kind: T.DataType, prefix: str = "") -> list[str]:
    """All leaves of a type, such as ``messages[].role``."""
    if isinstance(kind, T.StructType):
        dot = f"{prefix}." if prefix else ""
        return [p for field in kind for p in field_paths(field.dataType, dot + field.name.lower())]
    if isinstance(kind, T.ArrayType):
        return field_paths(kind.elementType, prefix + "[]")
    return [prefix]


def fingerprint(paths: Iterable[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


FINGERPRINTS = {fingerprint(paths): paths for paths in LAYOUTS}


def select_layouts(schema: T.StructType) -> list[tuple[str, ...]]:
    """The layouts of a table: by its fingerprint, else all that it contains, largest first."""
    paths = set(field_paths(schema))
    known = {p for layout in LAYOUTS for p in layout}
    exact = FINGERPRINTS.get(fingerprint(paths & known))
    inside = [exact] if exact else [layout for layout in LAYOUTS if paths.issuperset(layout)]
    if not inside:
        raise ValueError(f"no chat layout has the fields {', '.join(sorted(paths))}")
    return sorted(inside, key=len, reverse=True)


def filled_layout(layouts: list[tuple[str, ...]], schema: T.StructType) -> F.Column:
    """The position of the layout that a row fills: wholly, else in part, else its id alone."""
    types = {field.name.lower(): field.dataType for field in schema}

    def filled(name: str) -> F.Column:
        if isinstance(types[name], T.ArrayType):
            found = F.size(name) > 0
        elif isinstance(types[name], T.StringType):
            found = F.col(name) != ""
        else:
            found = F.col(name).isNotNull()
        return F.coalesce(found, F.lit(False))

    fields = [[filled(name) for name in sorted({p.split("[")[0] for p in layout[1:]})]
              for layout in layouts]
    ids = [F.col(layout[0]).isNotNull() for layout in layouts]
    tests = [*(reduce(and_, f) for f in fields), *(reduce(or_, f) for f in fields), *ids]
    return F.coalesce(*[F.when(test, k % len(layouts)) for k, test in enumerate(tests)], F.lit(0))


def turns_of(records: DataFrame, layout: tuple[str, ...]) -> DataFrame:
    """(conv_id, turns) of records that have one layout."""
    conv_id, turns = LAYOUTS[layout]
    rows = records.select(F.expr(conv_id).alias("conv_id"), F.expr(turns).alias("turns"))
    if isinstance(rows.schema["turns"].dataType, T.StructType):
        rows = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("turns")).alias("turns"))
    return rows.select("conv_id", F.transform(
        F.coalesce("turns", F.array()), lambda t: F.struct(
            F.coalesce(t["role"], F.lit("")).alias("role"),
            F.coalesce(t["text"], F.lit("")).alias("text"))).alias("turns"))


def canonical_turns(records: DataFrame) -> DataFrame:
    """(conv_id, turns) with turns as an array of (role, text)."""
    layouts = select_layouts(records.schema)
    if len(layouts) == 1:
        return turns_of(records, layouts[0])
    own = filled_layout(layouts, records.schema)
    return reduce(DataFrame.unionByName, [turns_of(records.where(own == k), layout)
                                          for k, layout in enumerate(layouts)])


def escape(text: F.Column) -> F.Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: F.Column) -> F.Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_chats(records: DataFrame) -> DataFrame:
    """(conv_id, formatted, mask) for records of any declared layout."""
    def written(turn: F.Column) -> F.Column:
        return F.struct(F.concat(F.lit(START), F.url_encode(turn["role"]), F.lit("\n")).alias("head"),
                        escape(turn["text"]).alias("body"),
                        (turn["role"] == LEARNED).alias("learned"))

    def runs(part: F.Column) -> F.Column:
        body = F.length(part["body"])
        return F.struct(F.length(part["head"]).alias("skip"),
                        F.when(part["learned"], body).otherwise(0).alias("learn"),
                        (F.when(part["learned"], 0).otherwise(body) + len(END)).alias("rest"))

    parts = canonical_turns(records).select("conv_id", F.transform("turns", written).alias("parts"))
    return parts.select(
        "conv_id",
        F.array_join(F.transform("parts", lambda p: F.concat(p["head"], p["body"], F.lit(END))), "")
        .alias("formatted"),
        F.transform("parts", runs).alias("mask"))


def read_chats(formatted: DataFrame) -> DataFrame:
    """(conv_id, turns, learned, formatted_chars) read back from (conv_id, formatted, mask).

    ``learned`` is all text under the loss mask, unescaped.
    """
    pieces = F.split("formatted", r"<\|im_end\|>\n")
    rows = formatted.select("conv_id", "mask", F.slice(pieces, 1, F.size("mask")).alias("pieces"),
                            F.length("formatted").cast("long").alias("formatted_chars"))

    def turn(piece: F.Column) -> F.Column:
        role = F.substring_index(piece, "\n", 1)
        return F.struct(F.url_decode(F.substr(role, F.lit(len(START) + 1))).alias("role"),
                        unescape(F.substr(piece, F.length(role) + 2)).alias("text"))

    def learned(piece: F.Column, run: F.Column) -> F.Column:
        return unescape(F.substr(piece, run["skip"] + 1, run["learn"]))

    return rows.select("conv_id", F.transform("pieces", turn).alias("turns"),
                       F.array_join(F.zip_with("pieces", "mask", learned), "").alias("learned"),
                       "formatted_chars")


def round_trip(records: DataFrame) -> DataFrame:
    """Per conversation, counts and digests of what is read back from its formatted text."""
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read_chats(format_chats(records)).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars")
