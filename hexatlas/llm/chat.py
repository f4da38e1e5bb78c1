"""Turn chat data of different layouts into one training format.

A layout is known by its nested field paths.  Their hash selects a declared
mapping to turns (conv_id, turn, role, text); other columns don't matter.  Turns
are then written in a template with control strings, of which texts keep none:
``<|`` in a text gets one more bar, which reading takes away again.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

START, END, LINE = "<|im_start|>", "<|im_end|>\n", "<|nl|>"


def field_paths(kind: DataType, prefix: str = "") -> set[str]:
    """Paths of all fields without fields of their own; arrays add nothing."""
    if isinstance(kind, ArrayType):
        return field_paths(kind.elementType, prefix)
    if isinstance(kind, StructType):
        return {p for f in kind.fields for p in field_paths(f.dataType, f"{prefix}.{f.name}" if prefix else f.name)}
    return {prefix}


def fingerprint(paths: set[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


#: Field paths of each layout, and its turns: a list's role and text fields, or the roles of single fields.
LAYOUTS = [
    ({"turn", "role", "text"}, None),
    ({"messages.role", "messages.content"}, ("messages", "role", "content")),
    ({"conversations.from", "conversations.value"}, ("conversations", "from", "value")),
    ({"instruction", "input", "output"}, {"system": "instruction", "user": "input", "assistant": "output"}),
    ({"instruction", "output"}, {"user": "instruction", "assistant": "output"}),
    ({"prompt", "response"}, {"user": "prompt", "assistant": "response"}),
    ({"prompt", "completion"}, {"user": "prompt", "assistant": "completion"}),
    ({"question", "answer"}, {"user": "question", "assistant": "answer"}),
]
MAPPINGS = {fingerprint(paths): (paths, mapping) for paths, mapping in LAYOUTS}
#: Role names that mean the same.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant"}


def _filled(mapping: dict | tuple | None) -> Column:
    """How many of a layout's columns a row fills."""
    columns = ("turn", "role", "text") if mapping is None else mapping.values() if isinstance(mapping, dict) else mapping[:1]
    return sum((F.col(c).isNotNull().cast("int") for c in columns), F.lit(0))


def _turns(mapping: dict | tuple | None) -> Column:
    """A row's turns in one layout: ``array<struct<turn, role, text>>``."""
    def turn(number: Column, role: Column, text: Column) -> Column:
        return F.struct(number.cast("long").alias("turn"), role.cast("string").alias("role"), text.cast("string").alias("text"))

    if mapping is None:
        return F.array(turn(F.col("turn"), F.col("role"), F.col("text")))
    if isinstance(mapping, dict):
        return F.array(*(turn(F.lit(k), F.lit(role), F.col(field)) for k, (role, field) in enumerate(mapping.items())))
    name, role, text = mapping
    same = F.create_map(*(F.lit(x) for pair in ROLES.items() for x in pair))
    return F.transform(name, lambda m, k: turn(k, F.coalesce(same[m[role]], m[role]), m[text]))


def _layouts(df: DataFrame) -> list[dict | tuple | None]:
    """The layouts whose fields the table has, those with most fields first."""
    there = field_paths(df.schema)
    fits = [x for print_, x in MAPPINGS.items() if fingerprint(there & x[0]) == print_]
    if not fits:
        raise ValueError(f"no known chat layout in {sorted(there)}")
    return [mapping for _, mapping in sorted(fits, key=lambda x: -len(x[0]))]


def to_turns(df: DataFrame, key: str = "conv_id") -> DataFrame:
    """Turns of a table whose rows are in any of the known layouts.

    ``key`` names a conversation.  Where a table has the fields of several layouts,
    each row follows the one of which it fills most columns, of equal ones that with
    most fields.  Rows that fill none have no turns; :func:`without_turns` lists
    them.  Fails if the table has the fields of no layout.
    """
    layouts = _layouts(df)
    if layouts == [None]:
        return df.select(F.col(key).alias("conv_id"), F.col("turn").cast("long").alias("turn"), "role", "text")
    most = F.greatest(*(_filled(x) for x in layouts), F.lit(0))
    turns = F.when(most == 0, None)
    for mapping in layouts:
        turns = turns.when(_filled(mapping) == most, _turns(mapping))
    return df.select(F.col(key).alias("conv_id"), F.inline(turns))


def without_turns(df: DataFrame) -> DataFrame:
    """The rows of which :func:`to_turns` makes nothing: they fill no layout, or only an empty list."""
    layouts = _layouts(df)
    if layouts == [None]:
        return df.where("false")
    spoken = [F.size(x[0]) > 0 if isinstance(x, tuple) else _filled(x) > 0 for x in layouts]
    return df.where(~F.greatest(*(F.coalesce(x, F.lit(False)) for x in spoken), F.lit(False)))


def escape(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\|+)", r"<|$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\|(\|+)", r"<$1")


def format_chats(turns: DataFrame, learn: str = "assistant") -> DataFrame:
    """conv_id, formatted and loss_spans of every conversation.

    ``loss_spans`` lists from where to where (in characters of ``formatted``) the
    texts of role ``learn`` stand.  Null roles and texts count as empty; turns with
    the same number follow by role, then text.  A conversation becomes one string,
    so its turns meet in one task, whatever their number.
    """
    role = F.replace(escape(F.col("role")), F.lit("\n"), F.lit(LINE))
    rows = turns.select("conv_id", "turn", "role", "text", F.concat(F.lit(START), role, F.lit("\n")).alias("head"), escape(F.col("text")).alias("body"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = rows.select(
        "*", F.row_number().over(order).alias("n"),
        F.sum(F.length("head") + F.length("body") + len(END)).over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("stop"),
    )
    stop = F.col("stop") - len(END)
    span = F.when(F.col("role") == learn, F.struct((stop - F.length("body")).alias("start"), stop.alias("end")))
    piece = F.struct("n", F.concat("head", "body", F.lit(END)).alias("piece"), span.alias("span"))
    chats = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(piece)).alias("pieces"))
    return chats.select("conv_id", F.array_join("pieces.piece", "").alias("formatted"), F.filter("pieces.span", lambda s: s.isNotNull()).alias("loss_spans"))


def read_chats(chats: DataFrame) -> DataFrame:
    """The turns (role, text) and the texts to learn, from formatted chats."""
    pieces = F.split("formatted", r"<\|im_end\|>\n")
    pieces = F.slice(pieces, 1, F.size(pieces) - 1)

    def turn(piece: Column) -> Column:
        head = F.substring_index(piece, "\n", 1)
        role = unescape(F.replace(F.substring(head, len(START) + 1, 1 << 30), F.lit(LINE), F.lit("\n")))
        return F.struct(role.alias("role"), unescape(F.substr(piece, F.length(head) + 2)).alias("text"))

    learnt = F.transform("loss_spans", lambda s: unescape(F.substr("formatted", (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int"))))
    return chats.select("conv_id", "formatted", F.transform(pieces, turn).alias("turns"), learnt.alias("learnt"))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations of any known layout and sum up what the result holds."""
    read = read_chats(format_chats(to_turns(conversations)))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learnt = F.array_join("learnt", "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
        F.length(learnt).cast("long").alias("loss_chars"), F.sha2(learnt, 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"),
    )
