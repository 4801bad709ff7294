"""Format conversations for instruction tuning, with a mask of the text that the loss counts.

A template says how each role's turns are marked, whether their text is learned, and which turn may
follow which. Marks that occur inside a text are broken with a backslash, so a text cannot end its
own turn, and reading the result back gives the very texts. Everything is a column expression.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Turn:
    """What stands before and after a role's text, and whether the text is learned."""

    opening: str
    closing: str
    loss: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """``steps`` are the transitions of the machine that checks turn order: (state, role) to state.

    Turns of roles not listed in ``turns`` are written as ``other``, with their role after its
    opening and ``name_end`` between role and text. No mark may overlap with another one.
    """

    turns: dict[str, Turn]
    steps: dict[tuple[str, str], str]
    start: str
    accepted: frozenset[str]
    other: Turn = Turn("[TURN]", "[/TURN]")
    name_end: str = "[TEXT]"

    def marks(self) -> list[str]:
        parts = [m.strip() for t in (*self.turns.values(), self.other) for m in (t.opening, t.closing)]
        marks = list(dict.fromkeys(m for m in (*parts, self.name_end) if m))
        for a in marks:
            for b in marks:
                if a != b and (a in b or any(a.endswith(b[:n]) for n in range(1, len(b)))) or "\\" in a:
                    raise ValueError(f"the marks {a} and {b} overlap or hold a backslash")
        return marks


INSTRUCT = ChatTemplate(
    turns={
        "system": Turn("[SYS] ", " [/SYS]"),
        "user": Turn("[INST] ", " [/INST]"),
        "assistant": Turn(" ", "</s>", loss=True),
    },
    steps={
        ("start", "system"): "briefed",
        ("start", "user"): "asked",
        ("briefed", "user"): "asked",
        ("asked", "assistant"): "answered",
        ("answered", "user"): "asked",
    },
    start="start",
    accepted=frozenset({"answered"}),
)


def escape(text: Column, template: ChatTemplate) -> Column:
    """Put one more backslash into every mark in a text, broken or not."""
    marks = "|".join(rf"{re.escape(m[0])}(?=\\*{re.escape(m[1:])})" for m in template.marks())
    return F.regexp_replace(text, f"({marks})", r"$1\\")


def unescape(text: Column, template: ChatTemplate) -> Column:
    """Take one backslash out of every broken mark."""
    marks = "|".join(rf"{re.escape(m[0])}(?=\\+{re.escape(m[1:])})" for m in template.marks())
    return F.regexp_replace(text, rf"({marks})\\", "$1")


def format_chats(df: DataFrame, template: ChatTemplate = INSTRUCT) -> DataFrame:
    """One row per conversation: ``conv_id``, ``valid``, ``segments`` (text, loss) and ``formatted``.

    ``formatted`` joins the segments' texts. Takes ``conv_id, turn, role, text``; other columns are
    left out. Turns follow ``turn``, equal ones role and text; nulls come first and stand for an
    empty role or text; repeated rows are turns of their own. A conversation whose turns break the
    template's order is formatted all the same, with ``valid`` false.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text"))
    turns = F.sort_array(F.collect_list(F.struct("turn", role, text))).alias("turns")
    chats = df.groupBy("conv_id").agg(turns)

    steps = F.create_map(*(F.lit(x) for (state, name), to in template.steps.items() for x in (f"{state} {name}", to)))
    state = F.aggregate("turns", F.lit(template.start), lambda s, t: F.coalesce(steps[F.concat_ws(" ", s, t["role"])], F.lit("broken")))

    def segments(turn: Column) -> Column:
        def form(opening: Column, kind: Turn) -> Column:
            parts = ((opening, False), (escape(turn["text"], template), kind.loss), (F.lit(kind.closing), False))
            return F.array(*(F.struct(part.alias("text"), F.lit(loss).alias("loss")) for part, loss in parts))

        name = F.concat(F.lit(template.other.opening), escape(turn["role"], template), F.lit(template.name_end))
        shaped = form(name, template.other)
        for role_name, kind in template.turns.items():
            shaped = F.when(turn["role"] == role_name, form(F.lit(kind.opening), kind)).otherwise(shaped)
        return shaped

    formed = chats.select("conv_id", state.isin(*template.accepted).alias("valid"), F.flatten(F.transform("turns", segments)).alias("segments"))
    return formed.withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))


def read_turns(formatted: Column, template: ChatTemplate = INSTRUCT) -> Column:
    """The turns of a formatted conversation: an array of ``role``, ``text``."""
    kinds = {**template.turns, None: template.other}
    ends = "|".join(re.escape(kind.closing) for kind in kinds.values())
    pieces = F.filter(F.split(formatted, f"(?<={ends})"), lambda piece: piece != "")

    def turn(piece: Column) -> Column:
        def between(opening: Column | str, closing: str) -> Column:
            first = F.length(opening) if isinstance(opening, Column) else F.lit(len(opening))
            return unescape(F.substring(piece, first + 1, F.length(piece) - first - len(closing)), template)

        name = F.substring_index(piece, template.name_end, 1)
        other_role = unescape(F.substring(name, F.lit(len(template.other.opening) + 1), F.length(name)), template)
        read = F.struct(other_role.alias("role"), between(F.concat(name, F.lit(template.name_end)), template.other.closing).alias("text"))
        for role, kind in template.turns.items():
            own = F.struct(F.lit(role).alias("role"), between(kind.opening, kind.closing).alias("text"))
            read = F.when(F.endswith(piece, F.lit(kind.closing)), own).otherwise(read)
        return read

    return F.transform(pieces, turn)


def chat_digests(conversations: DataFrame, template: ChatTemplate = INSTRUCT) -> DataFrame:
    """Format conversations, read them back and return digests of the turns and of the learned text."""
    chats = format_chats(conversations, template)
    turns = read_turns(F.col("formatted"), template)
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"], template)), "")
    read = chats.select("conv_id", "valid", "formatted", turns.alias("turns"), learned.alias("learned"))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "valid",
    )
