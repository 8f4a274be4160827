"""Conversations as training text, from a declarative template.

A finite-state machine over the roles checks the order of turns.  Each turn
becomes text segments, every one with a flag that says whether the model is
trained on it.  Control strings inside a role or text are broken by a
backslash after their first character (backslashes themselves are doubled),
so no text can forge a turn, and reading back gives the exact original.

A missing role or text counts as empty, a missing conversation id is an id of
its own, and turns with the same number follow each other by role and text.
Conversations in a wrong order are formatted like any other and marked.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Control strings around a turn, the roles trained on, the roles that may
    follow each role (``start`` comes before the first), and those that may
    come last."""

    open: str = "<|turn|>"
    says: str = "<|says|>"
    close: str = "<|end|>"
    trained: tuple[str, ...] = ("assistant",)
    order: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    last: tuple[str, ...] = ("assistant",)

    def controls(self) -> str:
        return "|".join(re.escape(mark) for mark in (self.open, self.says, self.close))


def escape(text: Column, template: ChatTemplate) -> Column:
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")),
                            F.lit(f"(?=(?:{template.controls()}))(.)"), F.lit("$1\\\\"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, F.lit(r"\\(\\?)"), F.lit("$1"))


def _ordered(turns: Column, template: ChatTemplate) -> Column:
    """Whether the machine gets through all roles without a forbidden step and
    stops at a role that may come last."""
    steps = F.array(*(F.lit(f"{state}>{role}") for state, roles in template.order.items() for role in roles))
    return F.coalesce(F.aggregate(turns, F.lit("start"), lambda state, turn: F.when(
        F.array_contains(steps, F.concat(state, F.lit(">"), turn.role)), turn.role),
        lambda state: state.isin(*template.last)), F.lit(False))


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate(), conv_id: str = "conv_id",
                         turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: ``conv_id``, ``segments`` (an array of text
    and loss flag whose texts joined are the formatted conversation) and
    ``in_order``."""
    rows = turns.select(F.col(f"`{conv_id}`").alias("conv_id"), F.struct(
        F.col(f"`{turn}`").alias("turn"), F.coalesce(F.col(f"`{role}`"), F.lit("")).alias("role"),
        F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text")).alias("said"))
    grouped = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("turns"))

    def segment(content: Column, loss: Column | bool) -> Column:
        return F.struct(content.alias("text"), (loss if isinstance(loss, Column) else F.lit(loss)).alias("loss"))

    def segments(said: Column) -> Column:
        opening = F.concat(F.lit(template.open), escape(said.role, template), F.lit(template.says))
        return F.array(segment(opening, False),
                       segment(escape(said.text, template), said.role.isin(*template.trained)),
                       segment(F.lit(template.close), False))

    return grouped.select("conv_id", F.flatten(F.transform("turns", segments)).alias("segments"),
                          _ordered(F.col("turns"), template).alias("in_order"))


def read_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns (role and text) of a formatted conversation."""
    def turn(part: Column) -> Column:
        halves = F.split(part, re.escape(template.says))
        return F.struct(unescape(halves[0]).alias("role"),
                        unescape(F.split(halves[1], re.escape(template.close))[0]).alias("text"))

    parts = F.split(formatted, re.escape(template.open))
    return F.transform(F.slice(parts, 2, F.size(parts)), turn)


def conversation_digests(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Formats all conversations and describes each as read back from the
    result: its number of turns, a digest of roles and texts, length and
    digest of the text trained on, and the formatted length."""
    joined = F.array_join(F.transform("segments", lambda part: part.text), "")
    trained = F.array_join(F.transform(F.filter("segments", lambda part: part.loss),
                                       lambda part: unescape(part.text)), "")
    read = (format_conversations(turns, template)
            .select("conv_id", joined.alias("formatted"), trained.alias("trained"), "in_order")
            .withColumn("turns", read_turns(F.col("formatted"), template)))
    said = F.array_join(F.transform("turns", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
                       F.length("trained").cast("long").alias("loss_chars"),
                       F.sha2(F.col("trained").cast("binary"), 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"), "in_order")
