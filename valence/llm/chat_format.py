"""Turn chat conversations into training text with a loss mask, using column expressions only.

A declarative template names the control strings, the roles that are trained on
and the allowed order of roles. A finite-state machine over the roles checks
that order. Every turn becomes three segments: a header with the role, the
text, and a closing mark. Only the text of trained roles carries loss.

Control strings inside a turn are broken up by an escape character after their
first character, and escape characters are doubled. So a control string in the
output always belongs to the template, and the original text can be read back.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "start", "end"


@dataclass(frozen=True)
class ChatTemplate:
    """A turn reads ``opening`` role ``heading_end`` text ``closing``; control strings have two characters or more."""

    opening: str = "[INST]"
    heading_end: str = "[/INST]"
    closing: str = "</s>"
    trained: tuple[str, ...] = ("assistant",)
    steps: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        START: ("system", "user"), "system": ("user",), "user": ("assistant", END), "assistant": ("user", END)})

    @property
    def controls(self) -> tuple[str, ...]:
        return self.opening, self.heading_end, self.closing


def escape_controls(text: Column, template: ChatTemplate) -> Column:
    """Break up control strings with a backslash and double every backslash."""
    firsts = "|".join(f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in template.controls)
    return F.regexp_replace(text, rf"\\|{firsts}", r"$0\\")


def unescape_controls(text: Column) -> Column:
    """The text that ``escape_controls`` was given."""
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def roles_in_order(roles: Column, template: ChatTemplate) -> Column:
    """Whether the machine accepts the roles: every step is allowed, from its start to its end."""
    allowed = F.array(*(F.lit(f"{state}>{role}") for state, following in template.steps.items() for role in following))
    last = F.aggregate(
        F.concat(roles, F.array(F.lit(END))), F.lit(START),
        lambda state, role: F.when(F.array_contains(allowed, F.concat(state, F.lit(">"), role)), role).otherwise(F.lit("")))
    return last == END


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate(), conversation_column: str = "conv_id",
                         turn_column: str = "turn", role_column: str = "role", text_column: str = "text") -> DataFrame:
    """One row per conversation: its segments (text, loss), their text end to end, and whether its roles are in order.

    Turns are ordered by turn number, then role and text, so the result does not
    depend on the order of rows; rows without a number come first and repeated
    rows stay. A null role or text is empty. Conversations whose roles are out
    of order are formatted too and marked by ``valid``.
    """
    empty = F.lit("")
    turn = F.struct(turns[turn_column].alias("turn"), F.coalesce(turns[role_column], empty).alias("role"),
                    F.coalesce(turns[text_column], empty).alias("text"))
    rows = turns.select(turns[conversation_column].alias("conversation"), turn.alias("turn"))
    whole = rows.groupBy("conversation").agg(F.sort_array(F.collect_list("turn")).alias("turns"))

    def segments(t: Column) -> Column:
        heading = F.concat(F.lit(template.opening), escape_controls(t["role"], template), F.lit(template.heading_end))
        return F.array(
            F.struct(heading.alias("text"), F.lit(False).alias("loss")),
            F.struct(escape_controls(t["text"], template).alias("text"), t["role"].isin(*template.trained).alias("loss")),
            F.struct(F.lit(template.closing).alias("text"), F.lit(False).alias("loss")))

    cut = whole.select("conversation", roles_in_order(F.col("turns.role"), template).alias("valid"),
                       F.flatten(F.transform("turns", segments)).alias("segments"))
    return cut.select(F.col("conversation").alias(conversation_column), "valid", "segments",
                      F.array_join("segments.text", "").alias("formatted"))


def read_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The (role, text) pairs that a formatted conversation was made from."""
    parts = F.split(formatted, re.escape(template.closing))

    def turn(part: Column) -> Column:
        heading = F.substring_index(part, template.heading_end, 1)
        role = F.substring(heading, F.lit(len(template.opening) + 1), F.length(heading))
        text = F.substring(part, F.length(heading) + len(template.heading_end) + 1, F.length(part))
        return F.struct(unescape_controls(role).alias("role"), unescape_controls(text).alias("text"))

    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), turn)


def loss_text(segments: Column) -> Column:
    """All text under the loss mask, as it was before escaping."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape_controls(s["text"])), "")
