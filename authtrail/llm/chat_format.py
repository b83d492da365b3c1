"""Format conversations for training, with a loss flag on every piece of text.

A template says how a turn is written and which roles are trained on. Every control string of a
template starts with its ``mark``, and texts are escaped so that the mark cannot occur in them.
A conversation can therefore be read back exactly, whatever its texts contain.

The order of roles is checked by a finite-state machine: the template lists, for each state,
the roles that may follow. An unexpected role makes the conversation invalid but does not stop it
from being formatted.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are written. ``follows`` maps the last role ('' at the start) to the roles allowed next."""

    mark: str = "<"
    role_open: str = "<turn>"
    text_open: str = "<says>"
    close: str = "</turn>\n"
    trained: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})

    def __post_init__(self):
        controls = (self.role_open, self.text_open, self.close)
        if len(self.mark) != 1 or self.mark in "\\bm" or not all(c.startswith(self.mark) for c in controls):
            raise ValueError("every control string must start with the one-character mark, which may not be \\, b or m")
        if any(a != b and a.startswith(b) for a in controls for b in controls) or len(set(controls)) < 3:
            raise ValueError("no control string may begin another")

    def escape(self, text: Column) -> Column:
        """Backslash becomes \\b and the mark \\m, so neither occurs bare."""
        return F.replace(F.replace(text, F.lit("\\"), F.lit("\\b")), F.lit(self.mark), F.lit("\\m"))

    def unescape(self, text: Column) -> Column:
        return F.replace(F.replace(text, F.lit("\\m"), F.lit(self.mark)), F.lit("\\b"), F.lit("\\"))


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """(conv_id, segments, formatted, valid): segments are (text, loss) in order; formatted joins them.

    Turns are ordered by turn, then role, then text, nulls first; repeated rows are repeated turns. Null roles
    and texts are empty. A null conv_id is a conversation of its own. A conversation is one string
    in the output, so it must fit in one row.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def segments(t: Column) -> Column:
        head = F.concat(F.lit(template.role_open), template.escape(t["role"]), F.lit(template.text_open))
        return F.array(_segment(head, F.lit(False)),
                       _segment(template.escape(t["text"]), t["role"].isin(*template.trained)),
                       _segment(F.lit(template.close), F.lit(False)))

    written = ordered.select("conv_id", F.flatten(F.transform("turns", segments)).alias("segments"),
                             _valid_order(F.col("turns.role"), template).alias("valid"))
    return written.select("conv_id", "segments",
                          F.array_join(F.col("segments.text"), "").alias("formatted"), "valid")


def read_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The (role, text) turns of a formatted conversation."""
    def fields(piece: Column) -> Column:
        at = F.instr(piece, template.text_open)
        role = F.substring(piece, F.lit(len(template.role_open) + 1), at - len(template.role_open) - 1)
        text = F.substring(piece, at + len(template.text_open), F.length(piece))
        return F.struct(template.unescape(role).alias("role"), template.unescape(text).alias("text"))

    closing = "\\Q" + template.close + "\\E"
    pieces = F.split(formatted, closing)
    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), fields)


def trained_text(segments: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """All text under the loss mask, in order, unescaped."""
    return template.unescape(F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: s["text"]), ""))


def _segment(text: Column, loss: Column) -> Column:
    return F.struct(text.alias("text"), loss.alias("loss"))


def _valid_order(roles: Column, template: ChatTemplate) -> Column:
    """Run the machine over the roles; an unexpected role leads to a state that is never left."""
    table = F.create_map(*[x for state, allowed in template.follows.items()
                           for x in (F.lit(state), F.array(*map(F.lit, allowed)))])
    return F.aggregate(roles, F.lit("").cast("string"), lambda state, role: F.when(
        F.array_contains(F.coalesce(F.try_element_at(table, state), F.array().cast("array<string>")), role), role)).isNotNull()
