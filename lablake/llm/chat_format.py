"""Chat conversations as training text, with Spark expressions only.

A conversation's turns are collected and sorted; each run of turns with the
same role is merged into one block, here two runs of which one has two turns:

    <|user|>first question<|next|>second question<|end|><|assistant|>answer<|end|>

Marks inside roles and texts are broken by a backslash, which the reader takes
out again, so every conversation can be read back exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NEXT, END = "<|next|>", "<|end|>"
# Strings that common chat templates reserve are broken too, so that no
# tokenizer takes a quoted one for a mark: </s> <s> [INST] [/INST] <<SYS>>.
_BREAKS = [r"(<)(\\*)(\||/?s>|<SYS>>|</SYS>>)", r"(\[)(\\*)(/?INST\])", r"(\|)(\\*)(>)"]


def escaped(text: Column) -> Column:
    """`text` in which no mark stands; `unescaped` gives it back."""
    for pattern in _BREAKS:
        text = F.regexp_replace(text, pattern, r"$1\\$2$3")
    return text


def unescaped(text: Column) -> Column:
    for pattern in reversed(_BREAKS):
        text = F.regexp_replace(text, pattern.replace(r"(\\*)", r"\\(\\*)"), "$1$2$3")
    return text


def _role_mark(role: Column) -> Column:
    """The mark that opens a block; a role named like one of the other marks gets a backslash."""
    return F.concat(F.lit("<|"), F.regexp_replace(escaped(role), r"^(\\*(?:next|end))\z", r"\\$1"), F.lit("|>"))


def _marked_role(block: Column) -> Column:
    """The role in the mark that opens `block`."""
    return unescaped(F.regexp_replace(F.regexp_extract(block, r"(?s)^<\|(.*?)\|>", 1), r"^\\(\\*(?:next|end))\z", "$1"))


def format_conversations(turns: DataFrame, loss_roles: Sequence[str] = ("assistant",)) -> DataFrame:
    """One row per conv_id with `segments`, an array of (text, loss) whose texts make up the training text.

    `turns` has conv_id, turn, role and text; other columns are ignored.  Turns
    are ordered by turn, null first, and those with the same number by role and
    text, so repeated rows stay repeated turns.  Null roles and texts count as
    empty.  A null conv_id is a conversation of its own.  `loss` is true for the
    texts of `loss_roles` and false for all else, marks included.
    """
    rows = turns.select("conv_id", F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                                            F.coalesce("text", F.lit("")).alias("text")).alias("turn"))
    sorted_turns = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))

    def segments(turn: Column, i: Column) -> Column:
        role = turn["role"]
        opens = ~F.get("turns", i - 1)["role"].eqNullSafe(role)
        closes = ~F.get("turns", i + 1)["role"].eqNullSafe(role)
        mark = F.when(opens, _role_mark(role)).otherwise(NEXT)
        segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        return F.array(segment(mark, F.lit(False)), segment(escaped(turn["text"]), role.isin(*loss_roles)),
                       segment(F.when(closes, END).otherwise(""), F.lit(False)))

    return sorted_turns.select("conv_id", F.flatten(F.transform("turns", segments)).alias("segments"))


def training_text(segments: Column) -> Column:
    """The whole text of a conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def loss_text(segments: Column) -> Column:
    """All text under the loss mask as the turns had it, one after another."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")


def read_turns(text: Column) -> Column:
    """The turns, an array of (role, text), that a training text was made of."""
    def turns_of(block: Column) -> Column:
        role = _marked_role(block)
        texts = F.split(F.regexp_replace(block, r"(?s)^<\|.*?\|>", ""), r"<\|next\|>")
        return F.transform(texts, lambda t: F.struct(role.alias("role"), unescaped(t).alias("text")))

    blocks = F.split(text, r"<\|end\|>")
    return F.flatten(F.transform(F.slice(blocks, 1, F.size(blocks) - 1), turns_of))
