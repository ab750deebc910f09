"""Turn conversations into training examples, one for each assistant reply.

An example holds the whole conversation up to its reply as context, and only
the reply's own text is under the loss.  Turns are written as::

    <|turn|>role<|text|>text<|end|>

A text or role that itself contains ``<|`` gets a backslash after the ``<``
(and one more if it has some already), so no text can forge a mark and every
text is restored exactly.

Turns after the last reply, and conversations without any, end in an example
that has nothing under the loss, so the output holds every turn.

Defined results: a null text or role is empty; turns are ordered by number, with
turns without one last, and equal numbers by role and text; repeated rows are
turns of their own; rows without a conversation id form one conversation; an
empty table gives no examples.  A conversation is one training text and is held
in one row, as its readers need it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def reply_examples(conversations: DataFrame, id_col: str = "conv_id", turn_col: str = "turn",
                   role_col: str = "role", text_col: str = "text",
                   trained_role: str = "assistant") -> DataFrame:
    """``id_col``, ``example`` (from 0), ``formatted``, and ``loss_start``, ``loss_length`` in characters."""
    empty = F.lit("")
    turn = F.struct(F.col(turn_col).isNull().alias("unnumbered"), F.col(turn_col).alias("turn"),
                    F.coalesce(role_col, empty).alias("role"),
                    F.coalesce(text_col, empty).alias("text"))
    turns = conversations.groupBy(F.col(id_col)).agg(
        F.array_sort(F.collect_list(turn)).alias("turns"))
    parts = turns.select(id_col, F.transform("turns", lambda t: F.struct(
        (t["role"] == trained_role).alias("trained"), escape(t["text"]).alias("text"),
        F.concat(F.lit(TURN), escape(t["role"]), F.lit(TEXT)).alias("head"))).alias("parts"))
    last = F.size("parts") - 1
    # One example for each reply, and one for what follows the last.
    ends = F.filter(F.sequence(F.lit(0), last),
                    lambda i: F.get("parts", i)["trained"] | (i == last))
    examples = parts.select(id_col, "parts", F.posexplode_outer(ends).alias("example", "end"))
    own = F.get("parts", F.col("end"))
    context = F.array_join(F.transform(
        F.slice("parts", 1, F.col("end")),
        lambda p: F.concat(p["head"], p["text"], F.lit(END))), "")
    framed = examples.select(id_col, "example", F.concat(context, own["head"]).alias("context"),
                             own["text"].alias("reply"), own["trained"].alias("trained"))
    return framed.select(
        id_col, "example", F.concat("context", "reply", F.lit(END)).alias("formatted"),
        F.char_length("context").alias("loss_start"),
        F.when(F.col("trained"), F.char_length("reply")).otherwise(0).alias("loss_length"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text: ``array<struct<role, text>>``."""
    pieces = F.slice(F.split(formatted, r"<\|turn\|>"), 2, F.greatest(
        F.lit(0), F.size(F.split(formatted, r"<\|turn\|>")) - 1))
    return F.transform(pieces, lambda p: F.struct(
        unescape(F.substring_index(p, TEXT, 1)).alias("role"),
        unescape(F.substring_index(F.substring_index(p, TEXT, -1), END, 1)).alias("text")))
