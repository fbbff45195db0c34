"""Chat formatting: conversations to one training text with a loss mask.

A message is a list of typed parts.  Text parts are written out; image, audio and
document parts become placeholders in their order, and their references are
listed with the number of tokens that each placeholder expands to.  Every turn
stands between marks.  Control strings inside texts are escaped, so that only the
template's own marks count, and :func:`plain` restores them exactly.  Text parts that
follow each other are one text, so no control string can hide between them.  Parts of
an unknown kind are written as ``<|attachment|>``.

The result keeps the pieces of a conversation in order, each with a flag that
says whether it is learned: the texts of assistants are, marks and all else are
not.  Joined, the pieces are the formatted text.

Turns are ordered by number, then role, then content, so repeated numbers have a
fixed order.  A null text is empty, a null role is an empty one, and null parts
are skipped.  Rows without a conversation id form one conversation.  Other
columns are not read.

All of it is Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, BODY, END = "<|turn|>", "<|says|>", "<|end|>"
LEARNED_ROLE = "assistant"

#: Units (pixels, milliseconds, pages) that one token of an attachment stands for.
UNITS_PER_TOKEN = {"image": 784.0, "audio": 40.0, "document": 1 / 256}

PART = "struct<kind: string, text: string, ref: string, units: long>"

#: What follows the first sign of a control string, of this template or of another common one.
_CONTROL = r"(?=\||/?s>|<SYS>|</SYS>|/?INST\]|/?TOOL_CALLS\]|eos>|bos>|pad>|unk>)"


def escaped(text: Column) -> Column:
    """The text with one more backslash after the first sign of each control string."""
    return F.regexp_replace(text, rf"([<\[]\\*){_CONTROL}", r"$1\\")


def plain(text: Column) -> Column:
    """The text that :func:`escaped` was given."""
    return F.regexp_replace(text, rf"([<\[]\\*)\\{_CONTROL}", "$1")


def text_part(text: Column) -> Column:
    """A message that has only a text."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), F.lit(None).cast("string").alias("ref"),
                            F.lit(None).cast("long").alias("units")))


def _body(parts: Column) -> Column:
    """The parts written out in order; a text is escaped when the next placeholder or the end closes it."""
    placeholder = lambda part: F.concat(F.lit("<|"), F.when(part["kind"].isin(*UNITS_PER_TOKEN), part["kind"]).otherwise("attachment"), F.lit("|>"))
    start = F.struct(F.lit("").alias("done"), F.lit("").alias("text"))
    add = lambda body, part: F.when(part["kind"].eqNullSafe("text"), F.struct(
        body["done"].alias("done"), F.concat(body["text"], F.coalesce(part["text"], F.lit(""))).alias("text"))).otherwise(F.struct(
            F.concat(body["done"], escaped(body["text"]), placeholder(part)).alias("done"), F.lit("").alias("text")))
    return F.aggregate(parts, start, add, lambda body: F.concat(body["done"], escaped(body["text"])))


def _tokens(part: Column) -> Column:
    per = F.create_map(*[F.lit(x) for pair in UNITS_PER_TOKEN.items() for x in pair])
    return F.greatest(F.lit(1), F.ceil(part["units"] / F.try_element_at(per, part["kind"]))).cast("long")


def format_conversations(messages: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         parts_col: str = "parts") -> DataFrame:
    """One row for each conversation: its id, ``formatted``, ``pieces`` (text, learned)
    and ``attachments`` (turn, kind, ref, tokens), all in order.

    ``parts_col`` holds arrays of ``PART``.
    """
    parts = F.filter(F.coalesce(F.col(parts_col), F.array().cast(f"array<{PART}>")), lambda part: part.isNotNull())
    turns = messages.select(
        F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"), F.coalesce(F.col(role_col), F.lit("")).alias("role"),
        _body(parts).alias("body"),
        F.transform(F.filter(parts, lambda part: ~part["kind"].eqNullSafe("text")),
                    lambda part: F.struct(part["kind"].alias("kind"), part["ref"].alias("ref"), _tokens(part).alias("tokens"))).alias("attached"))
    whole = turns.groupBy("conv").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "body", "attached"))).alias("turns"))
    piece = lambda text, learned: F.struct(text.alias("text"), learned.alias("learned"))
    pieces = F.flatten(F.transform("turns", lambda turn: F.array(
        piece(F.concat(F.lit(TURN), escaped(turn["role"]), F.lit(BODY)), F.lit(False)),
        piece(turn["body"], turn["role"] == LEARNED_ROLE),
        piece(F.lit(END), F.lit(False)))))
    attachments = F.flatten(F.transform("turns", lambda turn: F.transform(turn["attached"], lambda x: F.struct(
        turn["turn"].alias("turn"), x["kind"].alias("kind"), x["ref"].alias("ref"), x["tokens"].alias("tokens")))))
    return (whole.select("conv", pieces.alias("pieces"), attachments.alias("attachments"))
            .select(F.col("conv").alias(conv_col), F.array_join("pieces.text", "").alias("formatted"), "pieces", "attachments"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text, (role, text), with control strings restored."""
    turns = F.filter(F.split(F.replace(formatted, F.lit(TURN), F.lit("")), r"<\|end\|>"), lambda turn: turn != "")
    return F.transform(F.transform(turns, lambda turn: F.split(turn, r"<\|says\|>")), lambda halves: F.struct(
        plain(halves[0]).alias("role"), plain(halves[1]).alias("text")))
