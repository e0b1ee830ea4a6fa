"""Chat logs folded into final messages and rendered for training.

A log is a table of events: ``conversation, message, seq, kind, role, text``. An
assistant's answer arrives as many small ``delta`` events; an ``edit`` replaces a
message by its text, and ``regenerate`` discards what a message held so far. The
final message is the text from its last edit or regeneration on.

A conversation is rendered as a series of turns, each between control strings.
Where a text holds a control string itself, or one that chat models commonly
use, a backslash after its first character makes it harmless; texts that already
hold such backslashes get one more, so unescaping gives back every text.

Everything here is made of Spark's own column functions.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
CONTROL = (TURN, TEXT, END, "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
RESTART_KINDS = ("edit", "regenerate")

_REST = "(?=" + "|".join(re.escape(c[1:]) for c in CONTROL) + ")"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*+){_REST}", "$1\\\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*+){_REST}", "$1$2")


def fold_events(events: DataFrame) -> DataFrame:
    """``conversation, message, seq, role, text`` of every message; ``seq`` is its first event's.

    Events follow their ``seq``, null first; of equal ones an edit or regeneration
    comes first, then texts in order. Any other kind, or none, adds its text. A
    null text is empty, and the role is the first one given, or empty. Null
    conversations and messages are values like others. Other columns are not read.
    """
    adds = ~F.coalesce(F.col("kind").isin(*RESTART_KINDS), F.lit(False))
    event = F.struct("seq", adds.alias("adds"), F.coalesce("text", F.lit("")).alias("text"), "role")
    logs = events.groupBy("conversation", "message").agg(F.sort_array(F.collect_list(event)).alias("log"))
    from_end = F.array_position(F.reverse(F.transform("log", lambda e: e["adds"])), False)
    start = F.when(from_end == 0, F.lit(1)).otherwise(F.size("log") - from_end + 1).cast("int")
    roles = F.filter(F.transform("log", lambda e: e["role"]), lambda r: r.isNotNull())
    return logs.select(
        "conversation",
        "message",
        F.col("log")[0]["seq"].alias("seq"),
        F.coalesce(F.get(roles, F.lit(0)), F.lit("")).alias("role"),
        F.array_join(F.transform(F.slice("log", start, F.size("log")), lambda e: e["text"]), "").alias("text"),
    )


def format_messages(messages: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """``conversation, formatted, loss`` from ``conversation, message, seq, role, text``.

    Turns follow ``seq``, null first, then ``message``. ``loss`` lists the stretches
    of ``formatted`` to learn from, the texts of ``learned_role``: their turn from
    0, start in characters from 0, and length.
    """
    role, text = escape(F.coalesce("role", F.lit(""))), escape(F.coalesce("text", F.lit("")))
    turns = messages.select(
        "conversation", "seq", "message", F.coalesce(F.col("role") == learned_role, F.lit(False)).alias("learned"),
        F.concat(F.lit(TURN), role, F.lit(TEXT)).alias("head"), text.alias("body"),
    ).withColumn("block", F.concat("head", "body", F.lit(END)))
    order = Window.partitionBy("conversation").orderBy("seq", "message")
    placed = turns.select(
        "conversation", "learned", "block", (F.row_number().over(order) - 1).alias("turn"), F.length("body").alias("length"),
        (F.sum(F.length("block").cast("long")).over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.length("body") - len(END)).alias("start"),
    )
    own = F.sort_array(F.collect_list(F.struct("turn", "block", "learned", "start", "length")))
    learned = F.filter("own", lambda t: t["learned"])
    return placed.groupBy("conversation").agg(own.alias("own")).select(
        "conversation",
        F.array_join(F.transform("own", lambda t: t["block"]), "").alias("formatted"),
        F.transform(learned, lambda t: F.struct(t["turn"].alias("turn"), t["start"].alias("start"), t["length"].alias("length"))).alias("loss"),
    )


def parse_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: ``array<struct<role, text>>``, as they were before escaping."""
    blocks = F.split(formatted, re.escape(END), -1)
    blocks = F.slice(blocks, F.lit(1), F.size(blocks) - 1)

    def turn(block: Column) -> Column:
        parts = F.split(F.substr(block, F.lit(len(TURN) + 1)), re.escape(TEXT), 2)
        return F.struct(unescape(parts[0]).alias("role"), unescape(parts[1]).alias("text"))

    return F.transform(blocks, turn)


def learned_text(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between.

    A stretch ends where its turn ends, so it is taken from the end of that turn;
    this costs no search through the conversation for each turn.
    """
    blocks = F.split(formatted, re.escape(END), -1)
    stretch = lambda s: unescape(F.substr(F.get(blocks, s["turn"]), F.length(F.get(blocks, s["turn"])) - s["length"] + 1, s["length"]))
    return F.array_join(F.transform(loss, stretch), "")
