"""Render conversations for training and prove that the rendering can be read back.

The template: a user turn is ``[INST] text [/INST]``, an assistant turn is
``text</s>``, and any other turn is ``<<SYS:role>>text<</SYS>>`` with the role
URL-encoded.  Every conversation is first rendered as it is and parsed again.
If the parsed turns differ from the source, because a text holds control
strings, it is rendered anew with those strings escaped: one backslash after
their opening brackets, which the parser takes away again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A control string, with any number of backslashes after its opening brackets.
CONTROL = r"(\[|<<?)(\\*)(/?INST\]|/?SYS:|/SYS>|/s>)"
ESCAPED = r"(\[|<<?)\\(\\*)(/?INST\]|/?SYS:|/SYS>|/s>)"
#: One rendered turn; the first alternative that fits is the one that was written.
TURN = r"(?s)\[INST\] .*? \[/INST\]|<<SYS:[^>]*>>.*?<</SYS>>|.*?</s>"


def escape(text: Column) -> Column:
    """Add a backslash inside every control string; undone by ``unescape``."""
    return F.regexp_replace(text, CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Take one backslash out of every escaped control string."""
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def _render(turn: Column, text: Column) -> Column:
    return (
        F.when(turn["role"] == "user", F.concat(F.lit("[INST] "), text, F.lit(" [/INST]")))
        .when(turn["role"] == "assistant", F.concat(text, F.lit("</s>")))
        .otherwise(F.concat(F.lit("<<SYS:"), F.url_encode(turn["role"]), F.lit(">>"), text, F.lit("<</SYS>>")))
    )


def _parse(formatted: Column) -> Column:
    """The turns of a rendered conversation as an array of (role, text)."""

    def turn(part: Column) -> Column:
        user = part.startswith("[INST] ") & part.endswith(" [/INST]")
        other = part.startswith("<<SYS:") & part.endswith("<</SYS>>")
        inner = lambda start, end: F.substring(part, start, F.length(part) - F.lit(end))
        opened = F.instr(part, ">>")
        return F.struct(
            F.when(user, F.lit("user"))
            .when(other, F.try_url_decode(F.substring(part, F.lit(7), opened - F.lit(7))))
            .otherwise(F.lit("assistant"))
            .alias("role"),
            unescape(
                F.when(user, inner(F.lit(8), 15))
                .when(other, F.substring(part, opened + F.lit(2), F.length(part) - opened - F.lit(9)))
                .otherwise(inner(F.lit(1), 4))
            ).alias("text"),
        )

    return F.transform(F.regexp_extract_all(formatted, F.lit(TURN), F.lit(0)), turn)


def format_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, formatted, escaped, turns) from rows of (conv_id, turn, role, text).

    ``formatted`` is the rendered conversation, ``escaped`` tells whether its
    control strings had to be escaped, and ``turns`` is what the parser reads
    back.  Turns are ordered by number, then role and text, so that repeated
    numbers give a defined order; repeated rows stay repeated.  A missing text
    or role counts as empty, and rows without a conv_id form one conversation.
    """
    rows = turns.select(
        "conv_id",
        F.struct(
            "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
        ).alias("row"),
    )
    source = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("row")).alias("source"))
    plain = F.array_join(F.transform("source", lambda t: _render(t, t["text"])), "")
    safe = F.array_join(F.transform("source", lambda t: _render(t, escape(t["text"]))), "")
    pairs = F.transform("source", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return (
        source.withColumn("plain", plain)
        .withColumn("escaped", _parse(F.col("plain")) != pairs)
        .select("conv_id", F.when(F.col("escaped"), safe).otherwise(F.col("plain")).alias("formatted"), "escaped")
        .withColumn("turns", _parse(F.col("formatted")))
    )


def format_digests(turns: DataFrame) -> DataFrame:
    """Per conversation what was read back from its rendering: sizes and digests.

    The loss mask covers the assistant's texts, without marks and escapes.
    """
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join(F.transform(F.filter("turns", lambda t: t["role"] == "assistant"), lambda t: t["text"]), "")
    return (
        format_conversations(turns)
        .withColumn("loss", loss)
        .select(
            "conv_id",
            F.size("turns").cast("long").alias("n_turns"),
            F.sha2(whole, 256).alias("turns_sha256"),
            F.length("loss").cast("long").alias("loss_chars"),
            F.sha2("loss", 256).alias("loss_sha256"),
            F.length("formatted").cast("long").alias("formatted_chars"),
            "escaped",
        )
    )
