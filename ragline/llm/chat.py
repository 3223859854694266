"""Conversations as one training text each, with the parts that count for the loss marked.

Adjacent turns of one role share a turn block, in which each text keeps its own mark, so
the turns can be read back. Everything is a Spark expression, and its work is linear in
the length of a conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
# Control strings of this template and of other common ones, after their first character.
_CONTROL = r"([<\[])(\\*)(\||/?s>|/?INST\])"
_ESCAPED = r"([<\[])\\(\\*)(\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    """Put a backslash into each control string, and one more into those that have some."""
    return F.regexp_replace(text, _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def format_chats(turns: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """One row per ``conv_id``: ``formatted``, and ``segments``, its parts in order with a flag ``loss``.

    Turns are ordered by ``turn``, then role and text; null turns come first. A null
    role or text is empty. Rows with a null ``conv_id`` form one conversation.
    """
    rows = turns.select(
        "conv_id",
        F.struct(
            "turn",
            escape(F.coalesce("role", F.lit(""))).alias("role"),
            escape(F.coalesce("text", F.lit(""))).alias("text"),
        ).alias("t"),
    )
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    new_role = F.filter(
        F.sequence(F.lit(0), F.size("turns") - 1),
        lambda i: (i == 0) | (F.get("turns", i)["role"] != F.get("turns", i - 1)["role"]),
    )
    runs = whole.select("conv_id", "turns", F.size("turns").alias("n"), new_role.alias("starts"))
    merged = runs.select("conv_id", F.transform(
        "starts",
        lambda s, k: F.slice("turns", s + 1, F.coalesce(F.get("starts", k + 1), F.col("n")) - s),
    ).alias("merged"))

    def part(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    no = F.lit(False)
    segments = F.flatten(F.transform("merged", lambda run: F.concat(
        F.array(part(F.concat(F.lit(TURN), run[0]["role"]), no)),
        F.flatten(F.transform(run, lambda t: F.array(
            part(F.lit(TEXT), no), part(t["text"], t["role"] == loss_role),
        ))),
        F.array(part(F.lit(END), no)),
    )))
    return merged.select("conv_id", segments.alias("segments")).select(
        "conv_id", F.array_join("segments.text", "").alias("formatted"), "segments",
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, in order: an array of ``role`` and ``text``."""
    blocks = F.split(F.replace(formatted, F.lit(END), F.lit("")), r"<\|turn\|>")
    parts = F.transform(F.slice(blocks, 2, F.size(blocks)), lambda b: F.split(b, r"<\|text\|>"))
    return F.flatten(F.transform(parts, lambda p: F.transform(
        F.slice(p, 2, F.size(p)),
        lambda text: F.struct(unescape(p[0]).alias("role"), unescape(text).alias("text")),
    )))


def chat_digest(turns: DataFrame) -> DataFrame:
    """Format conversations and state what the formatted text and its loss marks hold.

    Per ``conv_id``: ``n_turns``; ``turns_sha256`` of role, newline, text, newline of each
    turn; ``loss_chars`` and ``loss_sha256`` of all text that counts for the loss, joined
    without anything between; ``formatted_chars``.
    """
    chats = format_chats(turns)
    learned = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"]))
    read = chats.select(
        "conv_id", F.length("formatted").cast("long").alias("formatted_chars"),
        read_turns(F.col("formatted")).alias("turns"), F.array_join(learned, "").alias("learned"),
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )
