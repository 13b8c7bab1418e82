"""Chat formatting with Spark expressions only.

The turns of a conversation are collected as structs, sorted, and neighbouring
turns of one role merged under a single header.  A formatted conversation is

    <|turn|>ROLE<|text|>TEXT<|more|>TEXT<|turn|>ROLE<|text|>TEXT<|done|>

``<|more|>`` parts the texts of merged turns, so every turn can be read back.
Inside roles and texts a backslash is doubled and ``<|`` becomes ``<\\|``, so no
text can forge a control string.  The output keeps the conversation as segments
with a loss flag: training reads their concatenation, and the flags say which
characters count towards the loss (the texts of assistant turns).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, MORE, DONE = "<|turn|>", "<|text|>", "<|more|>", "<|done|>"


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("\\\\"), F.lit("\\"))


def format_chats(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One row per conversation: conv_id, segments (text, loss) and formatted.

    ``turns`` has conv_id, turn, role and text.  Turns are ordered by turn (null
    first), ties by role and text; repeated rows are turns of their own.  A null
    role or text counts as empty, a null conv_id as a conversation.  Other columns
    are ignored; an empty table gives no rows.  A conversation is one output row, so
    it has to fit in a task's memory.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    listed = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def opening(t: Column, i: Column) -> Column:
        same = (i > 0) & (F.get("turns", i - 1).getField("role") == t["role"])
        return F.when(same, F.lit(MORE)).otherwise(F.concat(F.lit(TURN), escape(t["role"]), F.lit(TEXT)))

    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    merged = F.flatten(
        F.transform(
            "turns",
            lambda t, i: F.array(
                segment(opening(t, i), F.lit(False)), segment(escape(t["text"]), t["role"] == learned_role)
            ),
        )
    )
    closed = F.concat(merged, F.array(segment(F.lit(DONE), F.lit(False))))
    return listed.select("conv_id", closed.alias("segments")).withColumn(
        "formatted", F.array_join(F.col("segments.text"), "")
    )


def read_chats(chats: DataFrame) -> DataFrame:
    """Read (conv_id, turns, learned) back from the output of :func:`format_chats`.

    ``turns`` is an array of (role, text) taken from the formatted string alone,
    ``learned`` all text under the loss flags.
    """
    plain = lambda marker: marker.replace("|", "\\|")
    body = F.substring(F.col("formatted"), F.lit(len(TURN) + 1), F.length("formatted") - len(TURN) - len(DONE))
    blocks = F.transform(F.split(body, plain(TURN)), lambda b: F.split(b, plain(TEXT)))
    turns = F.flatten(
        F.transform(
            blocks,
            lambda b: F.transform(
                F.split(b[1], plain(MORE)),
                lambda text: F.struct(unescape(b[0]).alias("role"), unescape(text).alias("text")),
            ),
        )
    )
    learned = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"]))
    return chats.select("*", turns.alias("turns"), F.array_join(learned, "").alias("learned"))


def describe_chats(turns: DataFrame) -> DataFrame:
    """Format every conversation, read it back and describe what was read by counts and digests."""
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read_chats(format_chats(turns)).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
