"""Chat formatting that reads back exactly.

A conversation becomes text by this grammar::

    conversation = turn*
    turn         = "<s>" role newline text "</s>"

A text may itself hold these marks.  So each rendered turn is parsed again and
compared with its source; if they differ, its control strings are escaped with
a backslash after the "<".  A control string that already has backslashes there
gets one more, so that one pass makes every turn identical.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<s>", "</s>"
# What may follow "<" in a control string; <br> stands for a line break in a role.
NAMES = "(/?s>|br>)"


def escape(text: Column) -> Column:
    """Put a backslash into every control string, so that none is left."""
    return F.regexp_replace(text, rf"<(\\*){NAMES}", r"<\\$1$2")


def unescape(text: Column) -> Column:
    """Take one backslash out of every escaped control string."""
    return F.regexp_replace(text, rf"<\\(\\*){NAMES}", r"<$1$2")


def render_turn(role: Column, text: Column) -> Column:
    """One turn by the grammar, with the text as it is given."""
    return F.concat(F.lit(OPEN), F.replace(escape(role), F.lit("\n"), F.lit("<br>")), F.lit("\n"),
                    text, F.lit(CLOSE))


def parse(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of role and text."""
    pieces = F.split(formatted, CLOSE, -1)
    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), lambda piece: F.struct(
        unescape(F.replace(F.substring_index(F.substr(piece, F.lit(len(OPEN) + 1)), "\n", 1),
                           F.lit("<br>"), F.lit("\n"))).alias("role"),
        unescape(F.substr(piece, F.instr(piece, "\n") + 1)).alias("text")))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id`` and its ``segments``.

    The texts of the segments, joined, are the formatted conversation;
    ``loss`` marks those that a model learns to write: the assistant's texts.
    Reads ``conv_id``, ``turn``, ``role`` and ``text``.  A null role or text
    counts as empty.  Turns come in order of ``turn``, nulls first; turns with the
    same number follow each other by role and text, and repeated rows stay.
    """
    source = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))
    same = parse(render_turn(F.col("role"), F.col("text"))) == F.array(F.struct("role", "text"))
    safe = source.withColumn("text", F.when(same, F.col("text")).otherwise(escape(F.col("text"))))
    ordered = safe.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))

    def segments(turn: Column) -> Column:
        head = F.split(render_turn(turn["role"], F.lit("")), CLOSE)[0]
        part = lambda text, loss: F.struct(text.alias("text"), F.lit(loss).alias("loss"))
        return F.when(turn["role"] == "assistant",
                      F.array(part(head, False), part(turn["text"], True), part(F.lit(CLOSE), False))) \
            .otherwise(F.array(part(F.concat(head, turn["text"], F.lit(CLOSE)), False)))

    return ordered.select("conv_id", F.flatten(F.transform("turns", segments)).alias("segments"))


def formatted_text(segments: Column) -> Column:
    """The formatted conversation as one text."""
    return F.array_join(segments["text"], "")


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of what can be read from formatted conversations alone.

    ``turns_sha256`` covers role, newline, text and newline of every turn;
    ``loss_sha256`` covers the assistant's texts, with nothing between them.
    """
    texts = formatted.select("conv_id", formatted_text(F.col("segments")).alias("formatted"), F.array_join(
        F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "").alias("learnt"))
    turns = texts.withColumn("turns", parse(F.col("formatted")))
    return turns.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(
            t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
