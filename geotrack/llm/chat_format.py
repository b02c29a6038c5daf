"""Rebuild conversations from event logs and render them for chat training.

A log holds what happened to each message: its parts as they were streamed,
edits and regenerations. The events of a message are folded into its final
text, messages are put in order, and every conversation becomes one document in
which <|im_start|> and <|im_end|> mark the turns. Control strings inside texts
are escaped, so they can never act as marks and every text can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
# Marks of this and other common chat templates; models may treat any of them specially.
CONTROL = [START, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"]

DELTA, REPLACE = "delta", "replace"  # add to the message's text; start it anew (an edit or a regeneration)


def escape(text: Column) -> Column:
    """Break up control strings: '~' becomes '~0', and '~1' goes behind their first character."""
    text = F.replace(text, F.lit("~"), F.lit("~0"))
    for mark in CONTROL:
        text = F.replace(text, F.lit(mark), F.lit(f"{mark[0]}~1{mark[1:]}"))
    return text


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.replace(F.replace(text, F.lit("~1"), F.lit("")), F.lit("~0"), F.lit("~"))


def _escape_role(role: Column) -> Column:
    return F.replace(escape(role), F.lit("\n"), F.lit("~2"))


def fold_messages(events: DataFrame) -> DataFrame:
    """Final messages: conv_id, message, role, text.

    ``events`` has conv_id, message (its place in the conversation), seq, kind
    (DELTA or REPLACE), role and text. Events apply in order of seq; a REPLACE
    discards what came before it in its message. Null texts and roles are empty,
    null places and seqs come first, and events equal in seq apply in order of
    kind, then text. The role is that of the message's first event.
    """
    event = F.struct("seq", F.coalesce("kind", F.lit(DELTA)).alias("kind"), F.coalesce("text", F.lit("")).alias("text"),
                     F.coalesce("role", F.lit("")).alias("role"))
    log = events.groupBy("conv_id", "message").agg(F.sort_array(F.collect_list(event)).alias("log"))
    last_start = F.expr(f"coalesce(array_max(transform(log, (e, i) -> if(e.kind = '{REPLACE}', i, 0))), 0)")
    return (log.withColumn("from", last_start)
            .select("conv_id", "message", F.col("log")[0]["role"].alias("role"),
                    F.expr("array_join(transform(slice(log, from + 1, size(log)), e -> e.text), '')").alias("text")))


def render(messages: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One document per conversation: conv_id, formatted, segments.

    ``messages`` has conv_id, message, role and text, and is ordered by message,
    then role, then text. ``segments`` cuts ``formatted`` into pieces and marks
    those that training learns (learned): the texts of ``learned_role``.
    """
    turn = F.struct("message", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = messages.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def pieces(t: Column) -> Column:
        return F.array(
            F.struct(F.concat(F.lit(START), _escape_role(t["role"]), F.lit("\n")).alias("text"), F.lit(False).alias("learned")),
            F.struct(escape(t["text"]).alias("text"), (t["role"] == learned_role).alias("learned")),
            F.struct(F.lit(f"{END}\n").alias("text"), F.lit(False).alias("learned")))

    return (turns.select("conv_id", F.flatten(F.transform("turns", pieces)).alias("segments"))
            .select("conv_id", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"), "segments"))


def read_turns(formatted: Column) -> Column:
    """Roles and texts (array of structs) read back from a rendered conversation."""
    marked = F.split(formatted, r"<\|im_end\|>\n", -1)
    marked = F.slice(marked, 1, F.size(marked) - 1)

    def turn(piece: Column) -> Column:
        line = F.instr(piece, "\n")
        role = F.substring(piece, len(START) + 1, line - len(START) - 1)
        return F.struct(unescape(F.replace(role, F.lit("~2"), F.lit("\n"))).alias("role"),
                        unescape(F.substring(piece, line + 1, F.length(piece))).alias("text"))

    return F.transform(marked, turn)
