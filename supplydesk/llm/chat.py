"""Chats as training examples: one for each reply, with all turns before it as context.

A turn reads ``<|im_start|>role\\ntext<|im_end|>\\n``.  Inside roles and texts a
backslash is put between ``<`` and ``|``, after any that stand there already,
so they never contain a mark and are restored exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def escape_role(role: Column) -> Column:
    """As ``escape``, and without line breaks, as one ends the role."""
    return escape(F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")))


def unescape_role(role: Column) -> Column:
    parts = F.split(unescape(role), r"\\\\")
    return F.array_join(F.transform(parts, lambda x: F.replace(x, F.lit("\\n"), F.lit("\n"))), "\\")


def reply_examples(df: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str,
                   reply_role: str = "assistant") -> DataFrame:
    """One row for each reply of each conversation.

    Columns: ``id_col``, ``example`` (the reply's place among the turns, from
    1), ``text`` (all turns up to the reply), ``loss_start`` and ``loss_length``:
    the characters of ``text`` to learn from, which are the reply's own text.
    Turns after the last reply come as one more example with nothing to learn
    (``loss_length`` null), so that no turn is lost.

    Turns are ordered by ``turn_col``, then role and text; repeated rows are
    separate turns.  Null roles and texts are empty; null turns come first.  A
    reply's example holds its whole context, so a conversation must fit in a
    task, as it must in a model's context.
    """
    turn = F.struct(F.col(turn_col).alias("turn"), F.coalesce(F.col(role_col), F.lit("")).alias("role"),
                    F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    talks = (df.select(F.col(id_col).alias("id"), turn.alias("turn")).groupBy("id")
             .agg(F.sort_array(F.collect_list("turn")).alias("turns")))
    talks = talks.withColumn("heads", F.transform("turns", lambda t: F.concat(
        F.lit(START), escape_role(t["role"]), F.lit("\n")))).withColumn(
        "bodies", F.transform("turns", lambda t: escape(t["text"])))
    talks = talks.withColumn("shown", F.zip_with("heads", "bodies", lambda h, b: F.concat(h, b, F.lit(END))))
    places = F.filter(F.sequence(F.lit(1), F.size("turns")), lambda i: (F.element_at("turns", i)["role"] == reply_role)
                      | (i == F.size("turns")))
    rows = talks.withColumn("example", F.explode(places))
    reply = F.element_at("turns", F.col("example"))["role"] == reply_role
    body = F.length(F.element_at("bodies", F.col("example")))
    text = F.array_join(F.slice("shown", F.lit(1), F.col("example")), "")
    return rows.select("id", "example", text.alias("text"), F.when(reply, body).alias("loss_length")).select(
        F.col("id").alias(id_col), "example", "text",
        (F.length("text") - len(END) - F.col("loss_length")).alias("loss_start"), "loss_length")


def read_back(examples: DataFrame, id_col: str) -> DataFrame:
    """Digests of each conversation, restored from its examples.

    Columns: ``id_col``, ``n_turns``, ``turns_sha256`` (role, line break, text,
    line break for each turn), ``loss_chars`` and ``loss_sha256`` (all text to
    learn from, in order) and ``formatted_chars`` (of all examples together).
    """
    learned = F.coalesce(unescape(F.substring("text", F.col("loss_start") + 1, F.col("loss_length"))), F.lit(""))
    talks = examples.withColumn("learned", learned).groupBy(id_col).agg(
        F.max_by("text", "example").alias("text"), F.sum(F.length("text")).alias("formatted_chars"),
        F.sort_array(F.collect_list(F.struct("example", "learned"))).alias("learned"))
    turns = F.split("text", r"<\|im_end\|>\n")
    turns = F.transform(F.slice(turns, F.lit(1), F.size(turns) - 1), lambda t: F.concat(
        unescape_role(F.substring_index(F.substring(t, F.lit(len(START) + 1), F.length(t)), "\n", 1)), F.lit("\n"),
        unescape(F.substring(t, F.instr(t, "\n") + 1, F.length(t))), F.lit("\n")))
    loss = F.array_join(F.col("learned.learned"), "")
    return talks.select(id_col, F.size(turns).cast("long").alias("n_turns"),
                        F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
                        F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"),
                        "formatted_chars")
