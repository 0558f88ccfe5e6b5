"""Chat training examples: every assistant turn becomes an example of its own.

An example holds all turns up to its target, and only the target's text is trainable. Turns are
marked as ``<|im_start|>role``, a line break, the text and ``<|im_end|>``. A text that holds such
control strings is escaped with a backslash inside them, so a reader can always undo it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END, BREAK = "<|im_start|>", "<|im_end|>", "<|br|>"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def prefix_examples(conversations: DataFrame) -> DataFrame:
    """Expand conversations ``(conv_id, turn, role, text)`` into training examples.

    Returns ``conv_id``, ``target`` (the last turn's place, from 1), ``text``, and the trainable
    part as ``loss_start`` and ``loss_end`` in characters from 0, end exclusive. Turns after the
    last reply, or a conversation without replies, give one more example with an empty trainable
    part, so every turn stands in some example. Turns are ordered by ``turn``, then role and text;
    repeated turns are kept; null roles and texts are empty. The output grows with the square of a
    conversation's length, since every reply repeats what came before it.
    """
    role = F.replace(escape(F.coalesce("role", F.lit(""))), F.lit("\n"), F.lit(BREAK))
    head = F.concat(F.lit(START), role, F.lit("\n"))
    body = escape(F.coalesce("text", F.lit("")))
    marked = conversations.select("conv_id", F.struct(
        "turn", F.concat(head, body, F.lit(END + "\n")).alias("marked"), F.length(head).alias("head"),
        F.length(body).alias("body"), F.coalesce(F.col("role") == TRAINED_ROLE, F.lit(False)).alias("trained"),
    ).alias("one"))
    whole = marked.groupBy("conv_id").agg(F.sort_array(F.collect_list("one")).alias("turns"))
    each = whole.select("conv_id", "turns", F.posexplode("turns").alias("place", "one")).where(
        F.col("one.trained") | (F.col("place") == F.size("turns") - 1))
    before = F.array_join(F.slice("turns.marked", 1, F.col("place")), "")
    start = F.length("before") + F.col("one.head")
    return (each.withColumn("before", before)
            .select("conv_id", (F.col("place") + 1).alias("target"),
                    F.concat("before", "one.marked").alias("text"), start.alias("loss_start"),
                    F.when(F.col("one.trained"), start + F.col("one.body")).otherwise(start).alias("loss_end")))


def read_back(examples: DataFrame) -> DataFrame:
    """Recover each conversation from its examples, with digests of its turns and trained texts.

    All turns are read from the longest example, the trained texts from every example in order.
    """
    plain = F.replace(F.replace("text", F.lit(START), F.lit("")), F.lit(END + "\n"), F.lit("\n"))
    turns = unescape(F.replace(plain, F.lit(BREAK), F.lit("\n")))
    n_turns = (F.length("text") - F.length(F.replace("text", F.lit(END), F.lit("")))) / len(END)
    trained = unescape(F.expr("substring(text, loss_start + 1, loss_end - loss_start)"))
    each = examples.select("conv_id", "target", "text", F.length("text").alias("size"), trained.alias("trained"))
    grouped = each.groupBy("conv_id").agg(
        F.max_by("text", "target").alias("text"), F.sum("size").alias("formatted_chars"),
        F.array_join(F.sort_array(F.collect_list(F.struct("target", "trained")))["trained"], "").alias("loss"))
    return grouped.select("conv_id", n_turns.cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
                          F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                          "formatted_chars")
