"""Chat training text that reads back as exactly the turns it was made from.

A turn is rendered as ``### role: text</turn>`` and a line feed.  A deterministic parser
recovers the turns.  Every turn is first rendered as it is and parsed again; where the
result differs from the source, its text holds control strings, so these are escaped with a
backslash.  A conversation that still does not read back fails the job.  All of it is built from Spark's own expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linesmith.llm.quality import let

TURN_END = "</turn>\n"


def _escaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("</turn>"), F.lit("<\\/turn>"))


def _escaped_role(role: Column) -> Column:
    return F.replace(_escaped(role), F.lit(": "), F.lit(":\\ "))


def unescaped(text: Column) -> Column:
    """``text`` without the backslashes that escape the character after them."""
    return F.when(F.contains(text, F.lit("\\")), F.regexp_replace(text, r"(?s)\\(.)", "$1")).otherwise(text)


def _rendered(role: Column, text: Column) -> Column:
    return F.concat(F.lit("### "), role, F.lit(": "), text, F.lit(TURN_END))


def parsed_turns(formatted: Column) -> Column:
    """The turns (role, text) of rendered text."""
    parts = F.split(formatted, TURN_END)
    turn = lambda p: let(
        F.instr(p, F.lit(": ")),
        lambda at: F.struct(
            unescaped(F.substring(p, F.lit(5), at - 5)).alias("role"),
            unescaped(F.substring(p, at + 2, F.length(p))).alias("text"),
        ),
    )
    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), turn)


def format_chats(turns: DataFrame) -> DataFrame:
    """One row (conv_id, n_turns, formatted, loss_spans) per conversation of ``turns`` (conv_id, turn, role, text).

    Rows go by turn, then role and text; repeated rows are kept.  Null roles and texts are
    empty.  ``loss_spans`` lists, as (start, length) in characters of ``formatted``, the texts of
    the assistant, from which a model learns.  Rows with a null conv_id form one conversation.
    """
    rows = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    role, text = F.col("role"), F.col("text")
    alone = let(parsed_turns(_rendered(role, text)), lambda t: (F.size(t) == 1) & (F.get(t, F.lit(0)) == F.struct(role, text)))
    rows = rows.withColumn("plain", alone)
    rows = rows.withColumn("shown_role", F.when(F.col("plain"), role).otherwise(_escaped_role(role)))
    rows = rows.withColumn("shown_text", F.when(F.col("plain"), text).otherwise(_escaped(text)))
    rows = rows.withColumn("piece", _rendered(F.col("shown_role"), F.col("shown_text")))
    before = Window.partitionBy("conv_id").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("at", F.coalesce(F.sum(F.length("piece")).over(before), F.lit(0)))
    start = F.col("at") + F.length("shown_role") + len("### " + ": ")
    span = F.struct(start.alias("start"), F.length("shown_text").cast("long").alias("length"))
    chats = rows.groupBy("conv_id").agg(
        F.count("*").alias("n_turns"),
        F.sort_array(F.collect_list(F.struct("at", "piece", "role", "text"))).alias("turns"),
        F.sort_array(F.collect_list(F.when(role == "assistant", span))).alias("loss_spans"),
    )
    chats = chats.withColumn("formatted", F.array_join(F.transform("turns", lambda t: t["piece"]), ""))
    source = F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    checked = F.when(parsed_turns(F.col("formatted")) == source, F.col("formatted"))
    checked = checked.otherwise(F.raise_error(F.lit("a conversation does not read back")))
    return chats.select("conv_id", "n_turns", checked.alias("formatted"), "loss_spans")


def chat_digests(chats: DataFrame) -> DataFrame:
    """Lengths and SHA-256 digests of the turns and of the text to learn from, read back from :func:`format_chats`."""
    turns = F.transform(parsed_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learnt = lambda s: unescaped(F.substring(F.col("formatted"), (s["start"] + 1).cast("int"), s["length"].cast("int")))
    loss = F.array_join(F.transform("loss_spans", learnt), "")
    return chats.select(
        "conv_id",
        F.size(parsed_turns(F.col("formatted"))).cast("long").alias("n_turns"),
        F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
