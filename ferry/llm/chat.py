"""Write conversations as training text, and read them back.

A run of turns by one role becomes::

    ### role: first text<next>second text</turn>

followed by a line feed.  Control strings inside roles and texts are escaped
with a backslash, so every text comes back as it was.  The loss mask marks
what a model should learn to say.  Column expressions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEAD, NEXT, END = "### ", "<next>", "</turn>"


def escape(text: Column) -> Column:
    out = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for mark in (HEAD, NEXT, END):
        out = F.replace(out, F.lit(mark), F.lit("\\" + mark if mark == HEAD else mark[0] + "\\" + mark[1:]))
    return out


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_chats(turns: DataFrame, learn: str = "assistant", conv_col: str = "conv_id", turn_col: str = "turn",
                 role_col: str = "role", text_col: str = "text") -> DataFrame:
    """(conv, formatted, loss_spans): one row per conversation.

    Turns are taken in the order of `turn_col`, null first, ties by role and
    text; repeated rows are turns of their own.  A null role or text is empty.
    loss_spans holds (start, length) in characters of `formatted` for each
    text whose role is `learn`.  An empty table gives no rows.
    """
    t = turns.select(F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"),
                     F.coalesce(F.col(role_col), F.lit("")).alias("role"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    c = t.groupBy("conv").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("t"))
    # each turn with its mark before, its text and its mark after: neighbours of one role share a head
    n = F.size("t")
    first = lambda i: (i == 0) | (F.get("t", i - 1)["role"] != F.get("t", i)["role"])
    last = lambda i: (i == n - 1) | (F.get("t", i + 1)["role"] != F.get("t", i)["role"])
    role = lambda i: F.replace(escape(F.get("t", i)["role"]), F.lit(":"), F.lit("\\:"))
    part = lambda i: F.struct(
        F.when(first(i), F.concat(F.lit(HEAD), role(i), F.lit(": "))).otherwise(F.lit(NEXT)).alias("before"),
        escape(F.get("t", i)["text"]).alias("text"), F.when(last(i), F.lit(END + "\n")).otherwise(F.lit("")).alias("after"),
        (F.get("t", i)["role"] == learn).alias("learn"))
    c = c.select("conv", F.transform(F.sequence(F.lit(0), n - 1), part).alias("p"))
    length = lambda x: F.char_length(x).cast("long")
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<start:long,length:long>>").alias("spans"))

    def span(acc: Column, p: Column) -> Column:
        at = acc["at"] + length(p["before"])
        own = F.array(F.struct(at.alias("start"), length(p["text"]).alias("length")))
        return F.struct((at + length(p["text"]) + length(p["after"])).alias("at"),
                        F.when(p["learn"], F.concat(acc["spans"], own)).otherwise(acc["spans"]).alias("spans"))

    return c.select(F.col("conv").alias(conv_col),
                    F.array_join(F.transform("p", lambda p: F.concat(p["before"], p["text"], p["after"])), "").alias("formatted"),
                    F.aggregate("p", start, span, lambda a: a["spans"]).alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The (role, text) turns of a formatted conversation, as an array."""
    runs = F.filter(F.split(formatted, END + "\n"), lambda r: r != "")
    head = r"(?s)^### ([^:\\]*+(?:\\.[^:\\]*+)*+): "

    def turns(run: Column) -> Column:
        role = unescape(F.regexp_extract(run, head, 1))
        return F.transform(F.split(F.regexp_replace(run, head, ""), NEXT), lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(runs, turns))


def read_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped and in order."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(
        F.substring(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")


def chat_digests(chats: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """Check sums of what formatted conversations hold when they are read back.

    turns_sha256 is over role, line feed, text, line feed of every turn;
    loss_sha256 over all text under the loss mask.
    """
    c = chats.select(conv_col, "formatted", read_turns(F.col("formatted")).alias("t"),
                     read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    lines = F.array_join(F.transform("t", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return c.select(conv_col, F.size("t").cast("long").alias("n_turns"), F.sha2(F.encode(lines, "UTF-8"), 256).alias("turns_sha256"),
                    F.char_length("loss").cast("long").alias("loss_chars"), F.sha2(F.encode("loss", "UTF-8"), 256).alias("loss_sha256"),
                    F.char_length("formatted").cast("long").alias("formatted_chars"))
