"""Turn conversation rows into one training text each, with a loss mask.

    <|user|>first text<|next|>second text<|end|><|assistant|>answer<|end|>

Adjacent turns of one role share a block. Control strings inside texts, also
those of other common templates, get a backslash after their first character,
so the turns can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from setpiece.llm.tables import column

NEXT, END = "<|next|>", "<|end|>"
_REST = r"(\||/?s>|/?INST\]|</?SYS>>|/?SYS>>)"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*){_REST}", r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*){_REST}", "$1$2$3")


def format_conversations(turns: DataFrame, learned: str = "assistant") -> DataFrame:
    """One row per conv_id: `formatted`, and `loss_spans` (start from 1, length) of the learned role's texts.

    Turns go by turn, then role, then text; null turns come first, repeated
    rows stay, null roles and texts count as empty. All turns of one
    conversation form one text, so they meet in one row. Other columns are
    ignored; an empty table gives no rows.
    """
    rows = turns.select(
        column(turns, "conv_id", "long").alias("conv_id"), column(turns, "turn", "long").alias("turn"),
        F.coalesce(column(turns, "role", "string"), F.lit("")).alias("role"),
        F.coalesce(column(turns, "text", "string"), F.lit("")).alias("text"))
    in_order = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    none = F.struct(F.lit(1).alias("at"), F.lit(None).cast("string").alias("role"),
                    F.array().cast("array<string>").alias("parts"),
                    F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def add(done: Column, turn: Column) -> Column:
        mark = (F.when(done["role"].isNull(), F.concat(F.lit("<|"), escaped(turn["role"]), F.lit("|>")))
                .when(done["role"] == turn["role"], F.lit(NEXT))
                .otherwise(F.concat(F.lit(END + "<|"), escaped(turn["role"]), F.lit("|>"))))
        text = escaped(turn["text"])
        start = done["at"] + F.length(mark)
        span = F.struct(start.alias("start"), F.length(text).alias("length"))
        return F.struct(
            (start + F.length(text)).alias("at"), turn["role"].alias("role"),
            F.array_append(done["parts"], F.concat(mark, text)).alias("parts"),
            F.when(turn["role"] == learned, F.array_append(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    merged = in_order.select("conv_id", F.aggregate("turns", none, add).alias("all"))
    return merged.select("conv_id", F.concat(F.array_join("all.parts", ""), F.lit(END)).alias("formatted"),
                         F.col("all.spans").alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The (role, text) structs of a formatted conversation, in order."""
    blocks = F.slice(F.split(formatted, r"<\|end\|>", -1), 1, F.size(F.split(formatted, r"<\|end\|>", -1)) - 1)

    def turns(block: Column) -> Column:
        role = F.regexp_extract(block, r"(?s)^<\|(.*?)\|>", 1)
        texts = F.split(F.substr(block, F.length(role) + 5), r"<\|next\|>", -1)
        return F.transform(texts, lambda t: F.struct(unescaped(role).alias("role"), unescaped(t).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Per conversation, turn and loss-mask digests read back from its formatted text."""
    done = format_conversations(turns).withColumn("turns", read_turns(F.col("formatted"))).withColumn(
        "loss", F.array_join(F.transform("loss_spans", lambda s: unescaped(
            F.substr(F.col("formatted"), s["start"], s["length"]))), ""))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return done.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
