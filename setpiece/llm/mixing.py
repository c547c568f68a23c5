"""Mix sources to target weights by Pareto order sampling.

A source's target in words is reached with whole copies of every document
first. The rest is drawn: each document gets random odds, divided by the odds
of its inclusion, and the lowest ranks are taken until the words are reached.
Longer texts are likelier to be drawn than short ones of the same source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from setpiece.llm.tables import column, documents, replaced, saved, small

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_COPIES = 2
BINS = 1 << 16
EVEN_BYTES = 2000
MOST_FAVOUR = 4.0
"""A text of EVEN_BYTES has its source's odds of inclusion. They grow with the root of a text's size, up to
MOST_FAVOUR times as much, and shrink alike."""
_UNIT = float(1 << 53)


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                   most_copies: int = MOST_COPIES) -> DataFrame:
    """Each source's size and target, from rows of (source, size): one row per source.

    Sources in code point order, null last, take the weights in turn. They
    share `share` times all sizes by weight, none above `most_copies` times
    its own size. The level at which the others take the excess follows from
    sums over sources in the order in which they reach that bound.
    """
    everything = Window.partitionBy()
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = totals.withColumn(
        "weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (rank % len(weights) + 1).cast("int"))
    ).withColumn("bound", F.col("source_size") * float(most_copies))
    order = Window.orderBy(F.col("bound") / F.col("weight"), F.col("source"))
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    level = (
        (F.sum("source_size").over(everything) * share - F.coalesce(F.sum("bound").over(earlier), F.lit(0.0)))
        / F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    )
    free = F.when(F.col("level") * F.col("weight") <= F.col("bound"), F.col("level"))
    return (
        weighed.withColumn("level", level).withColumn("common", F.max(free).over(everything))
        .select("source", "source_size", F.least("bound", F.coalesce(F.col("common") * F.col("weight"), "bound")).alias("target"))
    )


def favour(text: Column) -> Column:
    """How many times its source's odds of inclusion a text has."""
    size = F.coalesce(F.octet_length(text), F.lit(0))
    return F.greatest(F.lit(1 / MOST_FAVOUR), F.least(F.lit(MOST_FAVOUR), F.sqrt(size / EVEN_BYTES)))


def pareto_rank(identity: Column, odds: Column) -> Column:
    """Random odds divided by inclusion odds; the random number is a hash of the identity.

    Ranks only order the documents of one source, so what its documents' odds
    have in common can be left out.
    """
    draw = (F.shiftrightunsigned(identity, 11).cast("double") + 0.5) / _UNIT
    return (draw / (1 - draw)) / odds


def mix_plan(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: whole copies of each document, and the highest rank that gets one more.

    Rows hold source, size, identity and favour. Words are summed over bins of the
    rank first, so only the bin where the target is reached is sorted.
    """
    plan = small(targets.withColumn("ratio", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)))
                 .withColumn("whole", F.floor("ratio"))
                 .withColumn("missing", F.col("target") - F.col("whole") * F.col("source_size"))
                 .withColumn("key", F.coalesce(F.concat(F.lit("s"), "source"), F.lit(""))))
    ranked = (
        rows.withColumn("key", F.coalesce(F.concat(F.lit("s"), "source"), F.lit(""))).drop("source")
        .join(plan.select("key", "ratio", "whole", "missing"), "key")
        .withColumn("rank", pareto_rank(F.col("identity"), F.col("favour")))
        .withColumn("bin", F.floor(F.col("rank") / (1 + F.col("rank")) * BINS))
    )
    bins = ranked.groupBy("key", "missing", "bin").agg(F.sum("size").alias("words"))
    before = Window.partitionBy("key").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    reached = (
        bins.withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0)))
        .where((F.col("before") < F.col("missing")) & (F.col("before") + F.col("words") >= F.col("missing")))
        .select("key", "bin", "before")
    )
    running = F.sum("size").over(Window.partitionBy("key").orderBy("rank", "identity"))
    nearest = (  # the rank whose running words end nearest to the target
        ranked.join(small(reached), ["key", "bin"])
        .select("key", "rank", F.abs(F.col("before") + running - F.col("missing")).alias("off"),
                (F.col("missing") - F.col("before")).alias("none"))
        .groupBy("key").agg(F.min_by("rank", F.struct("off", "rank")).alias("rank"), F.min("off").alias("off"),
                            F.min("none").alias("none"), F.min("rank").alias("lowest"))
        .select("key", F.when(F.col("none") < F.col("off"), F.col("lowest") - F.abs("lowest") * 1e-12)
                .otherwise(F.col("rank")).alias("last"))
    )
    return small(
        plan.join(nearest, "key", "left")
        .select("key", "source_size", "target", "ratio", "whole",
                F.coalesce("last", F.when(F.col("missing") > 0.5, F.lit(float("inf"))).otherwise(F.lit(-1.0))).alias("last")))


def _copies() -> Column:
    rank = pareto_rank(F.col("identity"), F.col("favour"))
    return (F.col("whole") + (rank <= F.col("last")).cast("int")).cast("int")


def _identified(docs: DataFrame) -> DataFrame:
    """Source, words and identity of each row; rows equal in id and text are drawn alike."""
    return docs.select(column(docs, "doc_id", "string").alias("doc_id"), column(docs, "source", "string").alias("source"),
                       word_count(F.col("text")).alias("size"), favour(F.col("text")).alias("favour"),
                       F.xxhash64(column(docs, "doc_id", "string"), F.col("text")).alias("identity"))


def mix_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                  most_copies: int = MOST_COPIES) -> DataFrame:
    """The documents, each as often as the mix takes it, with their own columns.

    A source's words come near its target: only the last document drawn may
    be taken partly too much or too little. Sources of no words, and an empty
    table, give no rows.
    """
    rows = saved(_identified(docs).drop("doc_id"))
    plan = mix_plan(rows, source_targets(rows, weights, share, most_copies))
    names = [F.col(f"d.`{c}`") for c in docs.columns]
    keyed = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("d"),
        F.coalesce(F.concat(F.lit("s"), column(docs, "source", "string")), F.lit("")).alias("key"),
        F.xxhash64(column(docs, "doc_id", "string"), F.col("text")).alias("identity"), favour(F.col("text")).alias("favour"))
    return (keyed.join(plan, "key").withColumn("copies", _copies()).where("copies > 0")
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*names))


def document_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Words of each document that the mix takes, beside its source's size and target."""
    rows = saved(_identified(documents(spark, tables)))
    plan = mix_plan(rows.drop("doc_id"), source_targets(rows))
    return (
        rows.withColumn("key", F.coalesce(F.concat(F.lit("s"), "source"), F.lit(""))).join(plan, "key")
        .select(F.col("doc_id").cast("long").alias("doc_id"), "size", "source_size", "target",
                (F.col("size") * _copies()).alias("taken"))
    )
