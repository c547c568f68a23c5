"""Source mixes: targets against a plain calculation, and chances of inclusion over many documents."""

import re

import pytest
from pyspark.sql import functions as F

from setpiece.llm import mixing


def plain_targets(sizes):
    """Weights 3, 1, 2 in turn share 150 percent of all words; what exceeds twice a source's size is shared anew."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    free, left, target = set(names), 1.5 * sum(sizes.values()), {}
    while free:
        share = {s: left * weight[s] / sum(weight[t] for t in free) for s in free}
        over = {s for s in free if share[s] > 2 * sizes[s]}
        if not over:
            return target | share
        target |= {s: 2.0 * sizes[s] for s in over}
        left -= sum(target[s] for s in over)
        free -= over
    return target


def test_targets_and_taken_words_equal_a_plain_calculation(spark):
    rows = [(i, "word " * (i * 7 % 90), "bcaéd"[i % 5] if i % 11 else None, "clash", 1) for i in range(900)]
    rows += [(1000 + i, "tiny", "small", None, None) for i in range(3)] + [(2000, None, "empty", None, None), rows[5], (None, "a\tb", "a", "", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, favour string, target int").repartition(3)
    words = lambda t: len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))
    sizes, most = {}, {}
    for _, text, source, *_ in rows:
        sizes[source] = sizes.get(source, 0) + words(text)
        most[source] = max(most.get(source, 0), words(text))
    expected = plain_targets(sizes)
    identified = mixing._identified(docs)
    found = {r.source: r.target for r in mixing.source_targets(identified).collect()}
    assert found == pytest.approx(expected)
    taken, again = ([tuple(r) for r in mixing.mix_documents(docs).collect()] for _ in range(2))
    assert sorted(taken, key=str) == sorted(again, key=str) and max(map(taken.count, set(taken) - {rows[5]})) <= 2
    for source in sizes:
        assert abs(sum(words(r[1]) for r in taken if r[2] == source) - expected[source]) <= most[source]


def test_documents_are_drawn_by_their_own_odds(spark):
    # Two sizes of text in one source: the odds of a second copy differ as their roots do.
    text = F.when(F.col("id") % 2 == 0, F.rpad(F.lit("w "), 500, "w ")).otherwise(F.rpad(F.lit("w "), 8000, "w "))
    docs = spark.range(12_000).select(F.col("id").alias("doc_id"), text.alias("text"), F.lit("s").alias("source"))
    drawn = mixing.mix_documents(docs).groupBy("doc_id").agg(F.count("*").alias("n"), F.first("text").alias("text"))
    twice = {r.size: r.twice for r in drawn.groupBy(F.length("text").alias("size")).agg(F.avg((F.col("n") == 2).cast("int")).alias("twice")).collect()}
    odds = {size: p / (1 - p) for size, p in twice.items()}
    assert drawn.count() == 12_000 and odds[8000] / odds[500] == pytest.approx(4, rel=0.15)
