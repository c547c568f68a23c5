"""Fingerprints: choices against a plain search, and likeness of equal, edited and unrelated texts."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from setpiece.llm import fingerprints
from setpiece.llm.texts import bytes_of

SCHEMA = "doc_id long, text string, fingerprint string, level long"


def plain_text(random, n):
    words = ["".join(random.choice(list("abcdefghijklmnopé"), random.integers(2, 9))) for _ in range(n)]
    return " ".join(words)


def entropy(window):
    return -sum(n / len(window) * math.log2(n / len(window)) for n in Counter(window).values())


def test_the_rarest_of_all_neighbouring_windows_are_chosen():
    random = np.random.default_rng(8)
    texts = [plain_text(random, n) for n in (3, 5, 8, 40, 200)] + [None, "", "short", "a" * 300]
    raw, offsets = bytes_of(pa.array(texts))
    ranks = random.permutation(fingerprints.LEVELS)
    size, near = fingerprints.WINDOW, fingerprints.NEIGHBOURS
    expected = set()
    for a, b in zip(offsets[:-1], offsets[1:]):
        body = bytes(raw[a:b])
        level = [int(entropy(body[i:i + size]) / math.log2(size) * (fingerprints.LEVELS - 1) + 1e-4) for i in range(len(body) - size + 1)]
        for i in range(max(1, len(level) - near + 1) if level else 0):
            expected.add(a + min(range(i, min(i + near, len(level))), key=lambda k: (ranks[level[k]], k)))
    assert fingerprints._chosen(raw, offsets, ranks).tolist() == sorted(expected)


def test_likeness_of_equal_edited_and_other_texts(spark):
    random = np.random.default_rng(9)
    texts = [plain_text(random, int(n)) for n in random.integers(30, 400, 40)] + [plain_text(random, 20_000)]
    rows = [(i, t, "clash", i) for i, t in enumerate(texts)] + [(100, None, None, None), (101, "", None, None), (102, "tiny", None, None), (None, texts[0], "", 0)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    ranks = fingerprints.entropy_ranks(docs)
    assert sorted(ranks) == list(range(fingerprints.LEVELS))
    edited = F.concat(F.expr("substring(text, 1, int(char_length(text) / 2))"), F.expr("reverse(substring(text, int(char_length(text) / 2) + 1))"))
    done = docs.select("doc_id", "text", edited.alias("edited")).select(
        "doc_id", "text", *[fingerprints.fingerprint(F.col(c), ranks).alias(f"of_{c}") for c in ("text", "edited")])
    other = done.where("doc_id = 7").select(F.col("of_text").alias("seventh")).first().seventh
    near = {r.doc_id: r for r in done.select("*", *[fingerprints.likeness(*pair).alias(name) for name, pair in {
        "same": (F.col("of_text"), F.col("of_text")), "half": (F.col("of_text"), F.col("of_edited")),
        "back": (F.col("of_edited"), F.col("of_text")), "far": (F.col("of_text"), F.lit(other))}.items()]).collect()}
    assert all(r.same == 1 and r.half == r.back and 0 <= r.far <= 1 for r in near.values())
    assert all(0.2 < near[i].half < 0.8 and (3 * near[i].far < near[i].half or i == 7) for i in range(41))
    assert near[100].of_text == near[101].of_text == "" and near[100].far == 0 and near[102].of_text
    assert near[None].of_text == near[0].of_text
    empty = spark.createDataFrame([], SCHEMA)
    assert empty.select(fingerprints.fingerprint(F.col("text"), fingerprints.entropy_ranks(empty))).count() == 0
