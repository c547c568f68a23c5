"""Group documents whose word shingles overlap by at least a given share.

Every document gets a bottom-k sketch: its least shingle hashes under one hash
function. Runs of neighbouring sketch values are the keys of inverted lists,
which bring documents of similar content together. Within a list, documents
are compared with a few of its members by the sketch of both sets' union; those
unlike these members are listed again under one more sketch value.
Documents that come near one another this way form small clusters, and a list
whose documents are in one cluster needs no more comparisons. Within a cluster,
the overlaps of whole shingle sets decide about every link.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from setpiece.llm.components import connected_components
from setpiece.llm.tables import column, documents, membership, passes, saved
from setpiece.llm.texts import VISIBLE, bytes_of, mix, ngrams, pieces, whole, words

SIMILARITY = 0.8
SKETCH = 64
RUN = 3
"""Neighbouring sketch values in a key. Of SKETCH values of a union that two sets share with a chance
of 0.8 each, three in a row are missing about once in 10^10 pairs."""
NEARBY = 0.45
"""Estimated similarity from which documents join a cluster; well below SIMILARITY, as estimates vary."""
SETTLED = 0.7
"""Estimated similarity to a hub from which a set needs no more comparisons in a list: sets similar to it differ
from the hub by at most 0.2 more, so they are near the hub as well."""
SUBLISTS = 4
"""Sublists that each unsettled set goes to, each for sets that agree in DRAWN random values of their sketches.
Two sets that share 0.8 of their values meet in at least one with a chance of 0.94, others hardly."""
DRAWN = 3
MORE_HUBS = 8
"""Further members that sets are compared with in sublists, which are short, so that few rounds remain."""
PIECE_BYTES = 1 << 20
"""Text handled at a time; its arrays take some forty times as much memory."""
BLOCK = 4_000_000
"""Shingles compared in one task at most: larger clusters are compared block by block."""


def _sets(piece: pa.RecordBatch, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts, sorted within each, and each text's first with the total last."""
    found = words(*bytes_of(piece.column("text")), VISIBLE)
    grams = ngrams(found.hash, size)[inside] if (inside := whole(found.first, size)).any() else np.zeros(0, np.uint64)
    owner = found.text[:len(inside)][inside]
    few = [(i, ngrams(found.hash[a:b], int(b - a))[0]) for i, (a, b) in enumerate(zip(found.first[:-1], found.first[1:]))
           if 0 < b - a < size]
    owner = np.concatenate([owner, np.array([i for i, _ in few], np.int64)])
    grams = np.concatenate([grams, np.array([g for _, g in few], np.uint64)]) >> np.uint64(1)
    order = np.lexsort((grams, owner))
    owner, grams = owner[order], grams[order]
    fresh = np.ones(len(grams), bool)
    fresh[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
    owner, grams = owner[fresh], grams[fresh]
    return grams, np.searchsorted(owner, np.arange(piece.num_rows + 1))


def _arrays(values: np.ndarray, first: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(values.astype(np.int64)))


def sketches(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, identity, n_shingles, content (hash of the shingle set) and sketch of every document."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, most=PIECE_BYTES):
            grams, first = _sets(piece, size)
            total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(grams), dtype=np.uint64)])
            content = mix(total[first[1:]] - total[first[:-1]] + np.diff(first).astype(np.uint64))
            place = np.arange(len(grams)) - np.repeat(first[:-1], np.diff(first))
            kept = place < SKETCH
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), piece.column("identity"), pa.array(np.diff(first)), pa.array(content.view(np.int64)),
                 _arrays(grams[kept], np.concatenate([[0], np.cumsum(np.minimum(np.diff(first), SKETCH))]))],
                ["doc_id", "identity", "n_shingles", "content", "sketch"])

    return _identified(docs).mapInArrow(
        rows, "doc_id long, identity long, n_shingles long, content long, sketch array<long>")


def _identified(docs: DataFrame) -> DataFrame:
    text = F.col("text").cast("string")
    return docs.select(column(docs, "doc_id", "long").alias("doc_id"), text.alias("text"), identity_of(docs).alias("identity"))


def identity_of(docs: DataFrame) -> Column:
    return F.xxhash64(column(docs, "doc_id", "long"), F.col("text").cast("string"))


def _keys(values: np.ndarray, count: int) -> np.ndarray:
    """Keys of the inverted lists of one set; two sets of enough overlap share at least one.

    Small sets are held whole by their sketch, so theirs follow from counting:
    sets that differ in d shingles agree on what is left without them, or on
    one of d + 1 parts that the shingles are dealt to.
    """
    values = values.astype(np.uint64)
    keys = []
    if count <= 13:
        spread = mix(values)
        for n in range(min(3, count)):
            keys += [spread.sum(keepdims=True) - spread[list(left)].sum(keepdims=True) for left in combinations(range(count), n)]
    if 12 <= count <= SKETCH:
        level = int(np.log(count) / np.log(1.25))
        for step in (level - 1, level):
            parts = int(0.25 * 1.25 ** (step + 1)) + 2
            for seed in (1, 2):
                spread = mix(values + np.uint64(seed << 32))
                sums = np.zeros(parts, np.uint64)
                np.add.at(sums, (spread % np.uint64(parts)).astype(np.int64), mix(spread))
                keys.append(mix(sums[sums > 0] + np.uint64(parts * 4 + seed)))
    if count > 0.8 * SKETCH:
        keys.append(ngrams(values, RUN))
    return np.unique(np.concatenate(keys)) if keys else np.zeros(0, np.uint64)


def _entries(sets: DataFrame, marks: np.ndarray | None = None) -> DataFrame:
    """key, content, level and root of all list entries, or of those with marked keys."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("sketch")
            flat, at = lists.values.to_numpy(), lists.offsets.to_numpy()
            keys = [_keys(flat[a:b], n) for a, b, n in zip(at[:-1], at[1:], batch.column("n_shingles").to_pylist())]
            if marks is not None:
                keys = [k[passes(marks, k)] for k in keys]
            many = [len(k) for k in keys]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([*keys, np.zeros(0, np.uint64)]).view(np.int64)),
                 *[pa.array(np.repeat(batch.column(c).to_numpy(), many)) for c in ("content", "level", "root")]],
                ["key", "content", "level", "root"])

    return sets.select("content", "n_shingles", "sketch", "level", "root").mapInArrow(
        rows, "key long, content long, level long, root long")


def _inverted(sets: DataFrame) -> DataFrame:
    """The entries of all lists that hold sets of several clusters.

    Most lists hold one set or one cluster. They are told by a bitmap of the
    others' keys and left out, so only half of each key is shuffled for them.
    """
    code = F.col("key").bitwiseAND(F.lit(0xFFFFFFFF)).alias("code")
    apart = (_entries(sets).groupBy(code).agg(F.min("root").alias("low"), F.max("root").alias("high"))
             .where("low < high"))
    return _entries(sets, membership(apart, "code"))


def _sublists(entries: DataFrame) -> DataFrame:
    """key, content and level of every entry in SUBLISTS lists, which sets share if the same DRAWN values come first in a random order."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists, key = batch.column("sketch"), batch.column("key").to_numpy().view(np.uint64)
            flat, at = lists.values.to_numpy().view(np.uint64), lists.offsets.to_numpy().astype(np.int64)
            many = np.diff(at)
            row = np.repeat(np.arange(len(many)), many)
            values = np.full((len(many), SKETCH), np.iinfo(np.uint64).max)
            for n in range(SUBLISTS):
                own = mix(key + np.uint64(n + 1))
                values[row, np.arange(len(row)) - np.repeat(at[:-1] - at[0], many)] = mix(flat[at[0]:at[-1]] ^ own[row])
                least = np.sort(np.partition(values, DRAWN, axis=1)[:, :DRAWN], axis=1)
                keys = mix(own + mix(least * np.arange(1, 2 * DRAWN, 2, dtype=np.uint64)).sum(axis=1, dtype=np.uint64))
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), batch.column("content"), batch.column("level")],
                                                 ["key", "content", "level"])

    return entries.select("key", "content", "level", "sketch").mapInArrow(rows, "key long, content long, level long")


def _compared(lists: DataFrame, drawn: DataFrame, more: int = 0) -> tuple[DataFrame, DataFrame]:
    """Links (a, b, one, two) between sets near by the sketch of their union, with their clusters, and the entries not settled.

    In each list, sets are compared with two members, the hubs, of their own and
    each adjacent size class, or with up to two and `more`, unless both are in one cluster already.
    An entry is settled if it is a hub or much like one of its own class:
    whatever is similar to it then is near that hub too.
    """
    least = [F.col("content"), *[F.when(F.pmod("content", F.lit(more)) == i, F.col("content")) for i in range(more)]]
    picks = [F.struct(F.max("content").alias("content"), F.max_by("root", "content").alias("root")),
             *[F.struct(F.min(c).alias("content"), F.min_by("root", c).alias("root")) for c in least]]
    some = F.array_distinct(F.filter(F.array(*picks), lambda h: h["content"].isNotNull()))
    hubs = saved(lists.groupBy("key", "level")
                 .agg(some.alias("some"), F.count("*").alias("members"), F.min("root").alias("low"), F.max("root").alias("high"))
                 .groupBy("key").agg(F.collect_list(F.struct("level", "some", "members")).alias("hubs"),
                                     F.min("low").alias("low"), F.max("high").alias("high"))
                 .where("low < high").select("key", "hubs"))
    near = F.filter("hubs", lambda h: h["level"].between(F.col("level") - 1, F.col("level") + 1))
    others = F.flatten(F.transform(near, lambda h: h["some"]))
    pairs = (lists.join(hubs, "key").select(F.struct("content", "root").alias("own"), F.explode(others).alias("hub"))
             .where("own.root <> hub.root").select(F.greatest("own", "hub").alias("x"), F.least("own", "hub").alias("y"))
             .select(F.col("x.content").alias("a"), F.col("y.content").alias("b"), F.col("x.root").alias("one"), F.col("y.root").alias("two"))
             .distinct())
    both = pairs.join(drawn.toDF("a", "first"), "a").join(drawn.toDF("b", "second"), "b")
    union = F.slice(F.array_sort(F.array_union("first", "second")), 1, SKETCH)
    alike = F.size(F.array_intersect(union, F.array_intersect("first", "second"))) / F.size(union)
    links = saved(both.select("a", "b", "one", "two", alike.alias("alike")).where(F.col("alike") >= NEARBY))

    crowds = (hubs.select("key", F.explode("hubs").alias("hub")).where("hub.members > size(hub.some)")
              .select("key", "hub.level", F.col("hub.some.content").alias("some")))
    unsettled = saved(lists.join(crowds, ["key", "level"]).where("not array_contains(some, content)"))
    settled = (unsettled.select("key", "content", F.explode("some").alias("hub"))
               .select("key", "content", F.greatest("content", "hub").alias("a"), F.least("content", "hub").alias("b"))
               .join(links.where(F.col("alike") >= SETTLED), ["a", "b"], "left_semi"))
    return links, unsettled.select("key", "content", "level").join(settled, ["key", "content"], "left_anti")


def _merged(clusters: DataFrame, links: DataFrame) -> DataFrame:
    """The clusters (content, root) after joining those that links connect."""
    if links.isEmpty():
        return clusters
    moved = connected_components(links.select(F.col("one").alias("a"), F.col("two").alias("b")))
    return saved(clusters.join(moved.toDF("root", "new"), "root", "left").select("content", F.coalesce("new", "root").alias("root")))


def _nearby(classes: DataFrame) -> DataFrame:
    """Clusters (content, root) of two or more sets that share lists and seem near.

    Entries that a list's hubs don't settle go on to sublists, keyed by more
    values of their sketches, until each list is within one cluster.
    """
    level = F.floor(F.log("n_shingles") / F.log(F.lit(1.25))).alias("level")
    sets, drawn = classes.select("content", "n_shingles", "sketch", level), classes.select("content", "sketch")
    alone = F.col("content").alias("root")
    clusters, lists, more = classes.select("content", alone), saved(_inverted(sets.select("*", alone))), 0
    while True:
        links, rest = _compared(lists, drawn, more)
        clusters, rest = _merged(clusters, links), saved(rest)
        apart = (rest.join(clusters, "content").groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high"))
                 .where("low < high"))
        rest = saved(rest.join(apart, "key", "left_semi"))
        if rest.isEmpty():
            return clusters.join(clusters.where("content <> root").select("root").distinct(), "root", "left_semi")
        lists, more = saved(_sublists(rest.join(drawn, "content")).join(clusters, "content")), MORE_HUBS


def _linked(similarity: float):
    """Links that join the sets of one group whose overlap is large enough, as few as connect them."""

    def links(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        names = group.column("content").to_numpy()
        lists = group.column("shingles").combine_chunks()
        first = lists.offsets.to_numpy().astype(np.int64)
        codes = np.unique(lists.values.to_numpy()[first[0]:first[-1]], return_inverse=True)[1]
        first = first - first[0]
        size, part = np.diff(first), np.arange(len(names))
        tested, found = np.zeros(len(names), bool), []
        marks = np.zeros(codes.max(initial=0) + 1, np.int32)
        while True:  # all but the largest part must have been compared with everything
            rest = np.flatnonzero(~tested & (part != np.bincount(part).argmax()))
            if not len(rest):
                break
            one = rest[0]
            own = codes[first[one]:first[one + 1]]
            marks[own] = 1
            shared = np.add.reduceat(marks[codes], first[:-1])
            marks[own] = 0
            tested[one] = True
            close = 100 * shared >= round(100 * similarity) * (size + size[one] - shared)
            for other in np.unique(part[close & (part != part[one])]):
                found.append((names[one], names[np.flatnonzero(close & (part == other))[0]]))
                part[part == other] = part[one]
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    return links


def _confirmed(docs: DataFrame, classes: DataFrame, clusters: DataFrame, size: int, similarity: float) -> DataFrame:
    """Links (a, b) whose whole shingle sets overlap enough; enough of them to connect each group."""
    members = saved(classes.join(clusters, "content").select("content", "identity", "n_shingles", "root"))
    blocks = members.groupBy("root").agg(F.ceil(F.sum("n_shingles") / BLOCK).cast("int").alias("blocks"))
    members = saved(members.join(blocks, "root"))
    wanted = membership(members, "identity")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces((b.filter(pa.array(passes(wanted, b.column("identity").to_numpy()))) for b in batches), most=PIECE_BYTES):
            grams, first = _sets(piece, size)
            yield pa.RecordBatch.from_arrays([piece.column("identity"), _arrays(grams, first)], ["identity", "shingles"])

    sets = _identified(docs).mapInArrow(rows, "identity long, shingles array<long>")
    own = F.pmod(F.xxhash64("content"), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                        lambda other: F.struct(F.least(own, other).alias("i"), F.greatest(own, other).alias("j")))
    return (sets.join(members, "identity").withColumn("pair", F.explode(pairs))
            .select("root", "pair.i", "pair.j", "content", "shingles")
            .groupBy("root", "i", "j").applyInArrow(_linked(similarity), "a long, b long"))


def near_duplicate_groups(docs: DataFrame, size: int = 5, similarity: float = SIMILARITY) -> DataFrame:
    """doc_id, identity, n_shingles, component_id and keeper of every document.

    Shingles are `size` successive words in lower case; a shorter text is one
    shingle, and a text without words has none and stands alone. Documents of
    one component are linked, directly or through others; component_id is
    their least doc_id and keeper that document's identity. Null ids count
    only where a component has no other.
    """
    scanned = saved(sketches(docs, size))
    classes = saved(scanned.where("n_shingles > 0").groupBy("content").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "identity")).alias("least"),
        F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch"))
        .select("content", "least", "least.identity", "n_shingles", "sketch"))
    roots = connected_components(_confirmed(docs, classes, _nearby(classes), size, similarity))
    named = classes.join(roots, classes["content"] == roots["node"], "left").select(
        "content", "least", F.coalesce("root", "content").alias("root"))
    leaders = named.groupBy("root").agg(F.min("least").alias("leader"))
    leaders = saved(named.join(leaders, "root").select(
        "content", F.col("leader.doc_id").alias("component_id"), F.col("leader.identity").alias("keeper")))
    alone = F.col("n_shingles") == 0
    return scanned.drop("sketch").join(leaders, "content", "left").select(
        "doc_id", "identity", "n_shingles", F.when(alone, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
        F.when(alone, F.col("identity")).otherwise(F.col("keeper")).alias("keeper"))


def without_near_duplicates(docs: DataFrame, size: int = 5, similarity: float = SIMILARITY) -> DataFrame:
    """One document of each group, with its own columns; rows repeated with id and text stay once.

    Only rows that may be copies are shuffled: a bitmap of their identities
    tells most others, which stay where they are, texts and all.
    """
    groups = near_duplicate_groups(docs, size, similarity).select("identity", (F.col("identity") == F.col("keeper")).alias("keeps"))
    copies = saved(groups.groupBy("identity").agg(F.first("keeps").alias("keeps"), F.count("*").alias("rows"))
                   .where("rows > 1 or not keeps").select("identity", "keeps"))
    marks = membership(copies, "identity")

    @F.pandas_udf("boolean")
    def suspect(identity: pd.Series) -> pd.Series:
        return pd.Series(passes(marks, identity.to_numpy()))

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), identity_of(docs).alias("identity"))
    asked = rows.where(suspect("identity")).join(copies.where("not keeps"), "identity", "left_anti")
    return rows.where(~suspect("identity")).union(
        asked.groupBy("identity").agg(F.first("row").alias("row")).select("row", "identity")).select(
        *[F.col(f"row.`{c}`").alias(c) for c in docs.columns])


def document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate component of every document, over two-word shingles."""
    return near_duplicate_groups(documents(spark, tables), size=2).select(
        "doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
