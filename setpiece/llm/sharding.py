"""Cut a corpus into shards of nearly equal bytes that keep equal texts together.

Texts are ordered by a 64-bit hash, so a text's place in the order needs no
sort and a document's shard is found from the cut points alone. Equal texts
form one atomic group. The smallest capacity that lets consecutive groups
fill the shards is found by binary search, each capacity checked greedily.
Of all cuts within that capacity, those with the least sum of squared shard
sizes are taken, so one very large group leaves the other shards equal.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from setpiece.llm.tables import column, documents, replaced, saved, small

SHARDS = 16
FIRST_BITS = 14
MORE_BITS = 8
LIGHT = 64
"""A range of more than the bytes of a shard, divided by this, is refined before any cut is sought."""
ROWS_PER_BLOCK = 100_000


def text_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text plus one for its separator; a null text has only that."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def _ranges(sizes: DataFrame, bits: int, within: list[tuple[int, int]] | None = None) -> np.ndarray:
    """First key, last key and bytes (rows of the result) of each non-empty range of keys equal in `bits` bits.

    With `within`, only keys between one of these pairs count; the pairs are
    joined as a small table on the coarse range that they lie in.
    """
    if within is not None:
        spark = sizes.sparkSession
        wanted = spark.createDataFrame([(a >> (64 - FIRST_BITS), a, b) for a, b in within], "coarse long, first long, last long")
        sizes = sizes.join(F.broadcast(wanted), (F.shiftright("place", 64 - FIRST_BITS) == F.col("coarse"))
                           & F.col("place").between(F.col("first"), F.col("last")), "left_semi")
    rows = (
        sizes.groupBy(F.shiftright("place", 64 - bits).alias("range"))
        .agg(F.min("place").alias("low"), F.max("place").alias("high"), F.sum("size").alias("size"))
    ).toArrow()
    return np.stack([rows.column(c).to_numpy() for c in ("low", "high", "size")]).astype(np.int64)


def _fill(ends: np.ndarray, open_ended: np.ndarray, capacity: int, shards: int, split: bool) -> np.ndarray:
    """Greedy byte offsets where shards end; with split, a range of many groups may be cut anywhere."""
    cuts, at = [], 0
    for _ in range(shards):
        k = int(np.searchsorted(ends, at + capacity, side="right"))
        if k == len(ends):
            at = int(ends[-1])
        else:
            known = int(ends[k - 1]) if k else 0
            at = at + capacity if split and open_ended[k] else max(at, known)
        cuts.append(at)
    return np.array(cuts)


def _least_capacity(ends: np.ndarray, open_ended: np.ndarray, shards: int, split: bool) -> int:
    low, high = -(-int(ends[-1]) // shards), int(ends[-1])
    while low < high:
        middle = (low + high) // 2
        if _fill(ends, open_ended, middle, shards, split)[-1] >= ends[-1]:
            high = middle
        else:
            low = middle + 1
    return low


def _even_cuts(ends: np.ndarray, capacity: int, shards: int) -> np.ndarray:
    """First range of each shard but the first, for shards within the capacity that are as equal as can be.

    The best cut before a place never moves back as the place moves on, so
    places are solved from coarse to fine, each between its neighbours' cuts.
    """
    at = np.concatenate([[0], ends])
    early, late = [len(ends)], [0]
    for _ in range(shards):
        early.append(int(np.searchsorted(at, at[early[-1]] - capacity, side="left")))
        late.append(int(np.searchsorted(at, at[late[-1]] + capacity, side="right")) - 1)
    early.reverse()
    cost, chosen = np.zeros(1), []
    for shard in range(1, shards + 1):
        base, places = early[shard - 1], np.arange(early[shard], late[shard] + 1)
        low = np.maximum(np.searchsorted(at, at[places] - capacity, side="left"), base)
        high = np.minimum(places, late[shard - 1])
        best, total = np.zeros(len(places), np.int64), np.zeros(len(places))
        step = 1 << len(places).bit_length()
        while step:
            now = np.arange(step - 1, len(places), 2 * step)
            after = now + step
            first = np.where(now >= step, np.maximum(low[now], best[now - step]), low[now])
            last = np.where(after < len(places), np.minimum(high[now], best[np.minimum(after, len(places) - 1)]), high[now])
            many = last - first + 1
            begin = np.cumsum(many) - many
            cut = np.arange(many.sum()) - np.repeat(begin - first, many)
            sums = cost[cut - base] + ((at[np.repeat(places[now], many)] - at[cut]) / ends[-1]) ** 2
            if len(now):
                total[now] = np.minimum.reduceat(sums, begin)
                hits = np.flatnonzero(sums == np.repeat(total[now], many))
                best[now] = cut[hits[np.searchsorted(hits, begin + many) - 1]]
            step //= 2
        cost = total
        chosen.append((early[shard], best))
    cuts = [len(ends)]
    for first, best in reversed(chosen[1:]):
        cuts.append(int(best[cuts[-1] - first]))
    return np.array(cuts[:0:-1], np.int64)


def cut_points(sizes: DataFrame, shards: int = SHARDS) -> list[int]:
    """First place of each shard but the first, for rows of (place, size).

    Group sizes are first summed over ranges of places. Ranges of much size
    are summed again over finer ones until each is light or a single group,
    so that a very large group stands alone. Then only the ranges that a cut
    may fall into are refined, until the capacity found with all known group
    ends equals the one found if ranges could be cut anywhere. What is held
    here depends on the shard count, not the rows.
    """
    bits = FIRST_BITS
    ranges = _ranges(sizes, bits)
    while ranges.size:
        ranges = ranges[:, np.argsort(ranges[0])]
        low, high, size = ranges
        ends, open_ended = np.cumsum(size), low < high
        touched = open_ended & (size > ends[-1] // (shards * LIGHT))
        if not touched.any():
            best = _least_capacity(ends, open_ended, shards, False)
            least = _least_capacity(ends, open_ended, shards, True)
            early, late = _fill(ends, open_ended, least, shards, False), _fill(ends, open_ended, best, shards, True)
            for a, b in zip(early, late):
                touched[np.searchsorted(ends, a, side="right"):np.searchsorted(ends, b, side="left") + 1] = True
            touched &= open_ended
            if best == least or not touched.any():
                return [int(low[k]) for k in _even_cuts(ends, best, shards) if k < len(low)]
        bits = min(64, bits + MORE_BITS)
        finer = _ranges(sizes, bits, [(int(a), int(b)) for a, b in zip(low[touched], high[touched])])
        ranges = np.concatenate([ranges[:, ~touched], finer], axis=1)
    return []


def shard_documents(docs: DataFrame, shards: int = SHARDS, text: str = "text") -> DataFrame:
    """All rows and columns with `shard`, from 0; shards hold nearly equal bytes.

    Equal texts share a shard; null texts are one such group of size 1 each.
    A column already named `shard` gives way. An empty table stays empty.
    """
    sizes = saved(docs.select(F.xxhash64(F.col(text)).alias("place"), text_bytes(F.col(text)).alias("size")))
    return replaced(docs, shard=_shard(F.xxhash64(F.col(text)), cut_points(sizes, shards)))


def _shard(place: Column, cuts: list[int]) -> Column:
    return reduce(Column.__add__, [(place >= c).cast("int") for c in cuts], F.lit(0))


def number_rows(rows: DataFrame, group: str, key: str) -> DataFrame:
    """Rows with `slot`, gapless from 0 in each group, without sorting a group in one task.

    Rows are dealt to blocks by a hash; slots count within a block, after the
    rows of the group's earlier blocks.
    """
    blocks = 64 + rows.count() // ROWS_PER_BLOCK
    rows = rows.withColumn("block", F.pmod(F.xxhash64(key), F.lit(blocks)))
    counts = rows.groupBy(group, "block").count()
    before = counts.select(
        group, "block",
        (F.sum("count").over(Window.partitionBy(group).orderBy("block")) - F.col("count")).alias("before"))
    within = F.row_number().over(Window.partitionBy(group, "block").orderBy(key)) - 1
    return (rows.withColumn("within", within).join(small(before), [group, "block"])
            .withColumn("slot", F.col("before") + F.col("within")).drop("block", "before", "within"))


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Shard and slot of every document, with its size and text checksum."""
    docs = documents(spark, tables)
    rows = saved(docs.select(
        column(docs, "doc_id", "long").alias("doc_id"), text_bytes(F.col("text")).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.xxhash64("text").alias("place")))
    placed = rows.withColumn("shard", _shard(F.col("place"), cut_points(rows)))
    return number_rows(placed, "shard", "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
