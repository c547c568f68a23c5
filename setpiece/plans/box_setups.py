"""How players stand when a corner is taken: space, marking and similar setups.

A frame holds the players visible at one event, at most two teams' worth, so
each corner's players fit one row. Spark brings them together; the geometry
of a single corner is worked out on that row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from setpiece.functions import geometry as G
from setpiece.plans.corners import CornerAnalysis, analysis_for

ALIKE_M = 1e-9
"""Two distances that differ by less are equal."""


def corner_players(analysis: CornerAnalysis, in_box: bool) -> DataFrame:
    """corner_id, side, teammate, x and y of the distinct frame rows at corners; with in_box, outfield players there."""
    c, frames = analysis.cfg, analysis.frames.where("teammate is not null and location_x is not null and location_y is not null")
    if in_box:
        frames = frames.where(G.in_box(F.col("location_x"), F.col("location_y"), c.box_min_x, c.box_y_range) & (~F.col("keeper")))
    corners = analysis.corner_rows.select("corner_id", "side")
    return frames.distinct().join(corners, F.col("event_uuid") == F.col("corner_id")).select(
        "corner_id", "side", "teammate", F.col("location_x").alias("x"), F.col("location_y").alias("y"))


def _per_corner(players: DataFrame) -> DataFrame:
    return players.groupBy("corner_id").agg(F.sort_array(F.collect_list(F.struct("teammate", "x", "y"))).alias("players"))


def _sides(players: list[dict]) -> tuple[np.ndarray, np.ndarray]:
    """Locations of attackers and of defenders."""
    return tuple(np.array([(p["x"], p["y"]) for p in players if p["teammate"] == side]).reshape(-1, 2) for side in (True, False))


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.hypot(*(a[:, None] - b[None]).transpose(2, 0, 1))


# ---- space --------------------------------------------------------------------------------
def space_control(players: DataFrame, x_range: tuple[int, int] = (102, 120), y_range: tuple[int, int] = (18, 62)) -> DataFrame:
    """Share of the box's test points, one a square metre, that are nearest to a player of either side.

    Points equally far from both sides are contested.
    """
    points = np.array([(x + 0.5, y + 0.5) for x in range(*x_range) for y in range(*y_range)])

    def shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in batch.column("players").to_pylist():
                near = [_distances(side, points).min(0, initial=np.inf) for side in _sides(row)]
                with np.errstate(invalid="ignore"):
                    lead = near[1] - near[0]
                out.append([(lead > ALIKE_M).mean(), (lead < -ALIKE_M).mean(), (np.abs(lead) <= ALIKE_M).mean()])
            out = np.array(out).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays([batch.column("corner_id"), *[pa.array(c) for c in out.T]],
                                             ["corner_id", "attacking_share", "defending_share", "contested_share"])

    return _per_corner(players).mapInArrow(
        shares, "corner_id string, attacking_share double, defending_share double, contested_share double")


def corner_space_control(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of the penalty area each side controls when a corner is taken."""
    return space_control(corner_players(analysis_for(spark, tables_dir), in_box=False))


# ---- marking ------------------------------------------------------------------------------
def cheapest_pairs(cost: np.ndarray) -> list[tuple[int, int]]:
    """Row and column of each pair of the one-to-one assignment of least total cost.

    Rows are added one by one; each takes the path of least added cost
    through the pairs made so far.
    """
    if cost.shape[0] > cost.shape[1]:
        return [(i, j) for j, i in cheapest_pairs(cost.T)]
    rows, columns = cost.shape
    row_price, column_price = np.zeros(rows), np.zeros(columns)
    owner = np.full(columns, -1)
    for row in range(rows):
        slack, came, open_ = np.full(columns, np.inf), np.full(columns, -1), np.ones(columns, bool)
        at, column = row, -1
        reached = []
        while True:
            offer = cost[at] - row_price[at] - column_price
            better = open_ & (offer < slack)
            slack[better], came[better] = offer[better], column
            nearest = int(np.where(open_, slack, np.inf).argmin())
            step = slack[nearest]
            row_price[row] += step
            for j in reached:
                row_price[owner[j]] += step
                column_price[j] -= step
            slack[open_] -= step
            open_[nearest] = False
            reached.append(nearest)
            column = nearest
            if owner[column] < 0:
                break
            at = owner[column]
        while column >= 0:
            owner[column] = owner[came[column]] if came[column] >= 0 else row
            column = came[column]
    return [(int(i), j) for j, i in enumerate(owner) if i >= 0]


MARKING_SCHEMA = ("corner_id string, attacker_x double, attacker_y double, defender_x double, defender_y double, "
                  "distance_m double, total_m double")


def marking_pairs(players: DataFrame) -> DataFrame:
    """Each attacker with the defender who marks it, so that all distances together are least."""

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in MARKING_SCHEMA.split(", ")]
        for batch in batches:
            out = []
            for corner, row in zip(batch.column("corner_id").to_pylist(), batch.column("players").to_pylist()):
                attackers, defenders = _sides(row)
                far = _distances(attackers, defenders)
                marker = dict(cheapest_pairs(far)) if far.size else {}
                total = float(sum(far[i, j] for i, j in marker.items()))
                for i, (x, y) in enumerate(attackers.tolist()):
                    j = marker.get(i)
                    out.append((corner, x, y, *(defenders[j].tolist() + [float(far[i, j])] if j is not None else [None] * 3), total))
            columns = list(zip(*out)) or [()] * len(names)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.string() if n == "corner_id" else pa.float64()) for n, c in zip(names, columns)], names)

    return _per_corner(players).mapInArrow(pairs, MARKING_SCHEMA)


def corner_marking_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who marks whom in the box at each corner, and which attackers are free."""
    players = corner_players(analysis_for(spark, tables_dir), in_box=True)
    finite = [F.abs(F.col(c)) < float("inf") for c in ("x", "y")]
    return marking_pairs(players.where(finite[0] & finite[1] & ~F.isnan("x") & ~F.isnan("y")))


# ---- similar setups -----------------------------------------------------------------------
SIMILAR = 5
ORDERS = 16
"""Orders of all setups; setups with much in common are close in most of them."""
REACH = 24
"""Setups before and after each one that it is compared with, in each order."""
DRAWS = 8
_CELL = 100


def setup_cells(players: DataFrame, analysis: CornerAnalysis) -> DataFrame:
    """corner_id and cells: side and zone of every player as a number, sorted, corners from the right mirrored."""
    y = F.when(F.col("side") == "Right", 80 - F.col("y")).otherwise(F.col("y"))
    zones = [G.edges_at_or_below(v, analysis.cfg.zone_edges(axis)) for v, axis in ((F.col("x"), "x"), (y, "y"))]
    cell = (F.col("teammate").cast("int") * _CELL + zones[0]) * _CELL + zones[1]
    return players.groupBy("corner_id").agg(F.sort_array(F.collect_list(cell)).alias("cells"))


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    return values ^ (values >> np.uint64(29))


def _ordered(setups: DataFrame) -> DataFrame:
    """Every setup once for each order, with its place: the least of its players under DRAWS random rankings.

    Two setups agree on a draw with the chance of their overlap, so the more
    players they share, the longer their places agree from the start.
    """

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        draws = _mixed(np.arange(1, ORDERS * DRAWS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        for whole in batches:
            for start in range(0, whole.num_rows, 1000):
                batch = whole.slice(start, 1000)
                cells = batch.column("cells")
                many = np.array([len(c) for c in cells])
                flat = cells.flatten().to_numpy().astype(np.uint64)
                first = np.cumsum(many) - many
                same = np.ones(len(flat), bool)
                same[1:] = flat[1:] != flat[:-1]
                same[first] = True
                # The second player in a cell is another token than the first.
                again = np.arange(len(flat)) - np.maximum.accumulate(np.where(same, np.arange(len(flat)), 0))
                token = _mixed((flat * np.uint64(32) + again.astype(np.uint64)) * np.uint64(0xC2B2AE3D27D4EB4F))
                least = np.minimum.reduceat(_mixed(token[:, None] ^ draws), first, axis=0) >> np.uint64(48)
                keys = least.astype(">u2").reshape(len(many) * ORDERS, DRAWS)
                row = pa.array(np.repeat(np.arange(len(many)), ORDERS))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.tile(np.arange(ORDERS, dtype=np.int32), len(many))), pa.array([k.tobytes() for k in keys], pa.binary()),
                     cells.take(row)], ["order", "place", "cells"])

    return setups.select("cells").mapInArrow(places, "order int, place binary, cells array<int>")


def _near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SIMILAR nearest of the REACH setups before and after each one, with exact distances."""
    kept, dense, order = None, None, None

    def found() -> pa.RecordBatch:
        n = len(order)
        far = np.full((n, 2 * REACH), np.iinfo(np.int32).max, np.int32)
        for k in range(1, min(REACH, n - 1) + 1):
            gap = np.abs(dense[k:] - dense[:-k]).sum(1, dtype=np.int32)
            gap[order[k:] != order[:-k]] = np.iinfo(np.int32).max
            far[k:, k - 1] = gap
            far[:-k, REACH + k - 1] = gap
        best = np.argsort(far, axis=1, kind="stable")[:, :SIMILAR]
        one, other = np.repeat(np.arange(n), SIMILAR), best.ravel()
        gap = far[one, other]
        other = np.where(other < REACH, one - other - 1, one + other - REACH + 1)
        real = gap < np.iinfo(np.int32).max
        return pa.RecordBatch.from_arrays(
            [kept.take(pa.array(one[real])), kept.take(pa.array(other[real])), pa.array(gap[real].astype(np.int64))],
            ["cells", "near_cells", "distance"])

    for batch in batches:
        cells = batch.column("cells")
        rows = np.zeros((batch.num_rows, 2 * 12 * 17), np.int8)
        flat = cells.flatten().to_numpy()
        owner = np.repeat(np.arange(batch.num_rows), [len(c) for c in cells])
        np.add.at(rows, (owner, (flat // _CELL // _CELL * 12 + flat // _CELL % _CELL) * 17 + flat % _CELL), 1)
        if kept is None:
            kept, dense, order = cells, rows, batch.column("order").to_numpy()
        else:
            kept = pa.concat_arrays([kept.slice(max(0, len(kept) - REACH)), cells])
            dense = np.concatenate([dense[-REACH:], rows])
            order = np.concatenate([order[-REACH:], batch.column("order").to_numpy()])
        yield found()


def similar_setups(setups: DataFrame) -> DataFrame:
    """corner_id, rank, similar_corner_id and distance of the SIMILAR most similar other corners.

    Equal setups are one row first, with a few corners that show it, so the
    most common setup costs no more than any other. The rest are sorted in
    several random orders in which similar ones are neighbours.
    """
    member = F.row_number().over(Window.partitionBy("cells").orderBy("corner_id"))
    shown = (setups.withColumn("k", member).where(F.col("k") <= SIMILAR + 1)
             .groupBy("cells").agg(F.sort_array(F.collect_list("corner_id")).alias("shown")))
    ordered = _ordered(shown).repartitionByRange("order", "place").sortWithinPartitions("order", "place")
    near = ordered.mapInArrow(_near, "cells array<int>, near_cells array<int>, distance long")
    best = (near.groupBy("cells").agg(F.collect_set(F.struct("distance", "near_cells")).alias("near"))
            .select("cells", F.explode(F.slice(F.sort_array("near"), 1, SIMILAR)).alias("near")))
    others = (best.join(shown.select(F.col("cells").alias("near_cells"), "shown"), F.col("near.near_cells") == F.col("near_cells"))
              .select("cells", F.col("near.distance").alias("distance"), "shown"))
    own = shown.select("cells", F.lit(0).cast("long").alias("distance"), "shown")
    lists = own.union(others).groupBy("cells").agg(F.sort_array(F.flatten(F.collect_list(
        F.transform("shown", lambda c: F.struct(F.col("distance").alias("distance"), c.alias("id")))))).alias("all"))
    rows = setups.join(lists, "cells").select("corner_id", F.posexplode(
        F.slice(F.filter("all", lambda c: c["id"] != F.col("corner_id")), 1, SIMILAR)).alias("at", "near"))
    return rows.select("corner_id", (F.col("at") + 1).alias("rank"), F.col("near.id").alias("similar_corner_id"),
                       F.col("near.distance").alias("distance"))


def similar_corner_setups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each corner, the five others whose players stood most alike in the box."""
    analysis = analysis_for(spark, tables_dir)
    return similar_setups(setup_cells(corner_players(analysis, in_box=True), analysis))
