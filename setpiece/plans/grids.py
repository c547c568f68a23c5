"""Pitch grids: expected threat (xT) and per-team delivery target clusters."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from setpiece.functions import geometry as G
from setpiece.operators.dedupe import distinct_events
from setpiece.plans.corners import analysis_for
from setpiece.session import shared_dir
from setpiece.sources.tables import read_events

# 10-metre cells: 12 along x (0-120), 8 along y (0-80).
CELLS_X, CELLS_Y, CELL_M = 12, 8, 10.0
XT_TOLERANCE = 1e-12

XT_SCHEMA = "cell_x int, cell_y int, actions long, shot_prob double, move_prob double, xt double"


def _xt_solver(tol: float):
    """Grouped-map function solving the xT fixed point on the aggregated counts.

    Its input is at most 96 x 96 transition rows plus 96 cell rows whatever
    the size of the event table. Built as a closure so Spark ships it by value.
    """

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        n = CELLS_X * CELLS_Y
        actions, shots, goals, moves = (np.zeros(n) for _ in range(4))
        trans = np.zeros((n, n))
        for r in pdf.itertuples(index=False):
            c = int(r.cell_x) * CELLS_Y + int(r.cell_y)
            actions[c] += r.actions
            shots[c] += r.shots
            goals[c] += r.goals
            moves[c] += r.moves
            if r.moves:
                trans[c, int(r.to_x) * CELLS_Y + int(r.to_y)] += r.moves
        with np.errstate(divide="ignore", invalid="ignore"):
            s = np.where(actions > 0, shots / np.maximum(actions, 1), 0.0)
            g = np.where(shots > 0, goals / np.maximum(shots, 1), 0.0)
            m = np.where(actions > 0, moves / np.maximum(actions, 1), 0.0)
            row = trans.sum(axis=1)
            t = np.divide(trans, row[:, None], out=np.zeros_like(trans), where=row[:, None] > 0)
        xt = np.zeros(n)
        while True:
            new = s * g + m * (t @ xt)
            done = np.max(np.abs(new - xt)) <= tol
            xt = new
            if done:
                break
        idx = np.arange(n)
        return pd.DataFrame({
            "cell_x": (idx // CELLS_Y).astype("int32"), "cell_y": (idx % CELLS_Y).astype("int32"),
            "actions": actions.astype("int64"), "shot_prob": s, "move_prob": m, "xt": xt,
        })

    return solve


def pitch_actions(events: DataFrame, *extra: str) -> DataFrame:
    """Shots, passes and carries with a location: their cell and, for moves that keep the ball, the cell they end in."""
    ev = distinct_events(
        events
        .where(F.col("location_x").isNotNull() & F.col("location_y").isNotNull()
               & F.col("type_name").isin("Shot", "Pass", "Carry"))
        .select("id", "type_name", "location_x", "location_y", "pass_end_location_x", "pass_end_location_y",
                "pass_outcome_name", "carry_end_location_x", "carry_end_location_y", "shot_outcome_name", *extra)
    )
    end_x = F.when(F.col("type_name") == "Pass", F.col("pass_end_location_x")).otherwise(F.col("carry_end_location_x"))
    end_y = F.when(F.col("type_name") == "Pass", F.col("pass_end_location_y")).otherwise(F.col("carry_end_location_y"))
    is_move = (
        ((F.col("type_name") == "Carry") | ((F.col("type_name") == "Pass") & F.col("pass_outcome_name").isNull()))
        & end_x.isNotNull() & end_y.isNotNull()
    )
    return ev.select(
        G.cell(F.col("location_x"), CELL_M, CELLS_X - 1).alias("cell_x"),
        G.cell(F.col("location_y"), CELL_M, CELLS_Y - 1).alias("cell_y"),
        F.when(is_move, G.cell(end_x, CELL_M, CELLS_X - 1)).alias("to_x"),
        F.when(is_move, G.cell(end_y, CELL_M, CELLS_Y - 1)).alias("to_y"),
        F.col("type_name"), F.col("shot_outcome_name"), is_move.alias("is_move"), *extra,
    )


def threat_grid(actions: DataFrame) -> DataFrame:
    """Expected threat of each cell from rows of pitch_actions.

    Spark counts actions per cell and, for moves, the cell they end in, with
    partial aggregation over one scan; the value iteration then runs once on those bounded
    counts (96 cells) in a single grouped task.
    """
    counts = actions.groupBy("cell_x", "cell_y", "to_x", "to_y").agg(
        F.count(F.lit(1)).alias("actions"),
        F.count(F.when(F.col("type_name") == "Shot", 1)).alias("shots"),
        F.count(F.when((F.col("type_name") == "Shot") & (F.col("shot_outcome_name") == "Goal"), 1)).alias("goals"),
        F.count(F.when(F.col("is_move"), 1)).alias("moves"),
    )
    return counts.groupBy(F.lit(0).alias("_grid")).applyInPandas(_xt_solver(XT_TOLERANCE), XT_SCHEMA)


def expected_threat_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected threat of every 10-metre pitch cell from ball movement and shot conversion."""
    return threat_grid(pitch_actions(read_events(spark, tables_dir)))


def player_threat_added(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each player's passes and carries raise and lower the expected threat of the ball's position.

    Moves are first counted per player, start and end cell; the grid of 96
    cells is then looked up at both ends.
    """
    events = read_events(spark, tables_dir)
    xt = F.broadcast(threat_grid(pitch_actions(events)).select("cell_x", "cell_y", "xt"))
    moves = pitch_actions(events, "player_id").where(F.col("is_move") & F.col("player_id").isNotNull()).groupBy(
        "player_id", "cell_x", "cell_y", "to_x", "to_y").agg(F.count(F.lit(1)).alias("n"))
    change = (
        moves.join(xt.withColumnRenamed("xt", "start_xt"), ["cell_x", "cell_y"])
        .join(xt.toDF("to_x", "to_y", "end_xt"), ["to_x", "to_y"])
        .withColumn("change", (F.col("end_xt") - F.col("start_xt")) * F.col("n"))
    )
    return change.groupBy("player_id").agg(
        F.sum("n").alias("moves"), F.sum(F.greatest("change", F.lit(0.0))).alias("threat_gained"),
        F.sum(F.least("change", F.lit(0.0))).alias("threat_lost"))


# Target areas per team of delivery_target_clusters. Averages added up in another order differ by less than SETTLED_M.
CLUSTERS = 3
MAX_ROUNDS = 1000
SETTLED_M = 1e-9
CENTER_QUANTILES = (1 / 6, 1 / 2, 5 / 6)


def delivery_target_clusters(spark: SparkSession, tables_dir: str, focal: str | None = None) -> DataFrame:
    """Typical target areas of each team's corner deliveries: k-means (k=3) on end points, per team.

    Lloyd's iterations are DataFrame operations: points are assigned to the
    nearest of their team's centres (a join on team against k rows per team)
    and centres are re-averaged with a grouped aggregate, so no team's
    deliveries are ever gathered in one task. Initial centres are the
    end_y quantiles at 1/6, 1/2 and 5/6 at the team's median end_x. The
    delivery points are computed once and checkpointed to the shared
    folder; the centre table is checkpointed every round, which keeps the
    plan short, and convergence is a distributed count of moved centres.
    Rounds go on until no centre moves; MAX_ROUNDS without that are an error.
    """
    shared_dir(spark)
    pts = (
        analysis_for(spark, tables_dir, focal, with_frames=False).corner_rows
        .where(F.col("end_x").isNotNull() & F.col("end_y").isNotNull() & F.col("taker_team").isNotNull())
        .select(F.col("taker_team").alias("team"), "corner_id", "end_x", "end_y")
        .checkpoint(eager=True)
    )
    init = pts.groupBy("team").agg(
        F.percentile_approx("end_x", 0.5).alias("cx"),
        F.percentile_approx("end_y", list(CENTER_QUANTILES)).alias("cys"),
    )
    centres = (
        init.select("team", F.posexplode("cys").alias("cluster", "cy"), "cx")
        .select("team", F.col("cluster").cast("int").alias("cluster"), "cx", "cy")
        .checkpoint(eager=True)
    )
    for _ in range(MAX_ROUNDS):
        assigned = _assign(pts, centres)
        new = (
            assigned.groupBy("team", "cluster")
            .agg(F.avg("end_x").alias("cx"), F.avg("end_y").alias("cy"))
            .checkpoint(eager=True)
        )
        old = centres.select("team", "cluster", F.col("cx").alias("_ocx"), F.col("cy").alias("_ocy"))
        moved = (
            new.join(old, ["team", "cluster"], "left")
            .where(~(_same("cx", "_ocx") & _same("cy", "_ocy")))
            .count()
        )
        centres = new
        if moved == 0:
            break
    else:
        raise RuntimeError(f"the target areas have not settled after {MAX_ROUNDS} rounds")
    final = _assign(pts, centres)
    out = final.groupBy("team", "cluster").agg(
        F.count(F.lit(1)).alias("corners"), F.avg("end_x").alias("center_x"), F.avg("end_y").alias("center_y")
    )
    return out.select("team", F.col("cluster").cast("int").alias("cluster"), "center_x", "center_y", "corners")


def _same(new: str, old: str) -> Column:
    return F.col(new).eqNullSafe(F.col(old)) | (F.abs(F.col(new) - F.col(old)) <= SETTLED_M)


def _assign(pts: DataFrame, centres: DataFrame) -> DataFrame:
    """Each point with the cluster id of its team's nearest centre (ties: lowest id)."""
    per_team = centres.groupBy("team").agg(F.collect_list(F.struct("cluster", "cx", "cy")).alias("cs"))
    joined = pts.join(per_team, "team", "inner")
    dists = F.transform(
        "cs",
        lambda c: F.struct(
            ((F.col("end_x") - c["cx"]) ** 2 + (F.col("end_y") - c["cy"]) ** 2).alias("d"), c["cluster"].alias("cluster")
        ),
    )
    return joined.select("team", "corner_id", "end_x", "end_y", F.array_min(dists)["cluster"].alias("cluster"))
