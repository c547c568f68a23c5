"""Passing: player records, pressure, pass networks, network rank and routes."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from setpiece.functions import geometry as G
from setpiece.operators.dedupe import distinct_events
from setpiece.sources.tables import read_events



def completed() -> Column:
    return F.col("pass_outcome_name").isNull()


def distinct_passes(spark: SparkSession, tables_dir: str, condition=None) -> DataFrame:
    ev = read_events(spark, tables_dir).where(F.col("type_name") == "Pass")
    if condition is not None:
        ev = ev.where(condition)
    return ev.dropDuplicates(["id"])


def player_passing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Season passing record of every player: volume, completion, length and corners taken."""
    agg = distinct_passes(spark, tables_dir, F.col("player_id").isNotNull()).groupBy("player_id").agg(
        F.count(F.lit(1)).alias("passes"),
        F.count(F.when(completed(), 1)).alias("completed"),
        F.avg("pass_length").alias("mean_length"),
        F.count(F.when(F.col("pass_type_name") == "Corner", 1)).alias("corners"),
    )
    return agg.select(
        "player_id", "passes", "completed", (F.col("completed") / F.col("passes")).alias("completion"),
        "mean_length", "corners",
    )


def pressure_pass_completion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each team's pass completion under pressure against without pressure."""
    pressed = F.coalesce(F.col("under_pressure"), F.lit(False))
    agg = distinct_passes(spark, tables_dir).groupBy("team_id").agg(
        F.count(F.when(pressed, 1)).alias("pressed_passes"),
        F.count(F.when(pressed & completed(), 1)).alias("pressed_completed"),
        F.count(F.when(~pressed, 1)).alias("free_passes"),
        F.count(F.when(~pressed & completed(), 1)).alias("free_completed"),
    )

    def rate(done, total):
        return F.when(F.col(total) > 0, F.col(done) / F.col(total))

    return agg.select(
        "team_id", "pressed_passes", "pressed_completed", rate("pressed_completed", "pressed_passes").alias("pressed_rate"),
        "free_passes", "free_completed", rate("free_completed", "free_passes").alias("free_rate"),
    )


LINK_COLUMNS = ["id", "match_id", "event_index", "team_id", "type_name", "pass_outcome_name", "player_id"]


def pass_links(events: DataFrame) -> DataFrame:
    """Completed passes whose next event in the match is a teammate's ball receipt."""
    w = Window.partitionBy("match_id").orderBy("event_index", "id")
    nxt = events.select(
        "match_id", "team_id", "type_name", "pass_outcome_name", "player_id",
        F.lead("type_name").over(w).alias("next_type"),
        F.lead("team_id").over(w).alias("next_team"),
        F.lead("player_id").over(w).alias("next_player"),
    )
    return nxt.where(
        (F.col("type_name") == "Pass")
        & completed()
        & F.col("player_id").isNotNull()
        & (F.col("next_type") == "Ball Receipt*")
        & (F.col("next_team") == F.col("team_id"))
        & F.col("next_player").isNotNull()
    ).select("match_id", "team_id", F.col("player_id").alias("passer_id"), F.col("next_player").alias("receiver_id"))


def pass_network(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed passes between pairs of teammates in each match."""
    links = pass_links(distinct_events(read_events(spark, tables_dir).select(*LINK_COLUMNS)))
    return links.groupBy("match_id", "team_id", "passer_id", "receiver_id").agg(F.count(F.lit(1)).alias("passes"))


PAGERANK_SCHEMA = "team_id long, player_id long, rank double"


# Damping factor and L1 convergence tolerance of player_pass_rank.
PAGERANK_DAMPING = 0.85
PAGERANK_TOLERANCE = 1e-12


def pagerank_per_group(group_col: str, node_col: str, damping: float, tol: float):
    """Grouped-map function ranking one weighted graph per group.

    Built as a closure so Spark ships it by value to Python workers.
    Input rows: group_col, passer_id, receiver_id, passes.
    """

    def rank_group(pdf: pd.DataFrame) -> pd.DataFrame:
        players = np.unique(np.concatenate([pdf["passer_id"].to_numpy(), pdf["receiver_id"].to_numpy()]))
        idx = {p: i for i, p in enumerate(players)}
        n = len(players)
        w = np.zeros((n, n))
        for q, p, c in zip(pdf["passer_id"], pdf["receiver_id"], pdf["passes"]):
            w[idx[q], idx[p]] += c
        out = w.sum(axis=1)
        dangling = out == 0
        trans = np.divide(w, out[:, None], out=np.zeros_like(w), where=out[:, None] > 0)
        rank = np.full(n, 1.0 / n)
        while True:
            new = (1 - damping) / n + damping * (rank @ trans + rank[dangling].sum() / n)
            done = np.abs(new - rank).sum() < tol
            rank = new
            if done:
                break
        return pd.DataFrame({group_col: pdf[group_col].iloc[0], node_col: players.astype("int64"), "rank": rank})

    return rank_group


def player_pass_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Importance of each player in their team's passing network, by PageRank.

    Links are summed per (team, passer, receiver) by Spark first, so each
    team's group holds at most squad-size squared rows however many matches
    the archive covers; each team's graph is ranked in its own task.
    """
    links = pass_links(distinct_events(read_events(spark, tables_dir).select(*LINK_COLUMNS)))
    edges = links.groupBy("team_id", "passer_id", "receiver_id").agg(F.count(F.lit(1)).alias("passes"))
    rank_team = pagerank_per_group("team_id", "player_id", PAGERANK_DAMPING, PAGERANK_TOLERANCE)
    return edges.groupBy("team_id").applyInPandas(rank_team, PAGERANK_SCHEMA)


# Routes reported by frequent_pass_routes: share of all passes at least this.
ROUTE_MIN_SHARE = 0.005


def frequent_pass_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most frequent pass routes between 10-metre cells, in one aggregation pass.

    The route key space is fixed (96 x 96 cells), so the grouped count is a
    bounded map-side partial aggregate; counts are exact, which meets any
    approximate-share tolerance, and the share threshold is applied against
    the total taken by a window over those bounded route counts, so the
    events are scanned once.
    """
    passes = distinct_passes(
        spark,
        tables_dir,
        F.col("location_x").isNotNull() & F.col("location_y").isNotNull()
        & F.col("pass_end_location_x").isNotNull() & F.col("pass_end_location_y").isNotNull(),
    )
    routes = passes.groupBy(
        G.cell(F.col("location_x"), 10.0, 11).alias("from_x"),
        G.cell(F.col("location_y"), 10.0, 7).alias("from_y"),
        G.cell(F.col("pass_end_location_x"), 10.0, 11).alias("to_x"),
        G.cell(F.col("pass_end_location_y"), 10.0, 7).alias("to_y"),
    ).agg(F.count(F.lit(1)).alias("passes"))
    # At most 96 x 96 route rows meet in the window that totals them.
    total = F.sum("passes").over(Window.partitionBy())
    return routes.withColumn("_total", total).where(F.col("passes") >= F.col("_total") * ROUTE_MIN_SHARE).drop(
        "_total"
    )
