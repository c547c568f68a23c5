"""Shots: zone maps, player and team records, placement, goal timelines, quantiles.

Shots are filtered at the scan before de-duplication, so the exchange only
carries shot rows. Team and player groups are aggregated partially on the
map side, so a team owning a large share of the events costs one partial
row per task, not a hot reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from setpiece.functions import geometry as G
from setpiece.plans.matches import current_versions
from setpiece.operators.dedupe import distinct_events
from setpiece.sources.tables import read_events, read_matches



def is_goal() -> Column:
    return F.col("shot_outcome_name") == "Goal"


def distinct_shots(spark: SparkSession, tables_dir: str, condition=None) -> DataFrame:
    ev = read_events(spark, tables_dir).where(F.col("type_name") == "Shot")
    if condition is not None:
        ev = ev.where(condition)
    return ev.dropDuplicates(["id"])


def _xg_sum(c: Column | None = None) -> Column:
    return F.coalesce(F.sum(F.col("shot_xg") if c is None else c), F.lit(0.0))


def shot_zone_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shots, goals and expected goals per team on a 10-metre grid of shot locations."""
    shots = distinct_shots(spark, tables_dir, F.col("location_x").isNotNull() & F.col("location_y").isNotNull())
    return (
        shots.withColumn("cell_x", G.cell(F.col("location_x"), 10.0, 11))
        .withColumn("cell_y", G.cell(F.col("location_y"), 10.0, 7))
        .groupBy("team_name", "cell_x", "cell_y")
        .agg(F.count(F.lit(1)).alias("shots"), F.count(F.when(is_goal(), 1)).alias("goals"), _xg_sum().alias("xg"))
    )


def player_shooting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Season shooting record of every player, with finishing over expectation."""
    shots = distinct_shots(spark, tables_dir, F.col("player_id").isNotNull())
    agg = shots.groupBy("player_id").agg(
        F.min("player_name").alias("player_name"),
        F.count(F.lit(1)).alias("shots"),
        F.count(F.when(is_goal(), 1)).alias("goals"),
        _xg_sum().alias("xg"),
    )
    return agg.withColumn("goals_minus_xg", F.col("goals") - F.col("xg"))


def team_match_xg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per match and team: shots, goals and expected goals, in total and from corner possessions."""
    ev = distinct_events(read_events(spark, tables_dir).select(
        "id", "match_id", "team_id", "type_name", "shot_outcome_name", "shot_xg", "play_pattern_name"
    ))
    shot = F.col("type_name") == "Shot"
    corner_shot = shot & (F.col("play_pattern_name") == "From Corner")
    return ev.groupBy("match_id", "team_id").agg(
        F.count(F.when(shot, 1)).alias("shots"),
        F.count(F.when(shot & is_goal(), 1)).alias("goals"),
        _xg_sum(F.when(shot, F.col("shot_xg"))).alias("xg"),
        F.count(F.when(corner_shot, 1)).alias("corner_shots"),
        _xg_sum(F.when(corner_shot, F.col("shot_xg"))).alias("corner_xg"),
    )


def shots_by_play_pattern(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each team's shots split across the ways possessions began."""
    agg = distinct_shots(spark, tables_dir).groupBy("team_id", "play_pattern_name").agg(
        F.count(F.lit(1)).alias("shots"), F.count(F.when(is_goal(), 1)).alias("goals"), _xg_sum().alias("xg")
    )
    return agg.withColumn("share", F.col("shots") / F.sum("shots").over(Window.partitionBy("team_id")))


# Ways a possession can begin that count as set pieces.
SET_PIECE_PATTERNS = ("From Corner", "From Free Kick", "From Throw In")


def set_piece_xg_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per match and team with a shot: expected goals in total and from set-piece possessions.

    set_piece_share is the set-piece part of the team's expected goals in
    that match (null when the match's expected goals are zero), for judging
    how much a side relies on corners, free kicks and throw-ins.
    """
    set_piece = F.col("play_pattern_name").isin(*SET_PIECE_PATTERNS)
    agg = distinct_shots(spark, tables_dir).groupBy("match_id", "team_id").agg(
        F.count(F.lit(1)).alias("shots"),
        _xg_sum().alias("xg"),
        F.count(F.when(set_piece, 1)).alias("set_piece_shots"),
        _xg_sum(F.when(set_piece, F.col("shot_xg"))).alias("set_piece_xg"),
    )
    return agg.withColumn("set_piece_share", F.when(F.col("xg") > 0, F.col("set_piece_xg") / F.col("xg")))


# Goal-mouth grid edges in metres: posts at y 36-44, crossbar at z 2.67.
PLACEMENT_COLUMNS = ((38.67, "left"), (41.33, "centre"))
PLACEMENT_HIGH_Z = 1.33
ON_TARGET_OUTCOMES = ("Goal", "Saved", "Saved to Post", "Post")


def shot_placement_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where on-target shots cross the goal line in a 3 by 2 grid, and how often each area scores."""
    shots = distinct_shots(
        spark,
        tables_dir,
        F.col("shot_outcome_name").isin(*ON_TARGET_OUTCOMES)
        & F.col("shot_end_location_y").isNotNull()
        & F.col("shot_end_location_z").isNotNull(),
    )
    y, z = F.col("shot_end_location_y"), F.col("shot_end_location_z")
    column = F.when(y < PLACEMENT_COLUMNS[0][0], "left").when(y < PLACEMENT_COLUMNS[1][0], "centre").otherwise("right")
    height = F.when(z < PLACEMENT_HIGH_Z, "low").otherwise("high")
    agg = shots.groupBy(column.alias("column"), height.alias("height")).agg(
        F.count(F.lit(1)).alias("shots"), F.count(F.when(is_goal(), 1)).alias("goals")
    )
    return agg.withColumn("goal_rate", F.col("goals") / F.col("shots"))


def goal_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running score of each match after every goal."""
    goals = distinct_shots(spark, tables_dir, is_goal()).select("id", "match_id", "event_index", "minute", "team_id")
    cur = current_versions(read_matches(spark, tables_dir)).select("match_id", "home_team_id", "away_team_id")
    df = goals.join(cur, "match_id", "left")
    side = F.when(F.col("team_id") == F.col("home_team_id"), "home").when(
        F.col("team_id") == F.col("away_team_id"), "away"
    )
    df = df.withColumn("side", side)
    upto = Window.partitionBy("match_id").orderBy("event_index").rangeBetween(Window.unboundedPreceding, 0)
    return df.select(
        F.col("id").alias("goal_id"), "match_id", "event_index", "minute", "team_id", "side",
        F.count(F.when(F.col("side") == "home", 1)).over(upto).alias("home_goals"),
        F.count(F.when(F.col("side") == "away", 1)).over(upto).alias("away_goals"),
    )


def xg_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of shot xG per body part.

    percentile_approx keeps a bounded quantile summary per group and merges
    summaries across tasks; accuracy 1000 bounds the rank error by 0.1% of
    the group.
    """
    shots = distinct_shots(spark, tables_dir, F.col("shot_xg").isNotNull())
    q = F.percentile_approx("shot_xg", [0.1, 0.5, 0.9], 1000)
    agg = shots.groupBy("shot_body_part_name").agg(F.count(F.lit(1)).alias("shots"), q.alias("q"))
    return agg.select("shot_body_part_name", "shots", *[F.col("q")[i].alias(n) for i, n in enumerate(["p10", "p50", "p90"])])
