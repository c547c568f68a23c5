"""Reports over the corner facts: takers, techniques, zones, box balance,
clock buckets, team profiles, first-contact players and opponent tiers.

Each is one grouped aggregation of corner_facts with map-side partial
aggregation; grouping keys with few values (phase, side) only ever receive
one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from setpiece.operators.ranking import top_k_with_ties
from setpiece.plans.corners import analysis_for
from setpiece.plans.matches import current_versions, summarize_matches
from setpiece.functions import labels as L
from setpiece.config import config_for
from setpiece.sources.tables import read_events, read_matches, read_ratings



def goal() -> Column:
    return F.col("last_shot_class") == "Goal"


def shot() -> Column:
    return F.col("possession_outcome") == "Shot"


def won() -> Column:
    return F.col("contact_outcome") == "Won"


def _count(cond: Column) -> Column:
    return F.count(F.when(cond, 1))


def _share(cond: Column) -> Column:
    return _count(cond) / F.count(F.lit(1))


def _facts(spark, tables_dir, focal):
    return analysis_for(spark, tables_dir, focal).corner_facts


def taker_conversion(spark: SparkSession, tables_dir: str, focal: str | None = None) -> DataFrame:
    """Per corner taker: corners, deliveries won, and possessions ending in a shot or goal."""
    return _facts(spark, tables_dir, focal).groupBy("taker_team", "taker").agg(
        F.count(F.lit(1)).alias("corners"),
        _count(won()).alias("won"),
        _count(shot()).alias("shots"),
        _count(goal()).alias("goals"),
        F.when(F.max((F.col("regular_taker") == "YES").cast("int")) == 1, "YES").otherwise("NO").alias("regular"),
    )


def taker_delivery_spread(spark: SparkSession, tables_dir: str, focal: str | None = None) -> DataFrame:
    """Per taker and side: the usual target of their corner deliveries and how tightly they hit it.

    target_x and target_y are the mean aimed end point; spread_m is the
    root-mean-square distance of the end points from it, in metres, which
    equals sqrt(var_pop(end_x) + var_pop(end_y)) and so needs one grouped
    aggregation, no second pass. Deliveries without an end point are left out.
    """
    rows = analysis_for(spark, tables_dir, focal, with_frames=False).corner_rows.where(
        F.col("end_x").isNotNull() & F.col("end_y").isNotNull()
    )
    agg = rows.groupBy("taker_team", "taker", "side").agg(
        F.count(F.lit(1)).alias("corners"),
        F.avg("end_x").alias("target_x"),
        F.avg("end_y").alias("target_y"),
        F.var_pop("end_x").alias("_vx"),
        F.var_pop("end_y").alias("_vy"),
    )
    return agg.select(
        "taker_team", "taker", "side", "corners", "target_x", "target_y",
        F.sqrt(F.col("_vx") + F.col("_vy")).alias("spread_m"),
    )


def corner_technique_outcomes(spark: SparkSession, tables_dir: str, focal: str | None = None) -> DataFrame:
    """Outcome rates of corners by phase, side and delivery technique."""
    return _facts(spark, tables_dir, focal).groupBy("phase", "side", "technique").agg(
        F.count(F.lit(1)).alias("corners"),
        _share(won()).alias("won_rate"),
        _share(shot()).alias("shot_rate"),
        _share(goal()).alias("goal_rate"),
    )


def delivery_zone_heatmap(spark: SparkSession, tables_dir: str, focal: str | None = None) -> DataFrame:
    """Where corners are aimed per phase, who wins the first contact there, and how often a shot follows."""
    has_contact = F.col("contact_team").isNotNull()
    return _facts(spark, tables_dir, focal).groupBy("phase", "zone_x", "zone_y").agg(
        F.count(F.lit(1)).alias("corners"),
        _count(has_contact & (F.col("contact_team") == F.col("taker_team"))).alias("attacking_contacts"),
        _count(has_contact & (F.col("contact_team") != F.col("taker_team"))).alias("defending_contacts"),
        _count(shot()).alias("shots"),
    )


def box_balance_outcomes(spark: SparkSession, tables_dir: str, focal: str | None = None) -> DataFrame:
    """Whether outnumbering the opponent in the box goes with more shots and goals."""
    return _facts(spark, tables_dir, focal).groupBy("phase", "box_balance").agg(
        F.count(F.lit(1)).alias("corners"),
        _count(shot()).alias("shots"),
        _count(goal()).alias("goals"),
        F.avg("focal_in_box").alias("mean_focal_in_box"),
        F.avg("opponents_in_box").alias("mean_opponents_in_box"),
    )


def minute_bucket_outcomes(spark: SparkSession, tables_dir: str, focal: str | None = None) -> DataFrame:
    """Corners and their shots by match-clock bucket and phase."""
    return _facts(spark, tables_dir, focal).groupBy("phase", "minute_bucket").agg(
        F.count(F.lit(1)).alias("corners"), _count(shot()).alias("shots"), _count(goal()).alias("goals")
    )


def delivery_length_outcomes(spark: SparkSession, tables_dir: str, focal: str | None = None) -> DataFrame:
    """Short against long corners: how often each is won and leads to a shot."""
    return _facts(spark, tables_dir, focal).groupBy("phase", "length_class").agg(
        F.count(F.lit(1)).alias("corners"),
        _count(won()).alias("won"),
        _count(F.col("contact_outcome") == "Lost").alias("lost"),
        _count(shot()).alias("shots"),
        _count(F.col("first_contact_shot") == "YES").alias("first_contact_shots"),
    )


def team_corner_profile(spark: SparkSession, tables_dir: str, focal: str | None = None) -> DataFrame:
    """Every team's corner record, taking and conceding.

    Conceded corners are those taken by another team in a match where this
    team has events: per match corner counts are joined to the (match, team)
    pairs, both already aggregated, so no corner row meets a team list.
    """
    facts = _facts(spark, tables_dir, focal)
    taken = facts.groupBy(F.col("taker_team").alias("team")).agg(
        F.count(F.lit(1)).alias("taken"),
        _count(won()).alias("taken_won"),
        _count(shot()).alias("taken_shots"),
        _count(goal()).alias("taken_goals"),
    ).where(F.col("team").isNotNull())
    per_match_team = facts.groupBy("match_id", "taker_team").agg(
        F.count(F.lit(1)).alias("n"), _count(shot()).alias("s")
    )
    teams_in_match = (
        read_events(spark, tables_dir).select("match_id", "team_name").where(F.col("team_name").isNotNull()).distinct()
    )
    pairs = teams_in_match.join(per_match_team, "match_id", "inner").where(
        ~F.col("taker_team").eqNullSafe(F.col("team_name"))
    )
    conceded = pairs.groupBy(F.col("team_name").alias("team")).agg(
        F.sum("n").cast("long").alias("conceded"), F.sum("s").cast("long").alias("conceded_shots")
    )
    out = taken.join(conceded, "team", "left")
    return out.select(
        "team", "taken", "taken_won", "taken_shots", "taken_goals",
        F.coalesce(F.col("conceded"), F.lit(0)).cast("long").alias("conceded"),
        F.coalesce(F.col("conceded_shots"), F.lit(0)).cast("long").alias("conceded_shots"),
    )


def first_contact_player_ranking(spark: SparkSession, tables_dir: str, focal: str | None = None) -> DataFrame:
    """Players who most often make the first contact after corners, top three per team with ties."""
    picks = analysis_for(spark, tables_dir, focal, with_frames=False).possession_picks
    rows = picks.where(F.col("contact_player").isNotNull())
    agg = rows.groupBy("contact_team", "contact_player").agg(
        F.count(F.lit(1)).alias("contacts"),
        _count(F.col("last_shot_id") == F.col("contact_id")).alias("shots_as_contact"),
    )
    ranked = top_k_with_ties(agg, ["contact_team"], [F.col("contacts").desc()], 3)
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def defensive_first_contacts(spark: SparkSession, tables_dir: str, focal: str | None = None) -> DataFrame:
    """Focal-team players who make the first contact at corners the team concedes.

    Per player: contacts (conceded corners where they touched the delivery
    first), no_shot (of those, corners whose possession ended without a
    shot) and no_shot_share, for judging who defends corners best.
    """
    cfg = config_for(spark, focal)
    rows = _facts(spark, tables_dir, focal).where(
        (F.col("phase") == "Defensive") & (F.col("contact_team") == cfg.focal_team)
        & F.col("contact_player").isNotNull()
    )
    agg = rows.groupBy("contact_player").agg(
        F.count(F.lit(1)).alias("contacts"), _count(F.col("possession_outcome") == "No shot").alias("no_shot")
    )
    return agg.withColumn("no_shot_share", F.col("no_shot") / F.col("contacts"))


def match_corner_counts(spark: SparkSession, tables_dir: str, focal: str | None = None) -> DataFrame:
    """Corners taken by each side of every match beside that side's result."""
    cur = current_versions(read_matches(spark, tables_dir))
    home = cur.select(
        "match_id", F.lit("home").alias("side"), F.col("home_team_name").alias("team_name"),
        L.result(F.col("home_score"), F.col("away_score")).alias("result"),
    )
    away = cur.select(
        "match_id", F.lit("away").alias("side"), F.col("away_team_name").alias("team_name"),
        L.result(F.col("away_score"), F.col("home_score")).alias("result"),
    )
    corners = analysis_for(spark, tables_dir, focal, with_frames=False).corner_rows.groupBy(
        "match_id", F.col("taker_team").alias("team_name")
    ).agg(F.count(F.lit(1)).alias("corners"))
    sides = home.unionByName(away)
    out = sides.join(corners, ["match_id", "team_name"], "left")
    return out.select(
        "match_id", "side", "team_name", F.coalesce(F.col("corners"), F.lit(0)).alias("corners"), "result"
    )


def focal_tier_corner_output(spark: SparkSession, tables_dir: str, focal: str | None = None) -> DataFrame:
    """The focal team's corners for and against, and shots from them, by opponent strength tier."""
    cfg = config_for(spark, focal)
    summary = summarize_matches(read_matches(spark, tables_dir), read_ratings(spark, tables_dir), cfg)
    focal_matches = summary.where(F.col("focal_result").isNotNull()).select("match_id", "opponent_tier")
    offensive, defensive = F.col("phase") == "Offensive", F.col("phase") == "Defensive"
    per_match = _facts(spark, tables_dir, focal).groupBy("match_id").agg(
        _count(offensive).alias("cf"), _count(offensive & shot()).alias("sf"),
        _count(defensive).alias("ca"), _count(defensive & shot()).alias("sa"),
    )
    joined = focal_matches.join(per_match, "match_id", "left")

    def total(c):
        return F.coalesce(F.sum(c), F.lit(0)).cast("long")

    return joined.groupBy("opponent_tier").agg(
        F.count(F.lit(1)).alias("matches"),
        total("cf").alias("corners_for"), total("sf").alias("shots_for"),
        total("ca").alias("corners_against"), total("sa").alias("shots_against"),
    )

