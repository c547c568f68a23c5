"""Match sheets: current versions, history, results, tables, form and ratings.

Match sheets hold one row per delivered version of a match. The current
version is the one with the greatest last_updated, picked with max_by in one
aggregation (partial aggregation before the shuffle, no window). Ratings are a
fixed-size list of teams and are broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from setpiece.config import CornerConfig, config_for
from setpiece.functions import labels as L
from setpiece.functions.text import day_first, parse_match_date, repair_names
from setpiece.operators.sequences import running_position
from setpiece.sources import snapshots
from setpiece.sources.tables import MATCH_SCHEMA, read_matches, read_ratings

MATCH_COLUMNS = [f.name for f in MATCH_SCHEMA.fields]

# Matches in a team's form window: the current one and up to four before it.
FORM_MATCHES = 5

SUMMARY_COLUMNS = [
    "competition_name", "match_id", "match_week", "match_date", "home_team_id", "home_team_name", "home_score",
    "home_team_result", "away_team_id", "away_team_name", "away_score", "away_team_result", "focal_result",
    "opposition", "points_per_match", "goal_difference", "opponent_tier",
]


# ---- DataFrame-level building blocks ----------------------------------------------------
def current_versions(matches: DataFrame) -> DataFrame:
    """The latest version of every match; equal (match_id, last_updated) rows are copies."""
    latest = matches.groupBy("match_id").agg(F.max_by(F.struct(*MATCH_COLUMNS), "last_updated").alias("v"))
    return latest.select("v.*")


def merge_versions(current: DataFrame | None, delivery: DataFrame) -> DataFrame:
    """Upsert by match_id: the union's latest version wins, whatever the arrival order."""
    rows = delivery.select(*MATCH_COLUMNS)
    if current is not None:
        rows = current.select(*MATCH_COLUMNS).unionByName(rows)
    return current_versions(rows)


def finished_matches(matches: DataFrame) -> DataFrame:
    """Current versions with both scores present."""
    return current_versions(matches).where(F.col("home_score").isNotNull() & F.col("away_score").isNotNull())


def team_rows(finished: DataFrame) -> DataFrame:
    """Each finished match twice, once from each team's side."""
    home = finished.select(
        "match_id", "competition_id", "match_date", "kick_off",
        F.col("home_team_id").alias("team_id"), F.col("home_team_name").alias("team_name"),
        F.col("home_score").alias("goals_for"), F.col("away_score").alias("goals_against"),
        F.lit("home").alias("venue"),
    )
    away = finished.select(
        "match_id", "competition_id", "match_date", "kick_off",
        F.col("away_team_id").alias("team_id"), F.col("away_team_name").alias("team_name"),
        F.col("away_score").alias("goals_for"), F.col("home_score").alias("goals_against"),
        F.lit("away").alias("venue"),
    )
    return home.unionByName(away).withColumn("points", L.points(F.col("goals_for"), F.col("goals_against")))


def load_ratings(ratings: DataFrame, cfg: CornerConfig) -> DataFrame:
    return ratings.select(
        repair_names(F.col("team_name"), cfg.name_repairs).alias("team_name"),
        "games",
        "points",
        "points_per_match",
        "goal_difference",
        L.opponent_tier(F.col("points_per_match")).alias("opponent_tier"),
    )


def summarize_matches(matches: DataFrame, ratings: DataFrame, cfg: CornerConfig) -> DataFrame:
    cur = current_versions(matches)
    focal = cfg.focal_team
    home_res = L.result(F.col("home_score"), F.col("away_score"))
    away_res = L.result(F.col("away_score"), F.col("home_score"))
    df = cur.select(
        "*",
        day_first(F.col("match_date")).alias("match_date_dmy"),
        home_res.alias("home_team_result"),
        away_res.alias("away_team_result"),
        L.focal_result(F.col("home_team_name"), F.col("away_team_name"), home_res, away_res, focal).alias(
            "focal_result"
        ),
        L.opposition(F.col("home_team_name"), F.col("away_team_name"), focal).alias("opposition"),
    )
    # One row per rated team: Spark broadcasts it if its measured size allows.
    rated = load_ratings(ratings, cfg).select(
        F.col("team_name").alias("_rated"), "points_per_match", "goal_difference", "opponent_tier"
    )
    df = df.join(rated, F.col("opposition") == F.col("_rated"), "left")
    return df.withColumn("match_date", F.col("match_date_dmy")).select(*SUMMARY_COLUMNS)


# ---- registered queries -------------------------------------------------------------------
def match_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the delivered match-sheet versions into the maintained current-match table.

    The merge is keyed on match_id and keeps the greatest last_updated, so
    re-applying a delivery, or applying deliveries in any order, gives the
    same table. Each merge commits a new snapshot; the previous one stays
    readable until the new one is complete.
    """
    target = snapshots.table_dir(spark, "current_matches", tables_dir)
    merged = merge_versions(snapshots.read_current(spark, target), read_matches(spark, tables_dir))
    path = snapshots.commit(merged.repartition("match_id"), target)
    return spark.read.parquet(path).select(*MATCH_COLUMNS)


def rating_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Opponent ratings with repaired team names and the strength tier."""
    return load_ratings(read_ratings(spark, tables_dir), config_for(spark))


def match_summary(spark: SparkSession, tables_dir: str, focal: str | None = None) -> DataFrame:
    """Current result of every match from the focal team's view, with the opponent's rating."""
    return summarize_matches(read_matches(spark, tables_dir), read_ratings(spark, tables_dir), config_for(spark, focal))


def season_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """League table per competition from finished current versions; full ties share a position."""
    rows = team_rows(finished_matches(read_matches(spark, tables_dir)))
    agg = rows.groupBy("competition_id", "team_id").agg(
        F.min("team_name").alias("team_name"),
        F.count(F.when(F.col("points") == 3, 1)).alias("won"),
        F.count(F.when(F.col("points") == 1, 1)).alias("drawn"),
        F.count(F.when(F.col("points") == 0, 1)).alias("lost"),
        F.sum("goals_for").cast("long").alias("goals_for"),
        F.sum("goals_against").cast("long").alias("goals_against"),
    )
    agg = agg.select(
        "competition_id", "team_id", "team_name",
        (F.col("won") + F.col("drawn") + F.col("lost")).alias("played"),
        "won", "drawn", "lost", "goals_for", "goals_against",
        (F.col("goals_for") - F.col("goals_against")).alias("goal_difference"),
        (F.col("won") * 3 + F.col("drawn")).alias("points"),
    )
    w = Window.partitionBy("competition_id").orderBy(
        F.col("points").desc(), F.col("goal_difference").desc(), F.col("goals_for").desc()
    )
    return agg.withColumn("position", F.rank().over(w).cast("int"))


def head_to_head(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Results between every pair of teams that met, smaller id first."""
    m = finished_matches(read_matches(spark, tables_dir))
    a_home = F.col("home_team_id") <= F.col("away_team_id")
    a_goals = F.when(a_home, F.col("home_score")).otherwise(F.col("away_score"))
    b_goals = F.when(a_home, F.col("away_score")).otherwise(F.col("home_score"))
    df = m.select(
        F.least("home_team_id", "away_team_id").alias("team_a_id"),
        F.greatest("home_team_id", "away_team_id").alias("team_b_id"),
        a_goals.alias("ag"),
        b_goals.alias("bg"),
    )
    return df.groupBy("team_a_id", "team_b_id").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count(F.when(F.col("ag") > F.col("bg"), 1)).alias("a_wins"),
        F.count(F.when(F.col("ag") < F.col("bg"), 1)).alias("b_wins"),
        F.count(F.when(F.col("ag") == F.col("bg"), 1)).alias("draws"),
        F.sum("ag").cast("long").alias("a_goals"),
        F.sum("bg").cast("long").alias("b_goals"),
    )


def home_away_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points per match at home and away for every team, all competitions."""
    rows = team_rows(finished_matches(read_matches(spark, tables_dir)))
    home, away = F.col("venue") == "home", F.col("venue") == "away"
    agg = rows.groupBy("team_id").agg(
        F.count(F.when(home, 1)).alias("home_played"),
        F.coalesce(F.sum(F.when(home, F.col("points"))), F.lit(0)).cast("long").alias("home_points"),
        F.count(F.when(away, 1)).alias("away_played"),
        F.coalesce(F.sum(F.when(away, F.col("points"))), F.lit(0)).cast("long").alias("away_points"),
    )
    return agg.select(
        "team_id", "home_played", "home_points",
        F.when(F.col("home_played") > 0, F.col("home_points") / F.col("home_played")).alias("home_ppm"),
        "away_played", "away_points",
        F.when(F.col("away_played") > 0, F.col("away_points") / F.col("away_played")).alias("away_ppm"),
    )


def dated_team_rows(matches: DataFrame) -> DataFrame:
    """Finished matches with a parseable date, from each team's side."""
    rows = team_rows(finished_matches(matches))
    return rows.withColumn("played_on", parse_match_date(F.col("match_date"))).where(F.col("played_on").isNotNull())


def rolling_form(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points from each team's last five finished matches, at every match it played.

    A team's matches are numbered k = 1, 2, ... with a running points total;
    the form is the running total minus the total five matches earlier,
    looked up by (team_id, k - 5). Numbering runs per team and month (see
    running_position), so even a team that plays a large share of all
    matches is spread over many tasks.
    """
    rows = dated_team_rows(read_matches(spark, tables_dir))
    numbered = running_position(
        rows, "team_id", F.trunc("played_on", "month"), [F.col("played_on"), F.col("kick_off"), F.col("match_id")],
        value=F.col("points"), name="k", running="cum_points",
    )
    earlier = numbered.select(
        "team_id", (F.col("k") + FORM_MATCHES).alias("k"), F.col("cum_points").alias("_cum_earlier")
    )
    joined = numbered.join(earlier, ["team_id", "k"], "left")
    return joined.select(
        "team_id",
        "match_id",
        F.col("points").cast("int").alias("points"),
        (F.col("cum_points") - F.coalesce(F.col("_cum_earlier"), F.lit(0))).cast("long").alias("form_points"),
        F.least(F.col("k"), F.lit(FORM_MATCHES)).cast("int").alias("form_matches"),
    )


def focal_tier_record(spark: SparkSession, tables_dir: str, focal: str | None = None) -> DataFrame:
    """The focal team's record against opponents of each strength tier."""
    s = match_summary(spark, tables_dir, focal).where(F.col("focal_result").isNotNull())
    agg = s.groupBy("opponent_tier").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count(F.when(F.col("focal_result") == "Win", 1)).alias("wins"),
        F.count(F.when(F.col("focal_result") == "Draw", 1)).alias("draws"),
        F.count(F.when(F.col("focal_result") == "Loss", 1)).alias("losses"),
    )
    return agg.withColumn("points_per_match", (F.col("wins") * 3 + F.col("draws")) / F.col("matches"))


def version_history(matches: DataFrame) -> DataFrame:
    versions = matches.dropDuplicates(["match_id", "last_updated"])
    w = Window.partitionBy("match_id").orderBy("last_updated")
    nxt = F.lead("last_updated").over(w)
    return versions.select(
        "match_id",
        F.row_number().over(w).cast("int").alias("version"),
        F.col("last_updated").alias("valid_from"),
        nxt.alias("valid_to"),
        nxt.isNull().alias("is_current"),
        "home_score",
        "away_score",
        "match_status",
    )


def match_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Version history of every match sheet with validity intervals.

    New deliveries are merged into the maintained history: versions are keyed
    by (match_id, last_updated), so a repeat adds nothing, and the interval
    of the previous current version closes when a newer one arrives.
    """
    target = snapshots.table_dir(spark, "match_history", tables_dir)
    delivered = read_matches(spark, tables_dir).select("match_id", "last_updated", "home_score", "away_score",
                                                       "match_status")
    previous = snapshots.read_current(spark, target)
    if previous is not None:
        delivered = previous.select(
            "match_id", F.col("valid_from").alias("last_updated"), "home_score", "away_score", "match_status"
        ).unionByName(delivered)
    path = snapshots.commit(version_history(delivered), target)
    return spark.read.parquet(path)


def match_feed_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each match sheet was delivered: versions, repeats, finality, score corrections, date validity."""
    m = read_matches(spark, tables_dir)
    counts = m.groupBy("match_id").agg(
        F.count(F.lit(1)).alias("delivered_rows"),
        F.count_distinct("last_updated").alias("versions"),
        F.max((F.col("match_status") == "available").cast("int")).alias("_final"),
        F.max_by(F.col("match_date"), F.col("last_updated")).alias("_date"),
    )
    available = m.where(F.col("match_status") == "available").dropDuplicates(["match_id", "last_updated"])
    w = Window.partitionBy("match_id").orderBy("last_updated")
    prev_h, prev_a = F.lag("home_score").over(w), F.lag("away_score").over(w)
    changed = available.select(
        "match_id",
        (
            F.lag("last_updated").over(w).isNotNull()
            & ~(F.col("home_score").eqNullSafe(prev_h) & F.col("away_score").eqNullSafe(prev_a))
        ).alias("changed"),
    )
    changes = changed.groupBy("match_id").agg(F.count(F.when(F.col("changed"), 1)).alias("score_changes"))
    out = counts.join(changes, "match_id", "left")
    return out.select(
        "match_id",
        "delivered_rows",
        "versions",
        # Versions equal in (match_id, last_updated) are verbatim copies.
        (F.col("delivered_rows") - F.col("versions")).alias("repeats"),
        (F.col("_final") == 1).alias("has_final"),
        F.coalesce(F.col("score_changes"), F.lit(0)).alias("score_changes"),
        parse_match_date(F.col("_date")).isNotNull().alias("date_valid"),
    )
