"""Elo ratings of every team, replaying finished matches in date order.

Each update depends on the ratings that earlier matches left behind, so the
replay itself is one sequence. All matches are numbered in its order by
Spark and written as pieces of MATCHES_PER_STEP. One step replays one piece
in one task, which gets the piece and the current ratings of the teams in it
and nothing else. A larger archive therefore takes more steps, not larger
tasks, and their number doesn't depend on how often a team plays. The
ratings are written as a table under the shared checkpoint folder after each
step, so a lost executor costs at most one step and the plan never grows
with the number of steps.
"""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from setpiece.functions.text import parse_match_date
from setpiece.operators.sequences import running_position
from setpiece.plans.matches import finished_matches
from setpiece.session import shared_dir
from setpiece.sources.tables import read_matches

# Elo parameters: starting rating, update factor, home advantage in rating
# points, and the rating difference at which the expected score is 10:1.
ELO_START = 1500.0
ELO_K = 20.0
ELO_HOME_ADVANTAGE = 60.0
ELO_SCALE = 400.0

# Matches that one task replays in a row.
MATCHES_PER_STEP = 5000
RATINGS = "team_id long, rating double, matches long"


def dated_matches(matches: DataFrame) -> DataFrame:
    """Finished current versions whose date parses, with the home side's score s (1, 0.5, 0)."""
    m = finished_matches(matches).withColumn("played_on", parse_match_date(F.col("match_date")))
    return m.where(F.col("played_on").isNotNull()).select(
        "match_id", "played_on", "kick_off", "home_team_id", "away_team_id",
        F.when(F.col("home_score") > F.col("away_score"), 1.0)
        .when(F.col("home_score") == F.col("away_score"), 0.5)
        .otherwise(0.0)
        .alias("s"),
    )


def replay_order(dated: DataFrame) -> DataFrame:
    """Matches with their place k in the whole replay (from 1): by date, kick-off text and match_id."""
    return running_position(
        dated.withColumn("all", F.lit(0)), "all", F.col("played_on"), [F.col("played_on"), F.col("kick_off"), F.col("match_id")]
    ).select("k", "home_team_id", "away_team_id", "s")


def _replay(matches: pa.Table, ratings: pa.Table) -> pa.Table:
    """Ratings and match counts of the teams in one piece after its matches."""
    known = {r["team_id"]: (r["rating"], r["matches"]) for r in ratings.to_pylist()}
    rating = {team: r for team, (r, _) in known.items()}
    played = {team: n for team, (_, n) in known.items()}
    for m in matches.sort_by("k").to_pylist():
        home, away = m["home_team_id"], m["away_team_id"]
        h, a = rating.setdefault(home, ELO_START), rating.setdefault(away, ELO_START)
        change = ELO_K * (m["s"] - 1.0 / (1.0 + 10.0 ** ((a - h - ELO_HOME_ADVANTAGE) / ELO_SCALE)))
        # Added to the home side, then subtracted from the away side, also if a sheet names one team twice.
        rating[home] += change
        rating[away] -= change
        for team in {home, away}:
            played[team] = played.get(team, 0) + 1
    return pa.table({
        "team_id": pa.array(rating, pa.int64()),
        "rating": pa.array(rating.values(), pa.float64()),
        "matches": pa.array([played[team] for team in rating], pa.int64()),
    })


def _step(ratings: DataFrame, piece: DataFrame) -> DataFrame:
    """All ratings after the matches of one piece."""
    teams = piece.select(F.explode(F.array("home_team_id", "away_team_id")).alias("playing")).distinct()
    playing = ratings.join(teams, F.col("team_id").eqNullSafe(F.col("playing")), "left_semi")
    resting = ratings.join(teams, F.col("team_id").eqNullSafe(F.col("playing")), "left_anti")
    one = F.lit(0).alias("one")
    moved = piece.groupBy(one).cogroup(playing.groupBy(one)).applyInArrow(_replay, RATINGS)
    return resting.unionByName(moved)


def replay_elo(dated: DataFrame) -> DataFrame:
    """Ratings after replaying dated matches (match_id, played_on, kick_off, home/away ids, s).

    Intermediate tables go to a fresh folder under the shared checkpoint
    folder. Each step's ratings are written there as a small table and read
    back, which cuts the lineage and gives the planner their true size.
    """
    spark = dated.sparkSession
    work = f"{shared_dir(spark)}/setpiece-work/elo-{uuid.uuid4().hex}"
    piece = F.floor((F.col("k") - 1) / MATCHES_PER_STEP).alias("piece")
    replay_order(dated).select("*", piece).repartition("piece").write.partitionBy("piece").parquet(f"{work}/matches")
    ratings = spark.createDataFrame([], RATINGS)
    matches = spark.read.schema("k long, home_team_id long, away_team_id long, s double, piece long").parquet(f"{work}/matches")
    last = matches.agg(F.max("piece")).first()[0]
    for n in range(0 if last is None else last + 1):
        _step(ratings, matches.where(F.col("piece") == n)).write.parquet(f"{work}/ratings-{n:06d}")
        ratings = spark.read.schema(RATINGS).parquet(f"{work}/ratings-{n:06d}")
    return ratings


def team_elo(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Elo rating of every team after all finished, dated matches, with its match count."""
    return replay_elo(dated_matches(read_matches(spark, tables_dir)))
