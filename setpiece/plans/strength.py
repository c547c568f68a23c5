"""How good teams are beyond their results: points their chances deserved, and scoring and conceding strength."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from setpiece.functions import labels as L
from setpiece.operators.dedupe import distinct_events
from setpiece.plans.matches import finished_matches
from setpiece.sources.tables import read_events, read_matches


# ---- expected points ------------------------------------------------------------------------
def goal_chances(shots: Column) -> Column:
    """Probability of 0, 1, 2, ... goals from shots that each score with their own chance.

    The distribution is folded shot by shot: one more goal if it goes in, as many as before if not.
    """

    def fold(chances: Column, shot: Column) -> Column:
        missed = F.transform(F.concat(chances, F.array(F.lit(0.0))), lambda c: c * (1 - shot))
        scored = F.transform(F.concat(F.array(F.lit(0.0)), chances), lambda c: c * shot)
        return F.zip_with(missed, scored, lambda a, b: a + b)

    return F.aggregate(shots, F.array(F.lit(1.0)), fold)


def win_and_draw(own: Column, other: Column) -> Column:
    """win and draw: the chances of more goals than, and as many as, the other side."""
    start = F.struct(F.lit(0.0).alias("win"), F.lit(0.0).alias("draw"), F.lit(0.0).alias("below"))

    def step(done: Column, goals: Column) -> Column:
        same = F.coalesce(F.get(other, goals), F.lit(0.0))
        return F.struct((done["win"] + F.get(own, goals) * done["below"]).alias("win"),
                        (done["draw"] + F.get(own, goals) * same).alias("draw"), (done["below"] + same).alias("below"))

    return F.aggregate(F.sequence(F.lit(0), F.size(own) - 1), start, step)


def expected_points(matches: DataFrame, events: DataFrame) -> DataFrame:
    """Points of finished matches, and points expected from the shots of both sides, per competition and team."""
    shots = distinct_events(events.where((F.col("type_name") == "Shot") & F.col("shot_xg").between(0, 1))
                            .select("id", "match_id", "team_id", "shot_xg"))
    chances = shots.groupBy("match_id", "team_id").agg(goal_chances(F.sort_array(F.collect_list("shot_xg"))).alias("chances"))
    rows = finished_matches(matches).join(events.select("match_id").distinct(), "match_id", "left_semi")
    for side in ("home", "away"):
        own = chances.select("match_id", F.col("team_id").alias(f"{side}_team_id"), F.col("chances").alias(side))
        rows = rows.join(own, ["match_id", f"{side}_team_id"], "left")
    none = F.array(F.lit(1.0))
    rows = rows.withColumns({side: F.coalesce(side, none) for side in ("home", "away")})
    sides = [F.struct(F.col(f"{one}_team_id").alias("team_id"), L.points(F.col(f"{one}_score"), F.col(f"{two}_score")).alias("points"),
                      win_and_draw(F.col(one), F.col(two)).alias("odds")) for one, two in (("home", "away"), ("away", "home"))]
    return rows.select("competition_id", F.explode(F.array(*sides)).alias("s")).groupBy("competition_id", "s.team_id").agg(
        F.count(F.lit(1)).alias("played"), F.sum("s.points").cast("long").alias("points"),
        F.sum(3 * F.col("s.odds.win") + F.col("s.odds.draw")).alias("expected_points"))


def expected_points_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each team's league points beside those its chances deserved."""
    return expected_points(read_matches(spark, tables_dir), read_events(spark, tables_dir))


# ---- attack and defence -----------------------------------------------------------------------
SETTLED = 1e-11


def fit_strengths(home: np.ndarray, away: np.ndarray, matches: np.ndarray, goals: np.ndarray, teams: int) -> np.ndarray:
    """Parameters (base, home advantage, attack of each team, concede of each team) of the goal counts.

    Takes, for each pair of a home and an away team, their matches and both
    sides' goals. Newton's method with conjugate gradients: the problem is
    strictly convex, and every step that does not lower its value is halved.
    """
    base = np.zeros(len(home), np.int64)
    # Parameters of each count: home goals first, then away goals (which have no home advantage).
    used = np.stack([np.concatenate(c) for c in ((base, base), (base + 1, base + 2 * teams + 2), (home + 2, away + 2),
                                                  (away + 2 + teams, home + 2 + teams))])
    times, scored = np.concatenate([matches, matches]).astype(float), np.concatenate([goals[0], goals[1]]).astype(float)
    size = 2 * teams + 2

    def rates(x: np.ndarray) -> np.ndarray:
        return np.append(x, 0.0)[used].sum(0)

    def back(values: np.ndarray) -> np.ndarray:
        return np.bincount(used.ravel(), np.tile(values, 4), size + 1)[:size]

    def value(x: np.ndarray) -> float:
        with np.errstate(over="ignore"):
            return float((times * np.exp(rates(x)) - scored * rates(x)).sum() + x @ x / 2)

    x = np.zeros(size)
    while True:
        expected = times * np.exp(rates(x))
        slope = back(expected - scored) + x
        if np.abs(slope).max() <= SETTLED * max(1.0, scored.sum()):
            return x
        step, rest = np.zeros(size), -slope
        way, left = rest.copy(), rest @ rest
        for _ in range(10 * size):
            if left <= 1e-30 * (slope @ slope):
                break
            bent = back(expected * rates(way)) + way
            far = left / (way @ bent)
            step, rest = step + far * way, rest - far * bent
            way, left = rest + (rest @ rest) / left * way, rest @ rest
        size_of_step, now = 1.0, value(x)
        while value(x + size_of_step * step) > now + 1e-12 * abs(now):
            size_of_step /= 2
        if size_of_step * np.abs(step).max() <= 1e-14:
            return x
        x = x + size_of_step * step


def team_strengths(matches: DataFrame) -> DataFrame:
    """Attack and concede factor of each team: 1 is average, above it more goals are scored or let in.

    Spark reduces the matches to one row per pair of teams that met. That many
    rows, however long the archive, are fitted together.
    """

    def fit(pairs: pd.DataFrame) -> pd.DataFrame:
        ids, codes = np.unique(np.concatenate([pairs.home_team_id, pairs.away_team_id]), return_inverse=True)
        home, away = codes[:len(pairs)], codes[len(pairs):]
        n = pairs.matches.to_numpy()
        x = np.exp(fit_strengths(home, away, n, pairs[["home_goals", "away_goals"]].to_numpy().T, len(ids))[2:])
        played = np.bincount(home, n, len(ids)) + np.bincount(away, n, len(ids))
        return pd.DataFrame({"team_id": ids, "matches": played.astype("int64"), "attack": x[:len(ids)], "concede": x[len(ids):]})

    pairs = finished_matches(matches).groupBy("home_team_id", "away_team_id").agg(
        F.count(F.lit(1)).alias("matches"), F.sum("home_score").alias("home_goals"), F.sum("away_score").alias("away_goals"))
    return pairs.groupBy(F.lit(0).alias("_all")).applyInPandas(fit, "team_id long, matches long, attack double, concede double")


def team_attack_defence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How strongly each team scores and concedes, allowing for its opponents."""
    return team_strengths(read_matches(spark, tables_dir))
