"""Expected points against all outcomes, team strengths against known ones, second-phase shots against a plain loop."""

import math
from collections import Counter
from datetime import datetime
from itertools import product

import numpy as np
import pytest

from setpiece.plans import second_phase, strength
from setpiece.sources.tables import EVENT_SCHEMA, MATCH_SCHEMA
from tests.conftest import duck_for
from tests.events_builder import event_row

SHEETS = """SELECT * FROM (SELECT DISTINCT match_id, competition_id, home_team_id, away_team_id, home_score, away_score,
    last_updated = max(last_updated) OVER (PARTITION BY match_id) AS latest FROM football_matches)
    WHERE latest AND home_score IS NOT NULL AND away_score IS NOT NULL"""


def sheet(match_id, home, away, home_score, away_score):
    row = dict(match_id=match_id, competition_id=1, home_team_id=home, away_team_id=away, home_score=home_score,
               away_score=away_score, last_updated=datetime(2024, 1, 1))
    return tuple(row.get(f.name) for f in MATCH_SCHEMA.fields)


def test_expected_points_equal_all_outcomes(spark):
    # Made-up matches with few shots, so that every outcome can be listed.
    shots = {(1, 10): [0.3, 0.5, 0.05], (1, 20): [0.9, 0.2], (2, 10): [0.7], (3, 20): []}
    rows = [event_row(id=f"{m}-{t}-{i}", event_index=i, match_id=m, team_id=t, type_name="Shot", shot_xg=x)
            for (m, t), xs in shots.items() for i, x in enumerate(xs)]
    rows += [rows[0], event_row(id="bad", match_id=1, team_id=10, type_name="Shot", shot_xg=1.5),
             event_row(id="none", match_id=3, team_id=10, type_name="Pass", shot_xg=0.5)]
    sheets = [sheet(1, 10, 20, 1, 1), sheet(2, 20, 10, 2, 0), sheet(3, 10, 20, 0, 1), sheet(4, 10, 20, 5, 0)]
    got = {r.team_id: r for r in strength.expected_points(
        spark.createDataFrame(sheets, MATCH_SCHEMA), spark.createDataFrame(rows, EVENT_SCHEMA)).collect()}
    expected = Counter()
    for match in (1, 2, 3):
        chances = [(t, x) for t in (10, 20) for x in shots.get((match, t), [])]
        for outcome in product([0, 1], repeat=len(chances)):
            odds = math.prod(x if hit else 1 - x for hit, (_, x) in zip(outcome, chances))
            goals = Counter({10: 0, 20: 0})
            for hit, (team, _) in zip(outcome, chances):
                goals[team] += hit
            for team, other in ((10, 20), (20, 10)):
                expected[team] += odds * (3 * (goals[team] > goals[other]) + (goals[team] == goals[other]))
    assert {t: r.expected_points for t, r in got.items()} == pytest.approx(dict(expected))
    assert {t: (r.played, r.points) for t, r in got.items()} == {10: (3, 1), 20: (3, 7)}


def test_expected_points_of_a_season(spark, data_root):
    tables = f"{data_root}/odd"
    got = strength.expected_points_table(spark, tables).collect()
    played = Counter()
    for _, competition, home, away, *_ in duck_for(tables).sql(f"SELECT * FROM ({SHEETS}) WHERE match_id IN (SELECT match_id FROM match_events)").fetchall():
        played.update([(competition, home), (competition, away)])
    assert {(r.competition_id, r.team_id): r.played for r in got} == played
    total = sum(r.expected_points for r in got)
    assert sum(played.values()) - 1e-9 <= total <= sum(played.values()) * 1.5 + 1e-9


def test_strengths_are_the_least_of_their_sum(spark, data_root):
    tables = f"{data_root}/odd"
    got = {r.team_id: r for r in strength.team_attack_defence(spark, tables).collect()}
    games = [g[2:6] for g in duck_for(tables).sql(SHEETS).fetchall()]
    teams = sorted({t for g in games for t in g[:2]})
    assert {t: r.matches for t, r in got.items()} == Counter(t for g in games for t in g[:2])
    a, c = ({t: math.log(getattr(got[t], name)) for t in teams} for name in ("attack", "concede"))
    # At the least, each parameter equals goals minus expected goals. The base and home terms follow from the attacks' sums.
    scored, conceded = Counter(), Counter()
    for home, away, hg, ag in games:
        scored.update({home: hg, away: ag})
        conceded.update({home: ag, away: hg})
    base = sum(a.values())
    assert base == pytest.approx(sum(c.values()), abs=1e-6)
    home_goals = np.array([math.exp(base + a[h] + c[w]) for h, w, *_ in games])
    home_term = 0.0
    for _ in range(200):  # a plain one-dimensional Newton search for the home term
        home_term -= ((np.exp(home_term) * home_goals).sum() - sum(g[2] for g in games) + home_term) / ((np.exp(home_term) * home_goals).sum() + 1)
    expected, against = Counter(), Counter()
    for (home, away, *_), rate in zip(games, home_goals * np.exp(home_term)):
        back = math.exp(base + a[away] + c[home])
        expected.update({home: rate, away: back})
        against.update({away: rate, home: back})
    assert all(a[t] == pytest.approx(scored[t] - expected[t], abs=1e-6) and c[t] == pytest.approx(conceded[t] - against[t], abs=1e-6) for t in teams)


def test_known_strengths_are_recovered(spark):
    random = np.random.default_rng(2)
    attack, concede = random.normal(0, 0.4, (2, 12))
    sheets = [sheet(n * 1000 + i * 12 + j, i, j, int(random.poisson(math.exp(0.3 + 0.2 + attack[i] + concede[j]))),
                    int(random.poisson(math.exp(0.3 + attack[j] + concede[i])))) for n in range(40) for i in range(12) for j in range(12) if i != j]
    got = {r.team_id: r for r in strength.team_strengths(spark.createDataFrame(sheets, MATCH_SCHEMA)).collect()}
    found = np.log([[got[t].attack, got[t].concede] for t in range(12)]).T
    assert np.abs(found - found.mean(1, keepdims=True) - np.array([attack - attack.mean(), concede - concede.mean()])).max() < 0.12
    assert strength.team_strengths(spark.createDataFrame([], MATCH_SCHEMA)).count() == 0


def plain_second_phase(events):
    """Counter of corners, cleared, shots, goals and xg by team, from dicts of distinct events."""
    out = {}
    after = lambda e, c: (e["match_id"], e["period"]) == (c["match_id"], c["period"]) and e["ms"] is not None and c["ms"] is not None and (
        (e["ms"], e["event_index"]) > (c["ms"], c["event_index"]))
    by_match = {}
    for e in events:
        by_match.setdefault(e["match_id"], []).append(e)
    for rows in by_match.values():
        corners = [e for e in rows if e["play_pattern_name"] == "From Corner" and e["pass_type_name"] == "Corner"]
        hits = {}
        for c in corners:
            total = out.setdefault(c["team_id"], Counter())
            total["corners"] += 1
            later = [e for e in rows if after(e, c) and e["possession"] == c["possession"]]
            clears = [e for e in later if e["type_name"] == "Clearance" and e["team_id"] != c["team_id"]]
            if not clears:
                continue
            first = min(clears, key=lambda e: (e["ms"], e["event_index"]))
            if any(after(o, c) and after(first, o) for o in corners if o["possession"] == c["possession"]):
                continue
            total["cleared"] += 1
            for e in rows:
                if e["type_name"] == "Shot" and e["team_id"] == c["team_id"] and after(e, first) and e["ms"] - first["ms"] <= 15000:
                    hits[e["id"]] = e
        for e in hits.values():
            out[e["team_id"]].update(shots=1, goals=int(e["shot_outcome_name"] == "Goal"), xg=e["shot_xg"] or 0)
    return out


def same_second_phase(got, expected):
    assert {r.team_id for r in got} == set(expected)
    for r in got:
        assert [r.corners, r.cleared, r.shots, r.goals, r.xg] == pytest.approx([expected[r.team_id][k] for k in ("corners", "cleared", "shots", "goals", "xg")])


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_second_phase_equals_a_plain_loop(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    rel = duck_for(tables).sql("""SELECT DISTINCT id, match_id, period, possession, event_index, team_id, type_name, play_pattern_name,
        pass_type_name, shot_outcome_name, shot_xg, CASE WHEN regexp_full_match("timestamp", '\\d\\d:\\d\\d:\\d\\d\\.\\d\\d\\d') THEN
        CAST(replace(substr("timestamp", 7), '.', '') AS INT) + 60000 * CAST(substr("timestamp", 4, 2) AS INT)
        + 3600000 * CAST(left("timestamp", 2) AS INT) END AS ms FROM match_events
        WHERE type_name IN ('Shot', 'Clearance') OR pass_type_name = 'Corner'""")
    events = [dict(zip(rel.columns, row)) for row in rel.fetchall()]
    same_second_phase(second_phase.corner_second_phase_shots(spark, tables).collect(), plain_second_phase(events))


def test_overlapping_clearances_count_a_shot_once(spark):
    # Made-up events: two cleared corners before one shot, another corner in between, and a shot a millisecond too late.
    steps = [("Corner", 1, 0, 1), ("Clearance", 2, 2000, 1), ("Corner", 1, 3000, 2), ("Clearance", 2, 4000, 2), ("Shot", 1, 9000, 3),
             ("Shot", 1, 19001, 4), ("Corner", 1, 30000, 5), ("Corner", 1, 31000, 5), ("Clearance", 1, 32000, 5), ("Clearance", 2, 33000, 5), ("Shot", 1, 48000, 6)]
    rows, plain = [], []
    for i, (kind, team, ms, possession) in enumerate(steps):
        row = dict(id=f"e{i}", match_id=1, period=1, possession=possession, event_index=i, team_id=team, type_name="Pass" if kind == "Corner" else kind,
                   play_pattern_name="From Corner", pass_type_name="Corner" if kind == "Corner" else None, shot_outcome_name="Goal", shot_xg=0.25)
        plain.append(row | {"ms": ms})
        rows.append(event_row(**row, timestamp=f"00:00:{ms // 1000:02d}.{ms % 1000:03d}"))
    got = second_phase.second_phase_shots(spark.createDataFrame(rows + rows[:3], EVENT_SCHEMA)).collect()
    same_second_phase(got, plain_second_phase(plain))
    assert (got[0].cleared, got[0].shots) == (3, 2)
