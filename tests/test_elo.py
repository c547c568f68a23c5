"""Elo replay against a plain one-match-at-a-time replay in date order."""

import datetime as dt
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from setpiece.plans import elo
from setpiece.sources.tables import MATCH_SCHEMA

_DATE = re.compile(r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})")


def _played_on(text):
    m = _DATE.match(text or "")
    if not m:
        return None
    try:
        return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None


def brute_force_elo(rows):
    """Current version per match, finished and dated, replayed one match at a time."""
    latest = {}
    for r in rows:
        cur = latest.get(r["match_id"])
        if cur is None or r["last_updated"] > cur["last_updated"]:
            latest[r["match_id"]] = r
    games = []
    for r in latest.values():
        day = _played_on(r["match_date"])
        if r["home_score"] is None or r["away_score"] is None or day is None:
            continue
        games.append((day, r["kick_off"], r["match_id"], r))
    games.sort(key=lambda g: g[:3])
    rating, played = {}, {}
    for _, _, _, r in games:
        home, away = r["home_team_id"], r["away_team_id"]
        h, a = rating.get(home, 1500.0), rating.get(away, 1500.0)
        e = 1.0 / (1.0 + 10.0 ** ((a - h - 60.0) / 400.0))
        hs, as_ = r["home_score"], r["away_score"]
        s = 1.0 if hs > as_ else 0.5 if hs == as_ else 0.0
        d = 20.0 * (s - e)
        rating[home] = h + d
        rating[away] = rating.get(away, 1500.0) - d
        played[home] = played.get(home, 0) + 1
        if away != home:
            played[away] = played.get(away, 0) + 1
    return {t: (rating[t], played[t]) for t in rating}


def _assert_same(got, want):
    assert set(got) == set(want)
    for t, (r, n) in want.items():
        assert got[t][1] == n, t
        assert got[t][0] == pytest.approx(r, abs=1e-9), t


def _rows_of(df):
    return {r.team_id: (r.rating, r.matches) for r in df.collect()}


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_replay_matches_one_at_a_time(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    rows = pd.read_parquet(f"{tables}/football_matches.parquet").astype(object)
    rows = rows.where(pd.notna(rows), None).to_dict("records")
    got = _rows_of(elo.team_elo(spark, tables))
    _assert_same(got, brute_force_elo(rows))
    assert got


def _sheet(match_id, date, kick_off, home, away, hs, as_, updated, status="available"):
    return dict(
        match_id=match_id, match_date=date, kick_off=kick_off, competition_id=1, competition_name="1. Liga",
        season_id=1, season_name="2023/2024", match_week=1, home_team_id=home, home_team_name=f"T{home}",
        home_score=hs, away_team_id=away, away_team_name=f"T{away}", away_score=as_, match_status=status,
        last_updated=dt.datetime(2024, 1, 1) + dt.timedelta(hours=updated), stadium_name="S", referee_name=None,
    )


def test_replay_on_odd_sheets(spark):
    # Made-up match sheets: ties on date and kick-off, a corrected score, a
    # verbatim repeat, unparseable and unpadded dates, an unfinished match,
    # and a team playing twice in a row against the same opponent.
    rows = [
        _sheet(10, "2024-01-06", "15:30:00.000", 1, 2, 2, 0, 1),
        _sheet(11, "2024-01-06", "15:30:00.000", 3, 4, 1, 1, 1),
        _sheet(12, "2024-01-06", "18:30:00.000", 5, 1, 0, 1, 1),
        _sheet(9, "2024-01-06", "18:30:00.000", 2, 3, 3, 3, 1),
        _sheet(13, "2024-1-7", "12:00:00.000", 1, 3, 0, 4, 1),
        _sheet(13, "2024-1-7", "12:00:00.000", 1, 3, 1, 4, 5),
        _sheet(13, "2024-1-7", "12:00:00.000", 1, 3, 1, 4, 5),
        _sheet(14, "2024-01-08", "12:00:00.000", 4, 5, None, None, 1, "scheduled"),
        _sheet(15, "TBD", "12:00:00.000", 4, 5, 2, 1, 1),
        _sheet(16, "2024-02-30", "12:00:00.000", 2, 4, 2, 1, 1),
        _sheet(17, "2024-01-09", "20:00:00.000", 2, 5, 0, 2, 1),
        _sheet(18, "2024-01-10", "20:00:00.000", 2, 5, 5, 2, 1),
        _sheet(19, "2024-01-03", "20:00:00.000", 6, 7, 1, 0, 1),
        _sheet(20, "2024-01-11", "09:00:00.000", 7, 1, 2, 2, 1),
    ]
    df = spark.createDataFrame(rows, MATCH_SCHEMA)
    got = _rows_of(elo.replay_elo(elo.dated_matches(df)))
    want = brute_force_elo(rows)
    _assert_same(got, want)
    assert 4 not in got or got[4][1] == 1


def test_replay_is_a_chain_per_team(spark):
    # Made-up season where one team plays every match.
    rows = [_sheet(i, f"2024-01-{i:02d}", "15:00:00.000", 1, 100 + i, i % 3, 1, 1) for i in range(1, 9)]
    df = spark.createDataFrame(rows, MATCH_SCHEMA)
    got = elo.replay_elo(elo.dated_matches(df))
    _assert_same(_rows_of(got), brute_force_elo(rows))
    assert got.where(F.col("team_id") == 1).first().matches == 8


def test_long_chains_take_few_jobs(spark, monkeypatch):
    # Made-up season where one team plays every match, so none can be replayed beside another.
    rows = [_sheet(i, f"2024-{1 + i // 28:02d}-{1 + i % 28:02d}", "15:00:00.000", 1, 100 + i % 7, i % 3, 1, 1) for i in range(60)]
    df = spark.createDataFrame(rows, MATCH_SCHEMA)
    monkeypatch.setattr(elo, "MATCHES_PER_STEP", 25)
    spark.sparkContext.setJobGroup("elo", "long chain")
    try:
        got = _rows_of(elo.replay_elo(elo.dated_matches(df)))
        jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("elo"))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    _assert_same(got, brute_force_elo(rows))
    assert jobs < 60
