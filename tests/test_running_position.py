"""Two-level numbering and running sums against a plain per-key sort."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from setpiece.operators.sequences import running_position
from setpiece.plans import matches
from setpiece.plans.reference_sql import reference_sql
from setpiece.sources.tables import MATCH_SCHEMA
from tests.compare import assert_same_rows
from tests.conftest import duck_for

ROLLING_FORM_SQL = reference_sql()["rolling_form"]


def test_running_position_equals_sorted_numbering(spark):
    rng = random.Random(7)
    rows = []
    for i in range(600):
        key = rng.choice([1, 1, 1, 2, 3, None])
        day = dt.date(2023, 8, 1) + dt.timedelta(days=rng.randrange(300))
        rows.append((key, day, rng.choice(["12:00", "15:30", None]), i, rng.choice([0, 1, 3, None])))
    df = spark.createDataFrame(rows, "key int, day date, clock string, id int, v int")
    got = running_position(
        df, "key", F.trunc("day", "month"), [F.col("day"), F.col("clock").asc_nulls_last(), F.col("id")],
        value=F.col("v"),
    ).collect()
    want = {}
    for key in {r[0] for r in rows}:
        mine = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1], r[2] is None, r[2] or "", r[3]))
        total = 0
        for k, r in enumerate(mine, 1):
            total += r[4] or 0
            want[r[3]] = (k, total)
    assert len(got) == len(rows)
    assert {r.id: (r.k, r.running) for r in got} == want


def _sheet(match_id, day, kick_off, home, away, hs, as_):
    return dict(
        match_id=match_id, match_date=day, kick_off=kick_off, competition_id=1, competition_name="1. Liga",
        season_id=1, season_name="2023/2024", match_week=1, home_team_id=home, home_team_name=f"T{home}",
        home_score=hs, away_team_id=away, away_team_name=f"T{away}", away_score=as_, match_status="available",
        last_updated=dt.datetime(2024, 1, 1), stadium_name="S", referee_name=None,
    )


def test_rolling_form_over_long_histories(spark, tmp_path):
    # Made-up season: one team plays every other match, across many months,
    # with same-day matches, an unpadded date and a junk date.
    rng = random.Random(11)
    rows = []
    for i in range(1, 161):
        day = dt.date(2023, 8, 1) + dt.timedelta(days=i // 2)
        text = day.isoformat() if i % 37 else f"{day.year}-{day.month}-{day.day}"
        if i == 50:
            text = "TBD"
        home = 1 if i % 2 else rng.randrange(2, 9)
        away = rng.choice([t for t in range(2, 9) if t != home])
        rows.append(_sheet(i, text, rng.choice(["15:30:00.000", "18:30:00.000"]), home, away,
                           rng.randrange(4), rng.randrange(4)))
    df = spark.createDataFrame(rows, MATCH_SCHEMA)
    df.write.parquet(str(tmp_path / "football_matches.parquet"))
    spark.createDataFrame([], "team_name string, games int, points int, points_per_match double, "
                              "goal_difference int").write.parquet(str(tmp_path / "team_ratings.parquet"))
    got = matches.rolling_form(spark, str(tmp_path))
    con = duck_for_matches(str(tmp_path))
    rel = con.sql(ROLLING_FORM_SQL)
    assert got.columns == rel.columns
    assert_same_rows(got.collect(), rel.fetchall())
    assert got.where(F.col("team_id") == 1).count() > 70


def duck_for_matches(folder):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ["football_matches", "team_ratings"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def test_rolling_form_at_larger_scale(spark, data_root):
    tables = f"{data_root}/sf0.1"
    rel = duck_for(tables).sql(ROLLING_FORM_SQL)
    assert_same_rows(matches.rolling_form(spark, tables).collect(), rel.fetchall())


@pytest.mark.parametrize("folder", ["sf0.1"])
def test_form_windows_are_full_after_five(spark, data_root, folder):
    df = matches.rolling_form(spark, f"{data_root}/{folder}")
    assert df.where(F.col("form_matches") == 5).count() > 0
