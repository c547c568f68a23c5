"""Iterative outputs checked against independent brute-force computations."""

from types import SimpleNamespace

import numpy as np

from setpiece.plans import grids, passing
from tests.conftest import duck_for


def test_pass_rank_matches_power_iteration(spark, data_root):
    tables = f"{data_root}/sf0.01"
    got = {(r.team_id, r.player_id): r.rank for r in passing.player_pass_rank(spark, tables).collect()}
    edges = passing.pass_network(spark, tables).groupBy("team_id", "passer_id", "receiver_id").sum("passes").collect()
    teams = {}
    for team, q, p, w in edges:
        teams.setdefault(team, []).append((q, p, w))
    for team, es in teams.items():
        nodes = sorted({q for q, _, _ in es} | {p for _, p, _ in es})
        n = len(nodes)
        ix = {v: i for i, v in enumerate(nodes)}
        m = np.zeros((n, n))
        for q, p, w in es:
            m[ix[q], ix[p]] += w
        r = np.full(n, 1 / n)
        for _ in range(10000):
            out = m.sum(1)
            nxt = np.full(n, 0.15 / n)
            for i in range(n):
                if out[i] == 0:
                    nxt += 0.85 * r[i] / n
                else:
                    nxt += 0.85 * r[i] * m[i] / out[i]
            if np.abs(nxt - r).sum() < 1e-13:
                r = nxt
                break
            r = nxt
        assert abs(sum(got[(team, v)] for v in nodes) - 1) < 1e-9
        for v in nodes:
            assert abs(got[(team, v)] - r[ix[v]]) < 1e-9


def test_expected_threat_solves_its_equation(spark, data_root):
    tables = f"{data_root}/sf0.01"
    xt = {(r.cell_x, r.cell_y): r for r in grids.expected_threat_grid(spark, tables).collect()}
    assert len(xt) == 96
    con = duck_for(tables)
    rows = con.sql("""
        WITH e AS (SELECT DISTINCT * FROM match_events WHERE location_x IS NOT NULL AND location_y IS NOT NULL
                   AND type_name IN ('Shot', 'Pass', 'Carry')),
        c AS (SELECT least(greatest(floor(location_x / 10), 0), 11) AS cx, least(greatest(floor(location_y / 10), 0), 7) AS cy,
                     CASE WHEN type_name = 'Pass' THEN pass_end_location_x ELSE carry_end_location_x END AS ex,
                     CASE WHEN type_name = 'Pass' THEN pass_end_location_y ELSE carry_end_location_y END AS ey,
                     type_name, pass_outcome_name, shot_outcome_name FROM e)
        SELECT cx, cy, least(greatest(floor(ex / 10), 0), 11), least(greatest(floor(ey / 10), 0), 7), type_name,
               pass_outcome_name, shot_outcome_name, ex IS NOT NULL AND ey IS NOT NULL FROM c""").fetchall()
    n = 96
    act, sh, gl, mv = np.zeros(n), np.zeros(n), np.zeros(n), np.zeros(n)
    t = np.zeros((n, n))
    for cx, cy, tx, ty, typ, po, so, has_end in rows:
        c = int(cx) * 8 + int(cy)
        act[c] += 1
        if typ == "Shot":
            sh[c] += 1
            gl[c] += so == "Goal"
        if has_end and (typ == "Carry" or (typ == "Pass" and po is None)):
            mv[c] += 1
            t[c, int(tx) * 8 + int(ty)] += 1
    s = np.divide(sh, act, out=np.zeros(n), where=act > 0)
    g = np.divide(gl, sh, out=np.zeros(n), where=sh > 0)
    m = np.divide(mv, act, out=np.zeros(n), where=act > 0)
    tn = np.divide(t, t.sum(1)[:, None], out=np.zeros_like(t), where=t.sum(1)[:, None] > 0)
    v = np.array([xt[(c // 8, c % 8)].xt for c in range(n)])
    assert np.max(np.abs(s * g + m * (tn @ v) - v)) < 1e-10


def test_clusters_are_a_fixed_point(spark, data_root):
    tables = f"{data_root}/sf0.01"
    out = grids.delivery_target_clusters(spark, tables).collect()
    assert out and all(r.corners > 0 for r in out)
    per_team = {}
    for r in out:
        per_team.setdefault(r.team, []).append(r)
    con = duck_for(tables)
    pts = con.sql("""SELECT team_name, pass_end_location_x, pass_end_location_y FROM (SELECT DISTINCT * FROM match_events)
                     WHERE play_pattern_name = 'From Corner' AND pass_type_name = 'Corner'
                     AND pass_end_location_x IS NOT NULL AND pass_end_location_y IS NOT NULL""").fetchall()
    counts = {}
    for team, x, y in pts:
        cs = per_team[team]
        best = min(cs, key=lambda c: ((x - c.center_x) ** 2 + (y - c.center_y) ** 2, c.cluster))
        counts[(team, best.cluster)] = counts.get((team, best.cluster), 0) + 1
    assert counts == {(r.team, r.cluster): r.corners for r in out}


def test_clusters_settle_however_many_rounds_it_takes(spark, monkeypatch):
    # Made-up deliveries whose centres still move after 20 rounds.
    random = np.random.default_rng(23)
    x, y = np.round(random.uniform(96, 120, 400), 1), np.round(random.uniform(10, 70, 400), 1)
    rows = spark.createDataFrame([("a", str(i), float(x[i]), float(y[i])) for i in range(400)],
                                 "taker_team string, corner_id string, end_x double, end_y double")
    monkeypatch.setattr(grids, "analysis_for", lambda *_, **__: SimpleNamespace(corner_rows=rows))
    out = sorted(grids.delivery_target_clusters(spark, "").collect(), key=lambda r: r.cluster)
    nearest = np.argmin([(x - r.center_x) ** 2 + (y - r.center_y) ** 2 for r in out], axis=0)
    for k, r in enumerate(out):
        assert r.corners == (nearest == k).sum()
        assert abs(r.center_x - x[nearest == k].mean()) < 1e-6 and abs(r.center_y - y[nearest == k].mean()) < 1e-6


def test_delivery_spread_is_rms_distance_from_target(spark, data_root):
    from setpiece.plans import corner_reports, corners

    tables = f"{data_root}/sf0.1"
    got = {(r.taker_team, r.taker, r.side): r for r in corner_reports.taker_delivery_spread(spark, tables).collect()}
    groups = {}
    for r in corners.corner_delivery(spark, tables).collect():
        if r.end_x is not None and r.end_y is not None:
            groups.setdefault((r.taker_team, r.taker, r.side), []).append((r.end_x, r.end_y))
    assert set(got) == set(groups)
    for key, pts in groups.items():
        mx = sum(x for x, _ in pts) / len(pts)
        my = sum(y for _, y in pts) / len(pts)
        rms = (sum((x - mx) ** 2 + (y - my) ** 2 for x, y in pts) / len(pts)) ** 0.5
        assert got[key].corners == len(pts)
        assert abs(got[key].target_x - mx) < 1e-9 and abs(got[key].target_y - my) < 1e-9
        assert abs(got[key].spread_m - rms) < 1e-6
