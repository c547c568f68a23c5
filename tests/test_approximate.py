"""Approximate and sampled outputs against exact brute-force counts."""

import math

from tests.conftest import duck_for
from setpiece.plans import quality, shots


def test_approx_events_per_match_error(spark, data_root):
    tables = f"{data_root}/sf0.1"
    exact = dict(duck_for(tables).sql("SELECT match_id, count(DISTINCT id) FROM match_events GROUP BY 1").fetchall())
    est = {r.match_id: r.events for r in quality.approx_events_per_match(spark, tables).collect()}
    assert set(est) == set(exact)
    errors = [abs(est[m] - exact[m]) / exact[m] for m in exact]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.99 * len(errors)


def test_xg_quantiles_rank_error(spark, data_root):
    tables = f"{data_root}/sf0.1"
    con = duck_for(tables)
    got = shots.xg_quantiles(spark, tables).collect()
    for r in got:
        cond = "shot_body_part_name IS NULL" if r.shot_body_part_name is None else \
            f"shot_body_part_name = '{r.shot_body_part_name}'"
        values = sorted(v for (v,) in con.sql(
            f"SELECT shot_xg FROM (SELECT DISTINCT * FROM match_events WHERE type_name = 'Shot' "
            f"AND shot_xg IS NOT NULL) WHERE {cond}").fetchall())
        assert r.shots == len(values)
        for q, est in [(0.1, r.p10), (0.5, r.p50), (0.9, r.p90)]:
            lo = values[max(0, math.ceil((q - 0.01) * len(values)) - 1)]
            hi = values[min(len(values) - 1, math.ceil((q + 0.01) * len(values)) - 1)]
            assert est in values and lo <= est <= hi


def test_sample_is_reproducible_and_within_bounds(spark, data_root):
    tables = f"{data_root}/sf0.1"
    a = quality.stratified_event_sample(spark, tables)
    b = quality.stratified_event_sample(spark, tables)
    ids = [r.id for r in a.collect()]
    assert len(ids) == len(set(ids))
    assert sorted(ids) == sorted(r.id for r in b.collect())
    per_type = dict(duck_for(tables).sql(
        "SELECT type_name, count(DISTINCT id) FROM match_events GROUP BY 1").fetchall())
    kept = {r.type_name: r["count"] for r in a.groupBy("type_name").count().collect()}
    for t, n in per_type.items():
        assert abs(kept.get(t, 0) - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99) + 1
