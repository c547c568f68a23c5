"""Event patterns and added threat against plain counting."""

from collections import Counter
from itertools import combinations

import pytest

from setpiece.plans import grids, patterns
from setpiece.plans.possessions import possession_type_sequence
from tests.conftest import duck_for


@pytest.mark.parametrize("folder, share", [("odd", 0.2), ("sf0.001", 0.5)])
def test_pattern_counts_equal_all_subsequences(spark, data_root, folder, share):
    tables = f"{data_root}/{folder}"
    before, without, shots = Counter(), Counter(), 0
    for r in possession_type_sequence(spark, tables).collect():
        shot = "Shot" in r.types
        types = r.types[:r.types.index("Shot")] if shot else r.types
        shots += shot
        # Earliest places suffice: grow every distinct subsequence from where it first ends.
        ends, found = {(): 0}, set()
        for _ in range(4):
            grown = {}
            for pattern, since in ends.items():
                for kind in set(types[since:]):
                    grown[(*pattern, kind)] = types.index(kind, since) + 1
            ends = grown
            found |= {p for p in grown if len(p) > 1}
        (before if shot else without).update(found)
    expected = {p: (n, without[p]) for p, n in before.items() if n >= share * shots}
    got = patterns.possession_patterns(spark, tables, share).collect()
    assert {tuple(r.pattern): (r.before_shot, r.without_shot) for r in got} == expected and len(got) == len(expected) > 0


def test_patterns_of_short_sequences(spark):
    rows = [(["a", "b", "a"], True, 2), ([], True, 1), (["b", "a", "a", "b"], False, 3), (["a"], False, 9)]
    sample = spark.createDataFrame(rows, "types array<string>, shot boolean, n long")
    got = {tuple(r.pattern): (r.before_shot, r.without_shot) for r in patterns.frequent_patterns(sample, 0.5).collect()}
    inner = lambda types: {c for k in (2, 3, 4) for c in combinations(types, k)}
    assert got == {p: (2, 3 * (p in inner(rows[2][0]))) for p in inner(rows[0][0])}
    assert patterns.frequent_patterns(sample.where("not shot")).count() == 0


def test_added_threat_sums_changes_of_the_grid(spark, data_root):
    tables = f"{data_root}/odd"
    xt = {(r.cell_x, r.cell_y): r.xt for r in grids.expected_threat_grid(spark, tables).collect()}
    moves = duck_for(tables).sql("""
        SELECT player_id, location_x, location_y, CASE WHEN type_name = 'Pass' THEN pass_end_location_x ELSE carry_end_location_x END AS ex,
               CASE WHEN type_name = 'Pass' THEN pass_end_location_y ELSE carry_end_location_y END AS ey
        FROM (SELECT DISTINCT * FROM match_events) WHERE player_id IS NOT NULL AND location_x IS NOT NULL AND location_y IS NOT NULL
        AND (type_name = 'Carry' OR type_name = 'Pass' AND pass_outcome_name IS NULL) AND ex IS NOT NULL AND ey IS NOT NULL""").fetchall()
    cell = lambda x, y: (int(min(max(x // 10, 0), 11)), int(min(max(y // 10, 0), 7)))
    expected = {}
    for player, x, y, ex, ey in moves:
        change = xt[cell(ex, ey)] - xt[cell(x, y)]
        n, up, down = expected.get(player, (0, 0.0, 0.0))
        expected[player] = (n + 1, up + max(change, 0), down + min(change, 0))
    got = {r.player_id: (r.moves, r.threat_gained, r.threat_lost) for r in grids.player_threat_added(spark, tables).collect()}
    assert got.keys() == expected.keys() and all(got[p] == pytest.approx(expected[p]) for p in expected)
