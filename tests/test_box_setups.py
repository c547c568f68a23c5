"""Space, marking and similar setups at corners against brute force."""

import math
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from setpiece.plans import box_setups
from tests.conftest import duck_for

PLAYERS = """
    SELECT c.id, c.location_y >= 40 AS right_side, f.teammate, f.location_x, f.location_y, f.keeper
    FROM (SELECT DISTINCT id, location_y FROM match_events WHERE play_pattern_name = 'From Corner' AND pass_type_name = 'Corner') c
    JOIN (SELECT DISTINCT * FROM freeze_frames WHERE teammate IS NOT NULL) f ON f.event_uuid = c.id"""


def players(tables):
    corners = {}
    for corner, right, mate, x, y, keeper in duck_for(tables).sql(PLAYERS).fetchall():
        corners.setdefault(corner, (right, []))[1].append((mate, x, y, keeper))
    return corners


def in_box(row):
    return row[1] > 102 and 18 <= row[2] <= 62 and row[3] is False


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_space_equals_a_double_loop(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    got = {r.corner_id: r for r in box_setups.corner_space_control(spark, tables).collect()}
    corners = players(tables)
    assert set(got) == set(corners)
    for corner, (_, rows) in corners.items():
        held = Counter()
        for i in range(102, 120):
            for j in range(18, 62):
                near = {side: min([math.dist((i + 0.5, j + 0.5), r[1:3]) for r in rows if r[0] is side], default=math.inf) for side in (True, False)}
                held["=" if abs(near[True] - near[False]) <= 1e-9 else near[True] < near[False]] += 1
        r = got[corner]
        assert (r.attacking_share, r.defending_share, r.contested_share) == pytest.approx([held[k] / 792 for k in (True, False, "=")])
        assert r.attacking_share + r.defending_share + r.contested_share == pytest.approx(1)


def test_mirrored_players_contest_the_middle(spark):
    # Made up: two players at equal distance from one column of points.
    rows = [("a", "Left", True, 110.0, 30.5), ("a", "Left", False, 110.0, 50.5), ("b", "Left", False, 1.0, 1.0)]
    got = {r.corner_id: r for r in box_setups.space_control(spark.createDataFrame(rows, "corner_id string, side string, teammate boolean, x double, y double")).collect()}
    assert got["a"].contested_share == pytest.approx(18 / 792) and got["b"].defending_share == 1


def test_pairs_cost_no_more_than_any_other_assignment():
    random = np.random.default_rng(1)
    for _ in range(300):
        a, b = random.integers(1, 6, 2)
        cost = random.integers(0, 9, (a, b)).astype(float) if random.random() < 0.5 else random.random((a, b))
        pairs = box_setups.cheapest_pairs(cost)
        assert len(pairs) == min(a, b) == len({i for i, _ in pairs}) == len({j for _, j in pairs})
        wide = cost if a <= b else cost.T
        least = min(sum(wide[i, j] for i, j in enumerate(p)) for p in permutations(range(wide.shape[1]), wide.shape[0]))
        assert sum(cost[i, j] for i, j in pairs) == pytest.approx(least)


def test_marking_lists_every_attacker_once(spark, data_root):
    tables = f"{data_root}/odd"
    found = {}
    for r in box_setups.corner_marking_pairs(spark, tables).collect():
        found.setdefault(r.corner_id, []).append(r)
    expected = {c: sorted((r[1], r[2]) for r in rows if r[0] and in_box(r)) for c, (_, rows) in players(tables).items()}
    assert {c: sorted((r.attacker_x, r.attacker_y) for r in rows) for c, rows in found.items()} == {c: a for c, a in expected.items() if a}
    for rows in found.values():
        paired = [r for r in rows if r.distance_m is not None]
        assert all(r.total_m == pytest.approx(sum(p.distance_m for p in paired)) for r in rows)
        assert all(r.distance_m == pytest.approx(math.dist((r.attacker_x, r.attacker_y), (r.defender_x, r.defender_y))) for r in paired)


def check_similar(got, setups):
    """Distances are exact, and nine in ten equal those of a search through all pairs."""
    lists, good, rows = {}, 0, 0
    for r in got:
        lists.setdefault(r.corner_id, []).append(r)
    assert set(lists) == (set(setups) if len(setups) > 1 else set())
    for corner, found in lists.items():
        far = {o: sum(((setups[corner] - setups[o]) + (setups[o] - setups[corner])).values()) for o in setups if o != corner}
        found.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in found] == list(range(1, min(5, len(far)) + 1))
        assert len({r.similar_corner_id for r in found}) == len(found) and all(far[r.similar_corner_id] == r.distance for r in found)
        assert [r.distance for r in found] == sorted(r.distance for r in found)
        good += sum(r.distance == d for r, d in zip(found, sorted(far.values())))
        rows += len(found)
    assert good >= 0.9 * rows


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.1", "odd"])
def test_similar_setups_are_nearly_those_of_all_pairs(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    setups = {}
    for corner, (right, rows) in players(tables).items():
        cells = Counter()
        for mate, x, y, _ in filter(in_box, rows):
            y = 80 - y if right else y
            cells[mate, sum(x >= 80 + 4 * i for i in range(11)), sum(y >= i * (80 / 15) for i in range(16))] += 1
        if cells:
            setups[corner] = cells
    check_similar(box_setups.similar_corner_setups(spark, tables).collect(), setups)


def test_similar_setups_among_many_and_equal_ones(spark):
    random = np.random.default_rng(7)
    rows = {f"c{i}": sorted(int((random.integers(0, 2) * 100 + random.integers(6, 11)) * 100 + random.integers(4, 13))
                            for _ in range(random.integers(6, 14))) for i in range(3000)}
    rows |= {f"d{i}": rows["c5"] for i in range(1500)}
    sample = spark.createDataFrame(list(rows.items()), "corner_id string, cells array<int>").repartition(5)
    got = box_setups.similar_setups(sample).where("corner_id in ('c5', 'd7') or corner_id like 'c1_' or corner_id like 'c2__'").collect()
    setups = {c: Counter(cells) for c, cells in rows.items()}
    good = 0
    for r in got:
        far = sorted(sum(((setups[r.corner_id] - s) + (s - setups[r.corner_id])).values()) for c, s in setups.items() if c != r.corner_id)
        good += far[r["rank"] - 1] == r.distance
    assert len(got) == 5 * 112 and good >= 0.5 * len(got)
