"""Hand-derived first contact, last shot and flags of corner possessions.

Each case runs with distinct timestamps and with all timestamps tied (the
event index then decides the order), on shuffled input.
"""

import pytest
from pyspark.sql import functions as F

from setpiece.config import CornerConfig
from setpiece.plans.corners import CornerAnalysis
from setpiece.sources.tables import EVENT_SCHEMA, FRAME_SCHEMA
from tests.events_builder import possession_rows

# case: steps, contact pos, contact outcome, last shot pos, class, possession outcome,
#       first-contact-shot flag, goal flag, corner rows, shot rows
CASES = {
    "G1": (["Corner", "Ball Receipt*", "Shot/Goal"], 3, "Won", 3, "Goal", "Shot", "YES", "YES", 1, 1),
    "G2": (["Corner", "Ball Receipt*", "Pressure", "Shot/Saved"], 4, "Won", 4, "On Target", "Shot", "YES", "NO", 1, 1),
    "G3": (["Corner", "Pressure", "Ball Receipt*", "Carry"], 4, "Won", None, None, "No shot", None, None, 1, 0),
    "G4": (["Corner/Incomplete", "Clearance", "Shot/Blocked", "Shot/Wayward"], 2, "Lost", 4, "Off Target", "Shot",
           "NO", "NO", 1, 1),
    "G5": (["Corner/Out"], None, "Lost", None, None, "No shot", None, None, 1, 0),
    "G6": (["Corner", "Ball Receipt*"], None, "Won", None, None, "No shot", None, None, 1, 0),
    "G7": (["Corner", "Shot/Goal"], None, "Won", 2, "Goal", "Shot", None, None, 1, 1),
    "G8": (["Corner", "Shot/Post"], None, "Won", 2, "On Target", "Shot", None, "NO", 1, 1),
    "G9": (["Corner", "Ball Receipt*", "Shot/Saved to Post"], 3, "Won", 3, None, "No shot", "YES", None, 1, 1),
    "G10": (["Corner/Pass Offside", "Duel", "Shot/Blocked", "Shot/Goal@80"], 2, None, 3, "Blocked", "Shot", "NO",
            "NO", 1, 1),
    "G11": (["Corner/Incomplete", "Goal Keeper", "Corner", "Shot/Off T"], 2, "Lost", 4, "Off Target", "Shot", "NO",
            "NO", 2, 2),
    "G12": (["Pressure", "Corner/Out"], 2, "Won", None, None, "No shot", None, None, 1, 0),
    "G13": (["Corner", "Pressure", "Clearance"], None, "Won", None, None, "No shot", None, None, 1, 0),
    "G14": (["Ball Recovery", "Shot/Goal"], None, "Won", 2, "Goal", None, None, None, 0, 1),
}


@pytest.fixture(scope="module", params=[False, True], ids=["distinct_times", "tied_times"])
def analysis(spark, request):
    rows = []
    for n, (case, spec) in enumerate(CASES.items(), start=1):
        rows += possession_rows(case, n, spec[0], tied=request.param)
    events = spark.createDataFrame(rows, EVENT_SCHEMA).repartition(5).orderBy(F.rand(7))
    frames = spark.createDataFrame([], FRAME_SCHEMA)
    return CornerAnalysis(events, frames, CornerConfig(focal_team="Focal FC"))


@pytest.mark.parametrize("case", sorted(CASES))
def test_case(analysis, case):
    steps, contact, outcome, last, cls, poss_out, shot_flag, goal_flag, n_facts, n_shots = CASES[case]
    facts = analysis.corner_facts.where(F.col("corner_id").startswith(f"{case}-")).collect()
    assert len(facts) == n_facts
    contacts = {r.possession_id: r for r in analysis.possession_picks.collect()}
    for f in facts:
        assert f.contact_outcome == outcome
        pick = contacts[f.possession_id]
        assert pick.contact_id == (f"{case}-{contact}" if contact else None)
        assert pick.last_shot_id == (f"{case}-{last}" if last else None)
        assert f.last_shot_class == cls
        assert f.possession_outcome == poss_out
        assert f.first_contact_shot == shot_flag
        assert f.first_contact_goal == goal_flag
    shots = analysis.corner_shots.where(F.col("shot_id").startswith(f"{case}-")).collect()
    assert len(shots) == n_shots
    if case == "G14":
        assert shots[0].first_contact_shot is None and shots[0].last_shot_class is None and shots[0].phase is None
