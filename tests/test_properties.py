"""Properties: random possessions against a plain-Python statement of the
rules, one fact per corner, mirrored results, and box counts that add up."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from setpiece.config import CornerConfig
from setpiece.plans.corners import CornerAnalysis, analysis_for
from setpiece.plans.matches import match_summary
from setpiece.sources.tables import EVENT_SCHEMA, FRAME_SCHEMA
from tests.conftest import duck_for
from tests.events_builder import event_row

TYPES = ["Pass", "Ball Receipt*", "Pressure", "Shot", "Clearance", "Duel", "Goal Keeper", "Carry", "Ball Recovery",
         "Foul Committed", "Dribble"]
SHOT_OUTCOMES = [None, "Goal", "Saved", "Post", "Off T", "Wayward", "Saved Off Target", "Blocked", "Saved to Post"]
DIRECT = {"Goal Keeper", "Duel", "Ball Recovery", "Foul Committed", "Pass", "Clearance"}
CLASS = {"Saved": "On Target", "Post": "On Target", "Goal": "Goal", "Off T": "Off Target", "Wayward": "Off Target",
         "Saved Off Target": "Off Target", "Blocked": "Blocked"}

event = st.tuples(
    st.sampled_from(TYPES),
    st.sampled_from(SHOT_OUTCOMES),
    st.sampled_from([70.0, 80.0, 80.5, 110.0]),
    st.one_of(st.none(), st.integers(0, 3)),  # clock second; None is a missing timestamp
    st.booleans(),  # a pass here is a corner
)
possessions = st.lists(st.lists(event, min_size=1, max_size=7), min_size=1, max_size=25)


def brute_force(events):
    """(contact id, last qualifying shot id, its class) for one possession's rows."""
    order = sorted(events, key=lambda e: (e["timestamp"] is None, e["timestamp"] or "", e["event_index"]))
    types = [e["type_name"] for e in order]
    t2 = types[1] if len(types) > 1 else None
    t3 = types[2] if len(types) > 2 else None
    if t2 == "Ball Receipt*" and t3 == "Pressure":
        target = 4
    elif t2 == "Ball Receipt*":
        target = 3
    elif t2 == "Pressure":
        target = 4
    elif t2 in DIRECT:
        target = 2
    else:
        target = None
    contact = order[target - 1]["id"] if target and target <= len(order) else None
    shots = [e for e in order if e["location_x"] > 80 and e["shot_outcome_name"] is not None]
    last = shots[-1] if shots else None
    return contact, last and last["id"], last and CLASS.get(last["shot_outcome_name"])


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(possessions)
def test_picks_match_brute_force(spark, generated):
    rows, by_possession = [], {}
    for p, evs in enumerate(generated):
        for i, (kind, outcome, x, sec, corner) in enumerate(evs, start=1):
            is_pass = kind == "Pass"
            rec = dict(
                id=f"p{p}-e{i}", event_index=i, match_id=9, period=1, possession=p,
                timestamp=None if sec is None else f"00:00:{sec:02d}.000", minute=1, second=0, type_name=kind,
                possession_team_id=1, possession_team_name="Focal FC", play_pattern_name="From Corner",
                team_id=1, team_name="Focal FC", location_x=x, location_y=10.0,
                pass_type_name="Corner" if is_pass and corner else None,
                shot_outcome_name=outcome if kind == "Shot" else None,
            )
            by_possession.setdefault(p, []).append(rec)
            rows.append(event_row(**rec))
    events = spark.createDataFrame(rows, EVENT_SCHEMA).repartition(3)
    a = CornerAnalysis(events, spark.createDataFrame([], FRAME_SCHEMA), CornerConfig(focal_team="Focal FC"))
    got = {r.possession_id: (r.contact_id, r.last_shot_id, r.last_shot_class)
           for r in a.possession_picks.collect()}
    for p, evs in by_possession.items():
        assert got[f"9_{p}"] == brute_force(evs)


def test_one_fact_per_corner(spark, data_root):
    tables = f"{data_root}/odd"
    facts = analysis_for(spark, tables).corner_facts
    (n,) = duck_for(tables).sql(
        "SELECT count(DISTINCT id) FROM match_events WHERE play_pattern_name = 'From Corner' "
        "AND pass_type_name = 'Corner'").fetchall()[0]
    assert facts.count() == n == facts.select("corner_id").distinct().count()


def test_home_and_away_results_mirror(spark, data_root):
    mirror = {"Win": "Loss", "Loss": "Win", "Draw": "Draw", None: None}
    for r in match_summary(spark, f"{data_root}/sf0.1").collect():
        assert mirror[r.home_team_result] == r.away_team_result


def test_box_counts_add_up(spark, data_root):
    tables = f"{data_root}/sf0.01"
    box = analysis_for(spark, tables).corner_box_balance.agg(
        F.sum("focal_in_box"), F.sum("opponents_in_box")).first()
    (n,) = duck_for(tables).sql("""
        SELECT count(*) FROM (SELECT DISTINCT f.* FROM freeze_frames f
            JOIN (SELECT DISTINCT id, possession_team_name FROM match_events
                  WHERE play_pattern_name = 'From Corner' AND pass_type_name = 'Corner') c ON c.id = f.event_uuid
            WHERE f.location_x > 102 AND f.location_y BETWEEN 18 AND 62 AND f.keeper = false
              AND f.teammate IS NOT NULL AND c.possession_team_name IS NOT NULL)""").fetchall()[0]
    assert box[0] + box[1] == n
